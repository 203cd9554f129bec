"""Jobs over the input tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet file per table (``<name>.parquet``).
"""
