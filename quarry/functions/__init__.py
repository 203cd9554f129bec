"""Column expressions: parsing, hashing, calendar fields, tokens, flags and classes.

All of them are built-in Spark SQL expressions, so they run inside whole-stage code generation.
"""

from quarry.functions.columns import *
