"""Full-text search over short names: positional token index, prefix and proximity matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import tokens


def token_index(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per token occurrence: ``id, pos, term`` (pos 0-based within the text)."""
    return df.select(
        F.col(id_col), F.posexplode(tokens(F.col(text_col))).alias("pos", "term")
    ).select(id_col, F.col("pos").cast("int").alias("pos"), "term")


def first_token_starts_with(text: Column, prefix: str) -> Column:
    """True when the first token of ``text`` starts with ``prefix`` (lower case)."""
    return F.coalesce(F.get(tokens(text), 0).startswith(prefix), F.lit(False))


def any_token_starts_with(text: Column, prefix: str) -> Column:
    """True when some token of ``text`` starts with ``prefix`` (lower case)."""
    return F.coalesce(F.exists(tokens(text), lambda token: token.startswith(prefix)), F.lit(False))


def _positions(toks: Column, term: str) -> Column:
    idx = F.sequence(F.lit(0), F.size(toks) - 1)
    return F.filter(idx, lambda i: F.get(toks, i) == F.lit(term))


def near(text: Column, a: str, b: str, max_gap: int = 5) -> Column:
    """True when tokens ``a`` and ``b`` occur with at most ``max_gap`` tokens between them,
    in either order."""
    toks = tokens(text)
    pa, pb = _positions(toks, a), _positions(toks, b)
    hit = F.exists(pa, lambda i: F.exists(pb, lambda j: (F.abs(i - j) - 1 <= max_gap) & (i != j)))
    return F.when(F.size(toks) > 0, hit).otherwise(F.lit(False))


def distinct_matching_ids(df: DataFrame, id_col: str, cond: Column, out: str) -> DataFrame:
    """Distinct ids of the rows meeting ``cond``."""
    return df.filter(cond).select(F.col(id_col).alias(out)).distinct()


def write_term_index(index: DataFrame, path: str) -> str:
    """Writes a ``token_index`` as a Parquet table sorted by term.

    Each file holds a range of terms and each of its row groups a part of that range, so a search
    for a term or a prefix reads only the groups whose range it falls in.
    """
    index.repartitionByRange("term", "pos").sortWithinPartitions("term", "pos").write.parquet(path)
    return path


def indexed_prefix(index: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Ids with a term that starts with ``prefix`` (lower case) and its first position, ``first_pos``."""
    return index.filter(F.col("term").startswith(prefix)).groupBy(id_col).agg(F.min("pos").alias("first_pos"))
