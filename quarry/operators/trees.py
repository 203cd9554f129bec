"""Decision trees that split each node at a feature's mean, grown level by level on Spark.

Rows carry ``tree`` and ``node`` ids and a weight ``w`` (a bootstrap draw count, or 1). Each
level costs two aggregations grouped by ``(tree, node)``: node statistics (weights, positives,
weighted feature means, whether all rows are identical) and, after the means are broadcast back
to the rows, the weighted left-side counts of every candidate split. Split choice and leaf
decisions are column expressions over those per-node rows; rows themselves never leave the
executors. All trees of a forest grow in the same passes.

Node ``k`` has children ``2k`` (feature value <= threshold) and ``2k + 1``; the root is 1.
Labels are binary: label 0 against any other value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import BROADCAST_ROW_LIMIT
from quarry.session import checkpointed

NODE_COLUMNS = ["tree", "node_id", "depth", "n_rows", "positives", "feature", "threshold",
                "prediction"]


def _xlogx(x: Column) -> Column:
    return F.when(x > 0, x * F.log2(x)).otherwise(F.lit(0.0))


def _spread(m: Column, q: Column) -> Column:
    """m log m - q log q - (m - q) log (m - q): ``m`` times the entropy of q positives in m."""
    m, q = m.cast("double"), q.cast("double")
    return _xlogx(m) - _xlogx(q) - _xlogx(m - q)


def binary_entropy(n: Column, pos: Column) -> Column:
    """Entropy in bits of a set of ``n`` rows of which ``pos`` have a non-zero label.

    -p log p - q log q with p = pos / n equals (n log n - pos log pos - neg log neg) / n;
    0 for a pure or empty set (0 log 0 taken as 0).
    """
    return F.when(n > 0, _spread(n, pos) / n.cast("double")).otherwise(F.lit(0.0))


def entropy_of(df: DataFrame, label: str = "y") -> DataFrame:
    """One row: ``n_rows``, ``positives`` (label not 0) and the label entropy."""
    agg = df.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(label) != 0).alias("positives"),
    )
    return agg.select(
        F.col("n_rows").cast("bigint"), F.col("positives").cast("bigint"),
        binary_entropy(F.col("n_rows"), F.col("positives")).alias("entropy"),
    )


def information_gain(n: Column, pos: Column, nl: Column, pl: Column) -> Column:
    """Gain of splitting (n, pos) into a left side (nl, pl) and the rest.

    H(S) - |L|/|S| H(L) - |R|/|S| H(R) = (spread(S) - spread(L) - spread(R)) / |S|.
    """
    gain = (_spread(n, pos) - _spread(nl, pl) - _spread(n - nl, pos - pl)) / n.cast("double")
    return F.when(n > 0, gain).otherwise(F.lit(0.0))


def _xlogx_sql(x: str) -> str:
    return f"(CASE WHEN {x} > 0 THEN {x} * log2({x}) ELSE 0D END)"


def _spread_sql(m: str, q: str) -> str:
    return f"({_xlogx_sql(m)} - {_xlogx_sql(q)} - {_xlogx_sql(f'({m} - {q})')})"


def gain_sql(n: str, pos: str, nl: str, pl: str) -> str:
    """SQL text of ``information_gain`` over double columns.

    The per-feature gain expressions are wide; as SQL text each is built in one call instead of
    dozens of Column operations.
    """
    right = _spread_sql(f"({n} - {nl})", f"({pos} - {pl})")
    return (f"CASE WHEN {n} > 0 THEN ({_spread_sql(n, pos)} - {_spread_sql(nl, pl)} - {right}) "
            f"/ {n} ELSE 0D END")


def _feature_value(features: Sequence[str], index: Column) -> Column:
    return F.get(F.array(*[F.col(f).cast("double") for f in features]), index)


def split_candidates(
    rows: DataFrame, features: Sequence[str], label: str, group: Sequence[str],
    max_groups: int = BROADCAST_ROW_LIMIT,
) -> tuple[DataFrame, DataFrame]:
    """Per group: statistics and the gain of splitting at each feature's weighted mean.

    Returns ``(stats, splits)``. ``stats`` has ``n, pos, identical`` and ``mean_i``; ``splits``
    adds ``left_i``, ``left_pos_i`` and ``gain_i`` for every feature index ``i``.
    """
    w = F.col("w").cast("double")
    positive = (F.col(label) != 0).cast("double")
    stats = rows.groupBy(*group).agg(
        F.sum(w).alias("n"),
        F.sum(w * positive).alias("pos"),
        *[(F.sum(w * F.col(f)) / F.sum(w)).alias(f"mean_{i}") for i, f in enumerate(features)],
        *[(F.min(f) == F.max(f)).alias(f"same_{i}") for i, f in enumerate(features)],
    )
    stats = stats.select(
        *group, "n", "pos", *[f"mean_{i}" for i in range(len(features))],
        F.coalesce(*[F.when(~F.col(f"same_{i}"), F.lit(False)) for i in range(len(features))],
                   F.lit(True)).alias("identical"),
    )
    return stats, _split_counts(rows, stats, features, label, group, max_groups)


def _split_counts(rows, stats, features, label, group, max_groups):
    w = F.col("w").cast("double")
    positive = (F.col(label) != 0).cast("double")
    thresholds = stats.select(*group, *[f"mean_{i}" for i in range(len(features))])
    # One row per group: at most ``max_groups`` rows, known before running anything.
    side = F.broadcast(thresholds) if max_groups <= BROADCAST_ROW_LIMIT else thresholds
    joined = rows.join(side, list(group))
    lefts = joined.groupBy(*group).agg(
        *[F.sum(w * (F.col(f) <= F.col(f"mean_{i}")).cast("double")).alias(f"left_{i}")
          for i, f in enumerate(features)],
        *[F.sum(w * positive * (F.col(f) <= F.col(f"mean_{i}")).cast("double"))
          .alias(f"left_pos_{i}") for i, f in enumerate(features)],
    )
    splits = stats.join(lefts, list(group))
    return splits.select(
        "*",
        *[F.expr(gain_sql("n", "pos", f"left_{i}", f"left_pos_{i}")).alias(f"gain_{i}")
          for i in range(len(features))],
    )


def _small(df: DataFrame) -> bool:
    return df.count() <= BROADCAST_ROW_LIMIT


def best_split_columns(num_features: int) -> tuple[Column, Column]:
    """(best feature index, its threshold): highest gain rounded to 12 decimals among features
    with both sides nonempty, lowest index on ties; NULL when no feature qualifies."""
    cands = ", ".join(
        f"CASE WHEN left_{i} > 0 AND left_{i} < n THEN "
        f"named_struct('g', round(gain_{i}, 12), 'neg_i', {-i}) END"
        for i in range(num_features)
    )
    best = F.expr(f"greatest({cands})") if num_features > 1 else F.expr(cands)
    idx = -best.getField("neg_i")
    means = ", ".join(f"mean_{i}" for i in range(num_features))
    thr = F.get(F.expr(f"array({means})"), idx)
    return idx, thr


def grow_trees(
    spark: SparkSession, rows: DataFrame, features: Sequence[str], label: str = "y",
    max_depth: int = 5, checkpoint_every: int = 4,
) -> DataFrame:
    """Grow one tree per ``tree`` id of ``rows`` (columns ``tree``, ``w``, features, label).

    Each level runs one job: the two grouped aggregations and the split choice. Its result,
    one row per node of the level (at most trees x 2^depth rows), is collected to the driver;
    the next level's rows are routed to their child nodes by a broadcast join with the inner
    nodes. Row assignments are kept in memory and checkpointed every ``checkpoint_every``
    levels, so lineage stays short.

    Returns the node table: ``tree, node_id, depth, n_rows, positives, feature, threshold,
    prediction`` (feature and threshold NULL at leaves, prediction NULL at inner nodes).
    """
    nf = len(features)
    group = ["tree", "node"]
    n_trees = rows.select("tree").distinct().count()
    active = rows.select("tree", "w", *features, label).withColumn("node", F.lit(1).cast("bigint"))
    collected: list = []
    held: list[DataFrame] = []
    for depth in range(max_depth + 1):
        bound = n_trees * 2 ** depth
        _, splits = split_candidates(active, features, label, group, bound)
        idx, thr = best_split_columns(nf)
        stop = F.expr(f"pos = 0 OR pos = n OR identical OR {str(depth >= max_depth).lower()}")
        decided = splits.select(
            "tree", F.col("node").alias("node_id"), F.lit(depth).alias("depth"),
            F.round(F.col("n")).cast("bigint").alias("n_rows"),
            F.round(F.col("pos")).cast("bigint").alias("positives"),
            F.when(stop, F.lit(None)).otherwise(idx).cast("int").alias("feature"),
            F.when(stop, F.lit(None)).otherwise(thr).alias("threshold"),
            (F.col("pos") * 2 > F.col("n")).cast("int").alias("_majority"),
        ).collect()
        level = [
            (r.tree, r.node_id, r.depth, r.n_rows, r.positives, r.feature, r.threshold,
             None if r.feature is not None else r._majority)
            for r in decided
        ]
        collected.extend(level)
        inner = [(t, node, f, th) for t, node, _, _, _, f, th, _ in level if f is not None]
        if not inner:
            break
        routes = spark.createDataFrame(inner, "tree int, node bigint, feature int, threshold double")
        moved = active.join(F.broadcast(routes), group).select(
            "tree", "w", *features, label,
            (F.col("node") * 2 + (_feature_value(features, F.col("feature")) > F.col("threshold"))
             .cast("bigint")).alias("node"),
        )
        if (depth + 1) % checkpoint_every == 0:
            active = checkpointed(moved)
            for old in held:
                old.unpersist()
            held = []
        else:
            active = moved.persist()
            held.append(active)
    for old in held:
        old.unpersist()
    return spark.createDataFrame(
        collected,
        "tree int, node_id bigint, depth int, n_rows bigint, positives bigint, feature int, "
        "threshold double, prediction int",
    )


def predict(
    nodes: DataFrame, rows: DataFrame, features: Sequence[str], max_depth: int,
    out: str = "prediction",
) -> DataFrame:
    """Walk each row (with a ``tree`` column) from the root of its tree to a leaf.

    The node table holds at most trees x 2^(max_depth + 1) rows, a bound fixed by the
    parameters, so it is broadcast to every level's join. Rows with a NULL feature value get a
    NULL prediction.
    """
    table = nodes.select("tree", F.col("node_id").alias("node"), "feature", "threshold",
                         "prediction")
    table = F.broadcast(table) if _small(table) else table
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    walking = rows.withColumn("node", F.lit(1).cast("bigint")).withColumn("_ok", complete)
    base_cols = [c for c in walking.columns if c != "node"]
    for _ in range(max_depth):
        step = walking.join(table, ["tree", "node"], "left")
        walking = step.select(
            *base_cols,
            F.when(F.col("feature").isNull(), F.col("node")).otherwise(
                F.col("node") * 2
                + (_feature_value(features, F.col("feature")) > F.col("threshold")).cast("bigint")
            ).alias("node"),
        )
    leaf = walking.join(table.select("tree", "node", F.col("prediction").alias("_leaf")),
                        ["tree", "node"], "left")
    return leaf.withColumn(out, F.when(F.col("_ok"), F.col("_leaf"))).drop("_leaf", "_ok", "node")


def majority_vote(votes: DataFrame, key: str, vote: str = "prediction") -> DataFrame:
    """Most frequent vote per ``key``, the lowest label on ties (``key``, ``prediction``)."""
    counts = votes.filter(F.col(vote).isNotNull()).groupBy(key, vote).agg(F.count("*").alias("_n"))
    best = counts.groupBy(key).agg(
        F.max(F.struct(F.col("_n").alias("n"), (-F.col(vote)).alias("neg"))).alias("_b")
    )
    return best.select(key, (-F.col("_b").getField("neg")).cast("int").alias("prediction"))
