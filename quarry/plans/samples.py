"""Labelled signal samples: splits, scaling, entropy splits, mean-split trees, a bagged forest
with out-of-bag scoring, least squares, principal components, forests and SVMs."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import hash_uniform, seeded_uniform
from quarry.operators.forests import forest_hits
from quarry.operators.models import (
    accuracy, complete_rows, fit_fold_svms, fit_forest, fit_linear_svm, fold_least_squares,
    fourier_features, fourier_map, held_out_predictions, least_squares, linear_prediction, principal_components,
    regression_metrics, standardize, with_vector,
)
from quarry.operators.relational import dense_index
from quarry.operators.trees import (
    best_split_columns, entropy_of, grow_trees, majority_vote, predict, split_candidates,
)
from quarry.session import checkpointed, output_dir, scratch_tables
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

FEATURES = [f"f{i}" for i in range(8)]
SCALED = [f"z{i}" for i in range(8)]
LABEL = "y"
FITS_AT_ONCE = 4
FORESTS_AT_ONCE = 2  # the drawn rows of each are on disk for a while


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "star_samples")


def split_column(seed: int = 100, test_size: float = 0.3):
    """'test' when the seeded hash of the sample id is below ``test_size``, else 'train'."""
    return F.when(seeded_uniform(seed, F.col("sample_id")) < F.lit(test_size), F.lit("test")) \
        .otherwise(F.lit("train"))


def holdout_split(spark: SparkSession, tables_dir: str, seed: int = 100,
                  test_size: float = 0.3) -> DataFrame:
    """Seeded 70/30 split of every sample; a row's side depends on its id alone."""
    return samples(spark, tables_dir).select("sample_id", split_column(seed, test_size).alias("split"))


def complete_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete samples (all features present) with their split."""
    return complete_rows(samples(spark, tables_dir), FEATURES).withColumn("split", split_column())


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of the eight features over all complete samples."""
    return standardize(complete_rows(samples(spark, tables_dir), FEATURES), FEATURES,
                       keep=["sample_id"])


def scaled_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled features with label and split, for the SVMs and principal components."""
    z = standardize(complete_rows(samples(spark, tables_dir), FEATURES), FEATURES,
                    keep=["sample_id", LABEL])
    return z.withColumn("split", split_column())


def _train_test_accuracy(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    correct = (F.col(LABEL) == F.col(prediction)).cast("double")
    return scored.agg(
        F.avg(F.when(F.col("split") == "train", correct)).alias("train_accuracy"),
        F.avg(F.when(F.col("split") == "test", correct)).alias("test_accuracy"),
    )


def entropy_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positives and binary label entropy over all samples."""
    return entropy_of(samples(spark, tables_dir), LABEL)


def best_mean_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain of splitting at each feature's mean over the complete samples, and the best."""
    rows = complete_rows(samples(spark, tables_dir), FEATURES).select(
        F.lit(0).alias("tree"), F.lit(1).cast("bigint").alias("node"), F.lit(1).alias("w"),
        *FEATURES, LABEL,
    )
    _, splits = split_candidates(rows, FEATURES, LABEL, ["tree", "node"], 1)
    idx, _ = best_split_columns(len(FEATURES))
    per = F.array(*[
        F.struct(F.lit(i).alias("feature"), F.col(f"mean_{i}").alias("threshold"),
                 F.col(f"left_{i}").alias("left"), (F.col("n") - F.col(f"left_{i}")).alias("right"),
                 F.col(f"gain_{i}").alias("gain"))
        for i in range(len(FEATURES))
    ])
    long = splits.select(idx.alias("_best"), F.inline(per))
    return long.select(
        F.col("feature").cast("int"), "threshold",
        F.round("left").cast("bigint").alias("left_rows"),
        F.round("right").cast("bigint").alias("right_rows"), "gain",
        F.coalesce(F.col("feature") == F.col("_best"), F.lit(False)).alias("best"),
    )


def _tree(spark: SparkSession, tables_dir: str, max_depth: int) -> DataFrame:
    train = complete_split(spark, tables_dir).filter(F.col("split") == "train")
    rows = train.select(F.lit(0).alias("tree"), F.lit(1).alias("w"), *FEATURES, LABEL)
    return grow_trees(spark, rows, FEATURES, LABEL, max_depth)


def decision_tree_nodes(spark: SparkSession, tables_dir: str, max_depth: int = 5) -> DataFrame:
    """Nodes of a depth-limited mean-split tree grown on the training samples."""
    return _tree(spark, tables_dir, max_depth).drop("tree")


def decision_tree_predict(spark: SparkSession, tables_dir: str, max_depth: int = 5) -> DataFrame:
    """Predictions of the mean-split tree for every test sample (NULL if a feature is NULL)."""
    nodes = _tree(spark, tables_dir, max_depth)
    test = samples(spark, tables_dir).withColumn("split", split_column()) \
        .filter(F.col("split") == "test").withColumn("tree", F.lit(0))
    scored = predict(nodes, test, FEATURES, max_depth)
    return scored.select("sample_id", F.col("prediction").cast("int"), LABEL)


def bootstrap_draws(spark: SparkSession, rows: DataFrame, num_trees: int = 10,
                    seed: int = 0) -> DataFrame:
    """Draw counts per (tree, sample_id): for tree t and draw j < n, the row at index
    floor(n * hash('seed:t:j')) in ascending sample_id order is drawn."""
    indexed = dense_index(rows.select("sample_id"), "sample_id", out="idx")
    n = indexed.count()
    draws = spark.range(n * num_trees).select(
        (F.col("id") / n).cast("bigint").cast("int").alias("tree"),
        (F.col("id") % n).alias("j"),
    )
    picked = draws.select(
        "tree",
        F.floor(hash_uniform(F.concat(F.lit(f"{seed}:"), F.col("tree").cast("string"), F.lit(":"),
                                      F.col("j").cast("string"))) * F.lit(n)).cast("bigint").alias("idx"),
    ).groupBy("tree", "idx").agg(F.count("*").cast("int").alias("draws"))
    return picked.join(indexed, "idx").select("tree", "sample_id", "draws")


def bootstrap_counts(spark: SparkSession, tables_dir: str, num_trees: int = 10,
                     seed: int = 0) -> DataFrame:
    """Ten seeded bootstrap samples of the complete samples as draw counts."""
    rows = complete_rows(samples(spark, tables_dir), FEATURES)
    return bootstrap_draws(spark, rows, num_trees, seed)


def bagged_forest_oob(spark: SparkSession, tables_dir: str, num_trees: int = 10,
                      max_depth: int = 10) -> DataFrame:
    """Out-of-bag accuracy of a bagged forest of mean-split trees (all features at every node)."""
    rows = complete_rows(samples(spark, tables_dir), FEATURES).persist()
    bags = checkpointed(bootstrap_draws(spark, rows, num_trees))
    train = bags.join(rows, "sample_id").select(
        "tree", F.col("draws").alias("w"), *FEATURES, LABEL
    )
    nodes = checkpointed(grow_trees(spark, train, FEATURES, LABEL, max_depth))
    unseen = rows.select("sample_id", *FEATURES, LABEL, F.explode(F.sequence(
        F.lit(0), F.lit(num_trees - 1))).alias("tree")).join(
        bags.select("tree", "sample_id"), ["tree", "sample_id"], "left_anti")
    votes = predict(nodes, unseen, FEATURES, max_depth)
    voted = majority_vote(votes, "sample_id")
    scored = rows.select("sample_id", LABEL).join(voted, "sample_id", "left")
    return scored.agg(
        F.count("*").alias("n_rows"),
        F.count("prediction").alias("covered"),
        F.avg(F.when(F.col("prediction").isNotNull(),
                     (F.col("prediction") == F.col(LABEL)).cast("double"))).alias("oob_accuracy"),
    ).select(F.col("n_rows").cast("bigint"), F.col("covered").cast("bigint"), "oob_accuracy")


def linear_threshold_classifier(spark: SparkSession, tables_dir: str, cut: float = 0.5) -> DataFrame:
    """Least-squares fit of the label on the features, thresholded at ``cut``."""
    rows = complete_split(spark, tables_dir)
    coef = least_squares(rows.filter(F.col("split") == "train"), FEATURES, LABEL)
    scored = rows.withColumn(
        "prediction", (linear_prediction(coef, FEATURES) >= F.lit(cut)).cast("int")
    )
    return _train_test_accuracy(scored)


REGRESSION_TARGET = "f0"
REGRESSORS = FEATURES[1:]


def regression_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error measures of the least-squares fit of f0 on f1..f7 over all complete samples."""
    rows = complete_rows(samples(spark, tables_dir), FEATURES)
    coef = least_squares(rows, REGRESSORS, REGRESSION_TARGET)
    scored = rows.withColumn("prediction", linear_prediction(coef, REGRESSORS))
    return regression_metrics(scored, REGRESSION_TARGET, "prediction")


def kfold_regression(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """RMSE and R2 per hashed fold of f0 regressed on f1..f7, each fold fitted on the others.

    All fold fits come from one grouped aggregation of additive Gram sums; the fold's
    coefficients are then chosen per row by a CASE expression, with no join.
    """
    rows = complete_rows(samples(spark, tables_dir), FEATURES).withColumn(
        "fold", F.floor(seeded_uniform(folds, F.col("sample_id")) * folds).cast("int")
    )
    coefs = fold_least_squares(rows, REGRESSORS, REGRESSION_TARGET, "fold")
    pred = None
    for k, c in coefs.items():
        branch = linear_prediction(c, REGRESSORS)
        pred = F.when(F.col("fold") == k, branch) if pred is None else pred.when(F.col("fold") == k, branch)
    scored = rows.withColumn("e", pred - F.col(REGRESSION_TARGET))
    means = scored.groupBy("fold").agg(F.avg(REGRESSION_TARGET).alias("_m"))
    per = scored.join(F.broadcast(means), "fold").groupBy("fold").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.col("e") * F.col("e")).alias("mse"),
        F.sum(F.col("e") * F.col("e")).alias("sse"),
        F.sum((F.col(REGRESSION_TARGET) - F.col("_m")) ** 2).alias("ssd"),
    )
    return per.select(
        "fold", F.col("n_rows").cast("bigint"), F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("ssd"))).alias("r2"),
    )


def pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explained-variance ratios and singular values of the scaled training samples."""
    train = scaled_split(spark, tables_dir).filter(F.col("split") == "train")
    vals, n = principal_components(train, SCALED)
    total = float(vals.sum())
    rows = [(k + 1, float(v / total) if total > 0 else None, float(math.sqrt((n - 1) * v)))
            for k, v in enumerate(vals)]
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, "
                                       "singular_value double")


def _forest_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = with_vector(complete_split(spark, tables_dir), FEATURES)
    return rows.withColumn("label", F.col(LABEL).cast("double"))


def forest_classifier_accuracy(spark: SparkSession, tables_dir: str, num_trees: int = 10,
                               max_depth: int = 30) -> DataFrame:
    """Train and test accuracy of a random forest (sqrt(p) features per split)."""
    rows = _forest_inputs(spark, tables_dir).persist()
    model = fit_forest(rows.filter(F.col("split") == "train"), "label", num_trees, max_depth)
    scored = model.transform(rows).withColumn("prediction", F.col("prediction").cast("int"))
    return _train_test_accuracy(scored)


def forest_feature_importances(spark: SparkSession, tables_dir: str, num_trees: int = 10,
                               max_depth: int = 30) -> DataFrame:
    """Impurity importance of each feature in the random forest, ranked."""
    rows = _forest_inputs(spark, tables_dir)
    model = fit_forest(rows.filter(F.col("split") == "train"), "label", num_trees, max_depth)
    imp = model.featureImportances.toArray()
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], i))
    rank = {f: r + 1 for r, f in enumerate(order)}
    return spark.createDataFrame([(i, float(imp[i]), rank[i]) for i in range(len(imp))],
                                 "feature int, importance double, rank int")


def stratified_folds(rows: DataFrame, folds: int = 10, seed: int = 100) -> DataFrame:
    """Fold 0..folds-1 per row, stratified by label: within each label, rows ordered by a
    seeded hash of their id are dealt out in turn."""
    keyed = rows.withColumn("_u", seeded_uniform(f"fold{seed}", F.col("sample_id")))
    indexed = dense_index(keyed, "_u", by=[LABEL], out="_i")
    return indexed.withColumn("fold", (F.col("_i") % folds).cast("int")).drop("_u", "_i")


def forest_grid_search(spark: SparkSession, tables_dir: str, trees=(10, 100, 1000),
                       depths=(4, 10, 30), folds: int = 10) -> DataFrame:
    """Ten-fold cross-validated accuracy of forests over a grid of sizes and depths.

    One forest of the largest size and depth is grown per fold. Trees are grown independently and from the
    top, so its first trees, cut at a depth, are what a smaller forest would be; all candidates are
    scored on it.
    """
    train = _forest_inputs(spark, tables_dir).filter(F.col("split") == "train")
    rows = stratified_folds(train, folds).persist()
    with scratch_tables(spark) as keep, ThreadPoolExecutor(FORESTS_AT_ONCE) as pool:
        hits = pool.map(lambda fold: forest_hits(rows, FEATURES, LABEL, fold, trees, depths, keep), range(folds))
        found = [row for results in hits for row in results]
    rows.unpersist()
    scores = {
        (n, depth): float(np.mean([hits / held for *candidate, hits, held in found if candidate == [n, depth]]))
        for n in trees for depth in depths
    }
    return spark.createDataFrame(
        [(n, depth, score, 1 + sum(other > score for other in scores.values())) for (n, depth), score in scores.items()],
        "num_trees int, max_depth int, mean_accuracy double, rank int",
    )


SVM_GAMMA = 1.0 / 8


def _svm_inputs(spark: SparkSession, tables_dir: str, kernel: str) -> DataFrame:
    rows = scaled_split(spark, tables_dir).withColumn("label", F.col(LABEL).cast("double"))
    if kernel == "linear":
        return with_vector(rows, SCALED)
    if kernel == "rbf":
        return fourier_features(rows, SCALED, SVM_GAMMA)
    raise ValueError(f"unknown kernel {kernel!r}")


def _svm_accuracy(spark: SparkSession, tables_dir: str, kernel: str, c: float) -> DataFrame:
    rows = _svm_inputs(spark, tables_dir, kernel).persist()
    train = rows.filter(F.col("split") == "train")
    model = fit_linear_svm(train, "label", c)
    scored = model.transform(rows).withColumn("prediction", F.col("prediction").cast("int"))
    return _train_test_accuracy(scored)


def linear_svm_accuracy(spark: SparkSession, tables_dir: str, c: float = 0.1) -> DataFrame:
    """Train and test accuracy of a linear SVM with C = 0.1 on the scaled features."""
    return _svm_accuracy(spark, tables_dir, "linear", c)


def rbf_svm_accuracy(spark: SparkSession, tables_dir: str, c: float = 1.0) -> DataFrame:
    """Train and test accuracy of a Gaussian-kernel SVM (gamma = 1/8, C = 1) approximated by
    random Fourier features."""
    return _svm_accuracy(spark, tables_dir, "rbf", c)


SVM_GRID = (("linear", 0.001), ("linear", 0.01), ("linear", 0.1),
            ("rbf", 0.001), ("rbf", 0.01), ("rbf", 0.1))


def svm_fold_results(spark: SparkSession, tables_dir: str, grid=SVM_GRID, folds: int = 10) -> list[tuple]:
    """Accuracy and fit time of every (kernel, C) candidate on every fold of the training rows.

    Returns ``(kernel, c, fold, accuracy, seconds)``. The fits of a kernel share their passes over the rows.
    """
    rows = scaled_split(spark, tables_dir).filter(F.col("split") == "train")
    dealt = stratified_folds(rows, folds).select(*SCALED, F.col(LABEL).cast("double").alias("label"), "fold")
    # The rows are few bytes but much work, so they are spread over all cores.
    train = checkpointed(dealt.repartition(spark.sparkContext.defaultParallelism))

    def run(kernel: str) -> list[tuple]:
        if kernel not in ("linear", "rbf"):
            raise ValueError(f"unknown kernel {kernel!r}")
        expand = fourier_map(len(SCALED), SVM_GAMMA) if kernel == "rbf" else None
        models = fit_fold_svms(train, SCALED, [c for k, c in grid if k == kernel], expand)
        scored = held_out_predictions(train, SCALED, models, expand)
        found = {
            (r["c"], r["fold"]): r["accuracy"]
            for r in scored.groupBy("c", "fold").agg(accuracy(scored, "label", "prediction").alias("accuracy")).collect()
        }
        return [(kernel, m.c, m.fold, found[m.c, m.fold], m.seconds) for m in models]

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return [row for results in pool.map(run, dict.fromkeys(k for k, _ in grid)) for row in results]


def _summarise(fold_rows: list[tuple]) -> list[tuple]:
    by: dict = {}
    for kernel, c, _, acc, sec in fold_rows:
        by.setdefault((kernel, c), []).append((acc, sec))
    out = []
    for (kernel, c), vals in by.items():
        accs = np.array([a for a, _ in vals])
        out.append((kernel, c, float(accs.mean()), float(accs.std()),
                    float(np.mean([s for _, s in vals]))))
    means = [m for _, _, m, _, _ in out]
    return [(k, c, m, s, 1 + sum(1 for o in means if o > m), t) for k, c, m, s, t in out]


def svm_grid_search(spark: SparkSession, tables_dir: str, out: str | None = None,
                    grid=SVM_GRID, folds: int = 10) -> DataFrame:
    """Stratified cross-validated search over kernel and C; the best candidate is refitted on all
    training rows and its train and test accuracy written to a report table."""
    out = out or output_dir(spark, "svm_grid_search")
    summary = _summarise(svm_fold_results(spark, tables_dir, grid, folds))
    best = min(summary, key=lambda r: (r[4], r[0], r[1]))
    rows = _svm_inputs(spark, tables_dir, best[0])
    train = rows.filter(F.col("split") == "train")
    model = fit_linear_svm(train, "label", best[1])
    scored = model.transform(rows).withColumn("prediction", F.col("prediction").cast("int"))
    report = _train_test_accuracy(scored).select(
        F.lit(best[0]).alias("kernel"), F.lit(best[1]).alias("c"), "train_accuracy", "test_accuracy"
    )
    write_table(report, f"{out}/refit")
    return spark.createDataFrame([(k, c, m, r) for k, c, m, _, r, _ in summary],
                                 "kernel string, c double, mean_accuracy double, rank int")


def cv_report(spark: SparkSession, tables_dir: str, grid=SVM_GRID, folds: int = 10) -> DataFrame:
    """Per SVM candidate: mean and population spread of fold accuracy, rank, mean fit time."""
    return spark.createDataFrame(
        _summarise(svm_fold_results(spark, tables_dir, grid, folds)),
        "kernel string, c double, mean_test_score double, std_test_score double, "
        "rank_test_score int, mean_fit_seconds double",
    )


# Reference SQL (DuckDB dialect) over views named after the tables.

_COMPLETE = " AND ".join(f"f{i} IS NOT NULL" for i in range(8))
_U100 = "CAST(('0x' || substr(md5('100:' || sample_id), 1, 8)) AS BIGINT) / 4294967296.0"

HOLDOUT_SPLIT_SQL = f"""
SELECT sample_id, CASE WHEN {_U100} < 0.3 THEN 'test' ELSE 'train' END AS split FROM star_samples
"""

ENTROPY_BY_LABEL_SQL = """
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE y <> 0) AS pos FROM star_samples),
p AS (SELECT n, pos, CASE WHEN n > 0 THEN (n - pos) / n END AS p0 FROM c)
SELECT n AS n_rows, pos AS positives,
       CASE WHEN n = 0 OR p0 = 0 OR p0 = 1 THEN 0.0
            ELSE -p0 * log2(p0) - (1 - p0) * log2(1 - p0) END AS entropy
FROM p
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH c AS (SELECT * FROM star_samples WHERE {_COMPLETE}),
m AS (SELECT {", ".join(f"avg(f{i}) AS m{i}, stddev_pop(f{i}) AS s{i}" for i in range(8))} FROM c)
SELECT sample_id, {", ".join(f"CASE WHEN s{i} > 0 THEN (f{i} - m{i}) / s{i} ELSE 0.0 END AS z{i}" for i in range(8))}
FROM c, m
"""

_ENT = "(CASE WHEN {n} > 0 AND {p} > 0 AND {p} < {n} THEN -({p} / {n}) * log2({p} / {n}) " \
       "- (1 - {p} / {n}) * log2(1 - {p} / {n}) ELSE 0.0 END)"

BEST_MEAN_SPLIT_SQL = f"""
WITH c AS (SELECT * FROM star_samples WHERE {_COMPLETE}),
m AS (SELECT {", ".join(f"avg(f{i}) AS m{i}" for i in range(8))} FROM c),
s AS (SELECT count(*)::DOUBLE AS n, (count(*) FILTER (WHERE y <> 0))::DOUBLE AS pos,
             {", ".join(f"(count(*) FILTER (WHERE f{i} <= m{i}))::DOUBLE AS l{i}, "
                        f"(count(*) FILTER (WHERE f{i} <= m{i} AND y <> 0))::DOUBLE AS lp{i}"
                        for i in range(8))}
      FROM c, m),
g AS ({" UNION ALL ".join(
    f"SELECT {i} AS feature, m{i} AS threshold, l{i} AS l, n - l{i} AS r, "
    f"{_ENT.format(n='n', p='pos')} - l{i} / n * {_ENT.format(n=f'l{i}', p=f'lp{i}')} "
    f"- (n - l{i}) / n * {_ENT.format(n=f'(n - l{i})', p=f'(pos - lp{i})')} AS gain FROM s, m"
    for i in range(8))}),
b AS (SELECT feature FROM g WHERE l > 0 AND r > 0 ORDER BY round(gain, 12) DESC, feature LIMIT 1)
SELECT CAST(feature AS INTEGER) AS feature, threshold, CAST(l AS BIGINT) AS left_rows,
       CAST(r AS BIGINT) AS right_rows, gain,
       coalesce(feature = (SELECT feature FROM b), false) AS best
FROM g
"""

BOOTSTRAP_COUNTS_SQL = f"""
WITH c AS (SELECT sample_id, row_number() OVER (ORDER BY sample_id) - 1 AS idx
           FROM star_samples WHERE {_COMPLETE}),
n AS (SELECT count(*) AS n FROM c),
d AS (SELECT t.range AS tree, j.range AS j FROM range(10) t, range((SELECT n FROM n)) j),
p AS (SELECT tree, CAST(floor(CAST(('0x' || substr(md5('0:' || tree || ':' || j), 1, 8)) AS BIGINT)
                    / 4294967296.0 * (SELECT n FROM n)) AS BIGINT) AS idx FROM d)
SELECT CAST(p.tree AS INTEGER) AS tree, c.sample_id, CAST(count(*) AS INTEGER) AS draws
FROM p JOIN c ON c.idx = p.idx GROUP BY p.tree, c.sample_id
"""
