"""Linear models, scaling, principal components, support vector machines and forests.

Everything that grows with the data runs as Spark aggregations or MLlib fits. Only fixed-size
model summaries reach the driver: a (p+1) x (p+1) Gram matrix for least squares, a p x p
covariance matrix for principal components, and fitted coefficients.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Generator, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import discard, output_dir


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows with every feature present."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.filter(cond)


def gram_sums(df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()) -> DataFrame:
    """Sums of x_i x_j and x_i y for x = (1, features), plus y^2 — one aggregation per group.

    These sums are additive, so training sets that differ by a fold are obtained by subtraction.
    """
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = []
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(xs[i] * y).alias(f"xy_{i}"))
    aggs.append(F.sum(y * y).alias("yy"))
    return df.groupBy(*by).agg(*aggs)


def _unpack(row: dict, p: int) -> tuple[np.ndarray, np.ndarray]:
    a = np.zeros((p, p))
    b = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            a[i, j] = a[j, i] = row[f"xx_{i}_{j}"] or 0.0
        b[i] = row[f"xy_{i}"] or 0.0
    return a, b


def solve_normal_equations(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least-squares coefficients from X'X and X'y (minimum-norm when singular)."""
    return np.linalg.lstsq(a, b, rcond=None)[0]


def least_squares(df: DataFrame, features: Sequence[str], label: str) -> np.ndarray:
    """Ordinary least squares with an intercept: coefficients, intercept first."""
    row = gram_sums(df, features, label).first().asDict()
    return solve_normal_equations(*_unpack(row, len(features) + 1))


def fold_least_squares(
    df: DataFrame, features: Sequence[str], label: str, fold: str,
) -> dict[int, np.ndarray]:
    """Coefficients per fold k fitted on all other folds, from one grouped aggregation."""
    p = len(features) + 1
    per_fold = {r[fold]: _unpack(r.asDict(), p) for r in gram_sums(df, features, label, [fold]).collect()}
    total_a = sum(a for a, _ in per_fold.values())
    total_b = sum(b for _, b in per_fold.values())
    return {k: solve_normal_equations(total_a - a, total_b - b) for k, (a, b) in per_fold.items()}


def linear_prediction(coef: Sequence[float], features: Sequence[str]) -> Column:
    """intercept + sum of coefficient * feature."""
    expr = F.lit(float(coef[0]))
    for c, f in zip(coef[1:], features):
        expr = expr + F.lit(float(c)) * F.col(f)
    return expr


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: mae, rmse, rae, rse and r2 = 1 - rse (relative to predicting the mean)."""
    mean = df.agg(F.avg(label)).first()[0]
    e = F.col(prediction) - F.col(label)
    d = F.col(label) - F.lit(mean)
    sums = df.agg(
        F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
        F.sum(F.abs(e)).alias("sae"), F.sum(e * e).alias("sse"),
        F.sum(F.abs(d)).alias("sad"), F.sum(d * d).alias("ssd"),
    )
    return sums.select(
        F.col("mae").cast("double"), F.sqrt("mse").alias("rmse"),
        F.try_divide(F.col("sae"), F.col("sad")).alias("rae"),
        F.try_divide(F.col("sse"), F.col("ssd")).alias("rse"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("ssd"))).alias("r2"),
    )


def standardize(df: DataFrame, features: Sequence[str], keep: Sequence[str] = (),
                prefix: str = "z") -> DataFrame:
    """Zero mean, unit population variance per feature; a constant feature becomes 0.

    The means and deviations are fitted by one aggregation and applied as literals, so the
    scaling is a plain projection inside each task.
    """
    moments = df.agg(
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)],
    ).first()
    cols = []
    for i, f in enumerate(features):
        m, s = moments[f"m{i}"], moments[f"s{i}"]
        if s is not None and s > 0:
            cols.append(((F.col(f) - F.lit(m)) / F.lit(s)).alias(f"{prefix}{i}"))
        else:
            cols.append(F.lit(0.0).alias(f"{prefix}{i}"))
    return df.select(*keep, *cols)


def principal_components(df: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, int]:
    """Eigenvalues (descending) of the sample covariance of ``features``, and the row count."""
    p = len(features)
    xs = [F.col(f).cast("double") for f in features]
    aggs = [F.count("*").alias("n")] + [F.sum(x).alias(f"s{i}") for i, x in enumerate(xs)]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first().asDict()
    n = row["n"]
    s = np.array([row[f"s{i}"] or 0.0 for i in range(p)])
    c = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            c[i, j] = c[j, i] = row[f"c{i}_{j}"] or 0.0
    cov = (c - np.outer(s, s) / n) / (n - 1)
    vals = np.sort(np.clip(np.linalg.eigvalsh(cov), 0.0, None))[::-1]
    return vals, n


def accuracy(_df: DataFrame, label: str, prediction: str) -> Column:
    """Aggregate expression: share of rows whose prediction equals the label."""
    return F.avg((F.col(label) == F.col(prediction)).cast("double"))


def with_vector(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add an MLlib vector column built from numeric columns."""
    return df.withColumn(out, array_to_vector(F.array(*[F.col(f).cast("double") for f in features])))


def fourier_map(
    num_features: int, gamma: float, components: int = 256, seed: int = 0,
) -> Callable[[np.ndarray], np.ndarray]:
    """The map of ``fourier_features`` as a function from a matrix of rows to one of their new features."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(num_features, components))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    return lambda x: math.sqrt(2.0 / components) * np.cos(x @ w + b)


def fourier_features(
    df: DataFrame, features: Sequence[str], gamma: float, components: int = 256, seed: int = 0,
    out: str = "features",
) -> DataFrame:
    """Random Fourier features approximating the Gaussian kernel exp(-gamma |x - x'|^2)
    (Rahimi and Recht, 2007): z_k(x) = sqrt(2/D) cos(w_k . x + b_k), w_k ~ N(0, 2 gamma I),
    b_k ~ U(0, 2 pi).

    The map is a dense (rows x p) by (p x D) product, so it runs as an Arrow-batched pandas UDF
    doing one NumPy matrix product per batch; the D x p projection is a fixed parameter.
    """
    expand = fourier_map(len(features), gamma, components, seed)

    @F.pandas_udf("array<double>")
    def project(x: pd.DataFrame) -> pd.Series:
        return pd.Series(list(expand(x.to_numpy(dtype=float))))

    packed = F.struct(*[F.col(f).cast("double") for f in features])
    return df.withColumn(out, array_to_vector(project(packed)))


def fit_linear_svm(train: DataFrame, label: str, c: float, n_rows: int | None = None,
                   features_col: str = "features", max_iter: int = 100):
    """Soft-margin linear SVM (hinge loss, squared L2 penalty, intercept) with penalty ``C``.

    ``C * sum(hinge) + |w|^2 / 2`` equals, divided by ``C n``, MLlib's mean hinge loss with
    ``regParam = 1 / (C n)``.
    """
    n = n_rows if n_rows is not None else train.count()
    svm = LinearSVC(featuresCol=features_col, labelCol=label, regParam=1.0 / (c * n),
                    standardization=False, fitIntercept=True, maxIter=max_iter)
    return svm.fit(train)


def minimum_search(size: int, max_iter: int = 100, tol: float = 1e-6) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """L-BFGS from zero: yields points, is sent the value and gradient at each, and returns the best."""
    x, steps = np.zeros(size), []
    value, slope = yield x
    for _ in range(max_iter):
        direction, shares = -slope, []
        for move, change in reversed(steps):
            shares.append(move @ direction / (move @ change))
            direction = direction - shares[-1] * change
        if steps:
            move, change = steps[-1]
            direction = direction * (move @ change) / (change @ change)
        for (move, change), share in zip(steps, reversed(shares)):
            direction = direction + (share - change @ direction / (move @ change)) * move
        fall, rate = direction @ slope, 1.0 if steps else 1.0 / max(1.0, float(np.linalg.norm(slope)))
        if fall >= 0:
            return x
        new_value, new_slope = yield x + rate * direction
        while new_value > value + 1e-4 * rate * fall:
            rate /= 2
            if rate < 1e-8:
                return x
            new_value, new_slope = yield x + rate * direction
        move, change, gain = rate * direction, new_slope - slope, value - new_value
        if move @ change > 1e-10 * (change @ change):
            steps = [*steps[-9:], (move, change)]
        x, value, slope = x + move, new_value, new_slope
        if gain <= tol * abs(value):
            return x
    return x


class FoldSvm(NamedTuple):
    """A linear SVM fitted without one fold; the last weight is the intercept."""

    c: float
    fold: int
    weights: np.ndarray
    seconds: float  # until it was fitted


def _svm_matrix(batch: pd.DataFrame, features: Sequence[str], expand: Callable | None) -> np.ndarray:
    x = batch[list(features)].to_numpy(float)
    x = expand(x) if expand else x
    return np.hstack([x, np.ones((len(x), 1))])


def _hinge_sums(train: DataFrame, features: Sequence[str], points: np.ndarray, held_out: np.ndarray, expand: Callable | None) -> np.ndarray:
    """For each column of ``points``: the summed hinge loss and its gradient over all folds but its own."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((points.shape[1], len(points) + 1))
        for batch in batches:
            x, y = _svm_matrix(batch, features, expand), 2 * batch["label"].to_numpy(float)[:, None] - 1
            loss = 1 - y * (x @ points)
            active = (loss > 0) & (batch["fold"].to_numpy()[:, None] != held_out)
            total[:, 0] += np.where(active, loss, 0).sum(0)
            total[:, 1:] -= (active * y).T @ x
        yield pd.DataFrame({"model": range(len(total)), "sums": list(total)})

    found = train.mapInPandas(sums, "model int, sums array<double>").groupBy("model").agg(
        Summarizer.sum(array_to_vector("sums")).alias("sums")
    ).collect()
    return np.array([r["sums"].toArray() for r in sorted(found, key=lambda r: r["model"])])


def fit_fold_svms(
    train: DataFrame, features: Sequence[str], cs: Sequence[float], expand: Callable | None = None, max_iter: int = 100,
) -> list[FoldSvm]:
    """The SVMs of ``fit_linear_svm`` for each penalty and each ``fold`` of ``train`` left out.

    All are fitted side by side: each pass over the rows (features, ``label``, ``fold``) evaluates the
    next point of every one. ``expand`` maps the features inside the tasks, so that the wider rows are never stored.
    """
    began, counts = time.perf_counter(), dict(train.groupBy("fold").count().collect())
    size = len(features) if expand is None else expand(np.zeros((1, len(features)))).shape[1]
    tasks = [(c, fold, sum(counts.values()) - counts[fold]) for c in cs for fold in sorted(counts)]
    searches = [minimum_search(size + 1, max_iter) for _ in tasks]
    points, fitted = {i: next(search) for i, search in enumerate(searches)}, {}
    while points:
        order = list(points)
        held_out = np.array([tasks[i][1] for i in order])
        sums = _hinge_sums(train, features, np.array([points[i] for i in order]).T, held_out, expand)
        for i, found in zip(order, sums):
            c, fold, n = tasks[i]
            inner = np.append(points[i][:-1], 0.0)  # the intercept has no penalty
            try:
                points[i] = searches[i].send((found[0] / n + inner @ inner / (2 * c * n), found[1:] / n + inner / (c * n)))
            except StopIteration as end:
                del points[i]
                fitted[i] = FoldSvm(c, fold, end.value, time.perf_counter() - began)
    return [fitted[i] for i in range(len(tasks))]


def held_out_predictions(
    train: DataFrame, features: Sequence[str], models: Sequence[FoldSvm], expand: Callable | None = None,
) -> DataFrame:
    """(c, fold, label, prediction) of each row by the models that were fitted without its fold."""
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _svm_matrix(batch, features, expand)
            for model in models:
                own = (batch["fold"] == model.fold).to_numpy()
                yield batch.loc[own, ["fold", "label"]].assign(c=model.c, prediction=(x[own] @ model.weights > 0).astype(float))

    return train.mapInPandas(predict, "c double, fold int, label double, prediction double")


def fit_forest(train: DataFrame, label: str, num_trees: int = 10, max_depth: int = 30,
               seed: int = 100, features_col: str = "features"):
    """Random forest classifier; each split considers about sqrt(p) random features."""
    forest = RandomForestClassifier(
        featuresCol=features_col, labelCol=label, numTrees=num_trees, maxDepth=max_depth,
        featureSubsetStrategy="sqrt", seed=seed, cacheNodeIds=True, maxMemoryInMB=1024,
    )
    return forest.fit(train)


class ForestNodes(NamedTuple):
    """All trees of a fitted forest in arrays; a leaf is its own child on both sides."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray  # of label 1 among the training rows of the node


def forest_nodes(spark: SparkSession, model) -> ForestNodes:
    """The nodes of a two-class forest over numbers, read from its saved form.

    The model as a whole is in the memory of the driver already, and so can its nodes be.
    """
    path = output_dir(spark, "forest")
    model.write().save(path)
    split = F.col("nodeData.split")
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", F.col("nodeData.id").alias("id"), F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"), F.greatest(split["featureIndex"], F.lit(0)).alias("feature"),
        F.coalesce(F.try_element_at(split["leftCategoriesOrThreshold"], F.lit(1)), F.lit(0.0)).alias("threshold"),
        (F.col("nodeData.impurityStats")[1] / (F.col("nodeData.impurityStats")[0] + F.col("nodeData.impurityStats")[1])).alias("share"),
    ).toPandas().sort_values(["treeID", "id"])
    discard(spark, path)
    roots = np.flatnonzero(nodes["id"] == 0)
    first, own = roots[nodes["treeID"]], np.arange(len(nodes))
    left, right = (np.where(nodes[side] < 0, own, first + nodes[side]) for side in ("left", "right"))
    return ForestNodes(roots, *(nodes[c].to_numpy() for c in ("feature", "threshold")), left, right, nodes["share"].to_numpy())


def smaller_forest_predictions(
    features: np.ndarray, nodes: ForestNodes, trees: Sequence[int], depths: Sequence[int],
) -> dict[tuple[int, int], np.ndarray]:
    """Labels by forests of the first trees only, cut at a depth, for each number of trees and depth.

    A tree that stops at a depth predicts from the training rows of the node it has reached. Trees
    vote with the share of label 1 there, as the whole forest does.
    """
    at = np.broadcast_to(nodes.roots, (len(features), len(nodes.roots)))
    rows, found = np.arange(len(features))[:, None], {}
    for depth in range(max(depths) + 1):
        if depth in depths:
            votes = np.cumsum(nodes.share[at], axis=1)
            found |= {(n, depth): (2 * votes[:, n - 1] > n).astype(int) for n in trees}
        below = features[rows, nodes.feature[at]] <= nodes.threshold[at]
        at = np.where(below, nodes.left[at], nodes.right[at])
    return found


def smaller_forest_hits(
    rows: DataFrame, features: Sequence[str], label: str, nodes: ForestNodes, trees: Sequence[int], depths: Sequence[int],
) -> DataFrame:
    """Correct predictions of each smaller forest (``num_trees``, ``max_depth``, ``hits``, ``rows``)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):  # bounds rows times trees
                part = batch.iloc[first : first + 500]
                found = smaller_forest_predictions(part[list(features)].to_numpy(float), nodes, trees, depths)
                yield pd.DataFrame(
                    [(n, depth, int((y == part[label]).sum()), len(part)) for (n, depth), y in found.items()],
                    columns=["num_trees", "max_depth", "hits", "rows"],
                )

    return rows.select(*features, label).mapInPandas(
        count, "num_trees int, max_depth int, hits bigint, rows bigint"
    ).groupBy("num_trees", "max_depth").agg(F.sum("hits").alias("hits"), F.sum("rows").alias("rows"))
