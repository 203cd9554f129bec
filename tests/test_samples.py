"""Sample-model jobs: SQL-stated parts, NumPy cross-checks and a brute-force tree."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import models
from quarry.operators.models import regression_metrics, standardize
from quarry.operators.trees import binary_entropy, grow_trees, information_gain, predict
from quarry.plans import samples as q
from tests.sqlcheck import assert_same, duck_rows

CASES = [
    (q.holdout_split, q.HOLDOUT_SPLIT_SQL),
    (q.standardize_features, q.STANDARDIZE_FEATURES_SQL),
    (q.entropy_by_label, q.ENTROPY_BY_LABEL_SQL),
    (q.best_mean_split, q.BEST_MEAN_SPLIT_SQL),
    (q.bootstrap_counts, q.BOOTSTRAP_COUNTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, data_root, fn, sql, sf):
    tables = os.path.join(data_root, sf)
    assert_same(fn(spark, tables), sql, tables)


def test_entropy_and_gain_examples(spark):
    row = spark.range(1).select(
        binary_entropy(F.lit(9), F.lit(6)).alias("h"),
        information_gain(F.lit(6), F.lit(3), F.lit(2), F.lit(0)).alias("g"),
    ).first()
    assert row.h == pytest.approx(0.918296, abs=1e-6)
    assert row.g == pytest.approx(0.459148, abs=1e-6)


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "y double, p double")
    r = regression_metrics(df, "y", "p").first()
    assert (r.mae, r.rmse, r.rae, r.rse, r.r2) == pytest.approx(
        (1 / 3, math.sqrt(1 / 3), 0.5, 0.5, 0.5))


def test_standardize_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = standardize(df, ["a", "b"]).collect()
    assert [(r.z0, r.z1) for r in rows] == [(-1.0, 0.0), (1.0, 0.0)]


def test_xor_tree_terminates(spark):
    # Made-up rows: feature 0 constant, label = XOR of features 1 and 2.
    rows = [(0, 1, 5.0, float(a), float(b), int(a != b)) for a in (0, 1) for b in (0, 1)
            for _ in range(3)]
    df = spark.createDataFrame(rows, "tree int, w int, f0 double, f1 double, f2 double, y int")
    nodes = grow_trees(spark, df, ["f0", "f1", "f2"], "y", max_depth=10)
    assert nodes.agg(F.max("depth")).first()[0] == 2
    scored = predict(nodes, df, ["f0", "f1", "f2"], 10)
    assert scored.filter(F.col("prediction") != F.col("y")).count() == 0


def _load(tables):
    _, rows = duck_rows(
        "SELECT sample_id, f0, f1, f2, f3, f4, f5, f6, f7, y FROM star_samples "
        "WHERE " + " AND ".join(f"f{i} IS NOT NULL" for i in range(8)) + " ORDER BY sample_id",
        tables)
    a = np.array([[float(v) for v in r] for r in rows])
    return a[:, 0].astype(int), a[:, 1:9], a[:, 9].astype(int)


def _split(ids):
    import hashlib

    u = np.array([int(hashlib.md5(f"100:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in ids])
    return u < 0.3


def _h(y, w):
    n = w.sum()
    if n == 0:
        return 0.0
    p = w[y != 0].sum() / n
    return sum(-x * math.log2(x) for x in (p, 1 - p) if x > 0)


def _brute_tree(x, y, w, node, depth, max_depth, out):
    n, pos = w.sum(), w[y != 0].sum()
    leaf = pos == 0 or pos == n or depth == max_depth or (x.max(0) == x.min(0)).all()
    best = None
    if not leaf:
        for i in range(x.shape[1]):
            t = (w * x[:, i]).sum() / n
            left = x[:, i] <= t
            if 0 < w[left].sum() < n:
                g = _h(y, w) - w[left].sum() / n * _h(y[left], w[left]) \
                    - w[~left].sum() / n * _h(y[~left], w[~left])
                if best is None or round(g, 12) > best[0]:
                    best = (round(g, 12), i, t)
    if best is None:
        out[node] = (depth, int(n), int(pos), None, int(pos * 2 > n))
        return
    _, i, t = best
    out[node] = (depth, int(n), int(pos), i, None)
    left = x[:, i] <= t
    _brute_tree(x[left], y[left], w[left], 2 * node, depth + 1, max_depth, out)
    _brute_tree(x[~left], y[~left], w[~left], 2 * node + 1, depth + 1, max_depth, out)


def test_tree_matches_brute_force(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ids, x, y = _load(tables)
    train = ~_split(ids)
    expected = {}
    _brute_tree(x[train], y[train], np.ones(train.sum()), 1, 0, 5, expected)
    got = {r.node_id: (r.depth, r.n_rows, r.positives, r.feature, r.prediction)
           for r in q.decision_tree_nodes(spark, tables).collect()}
    assert got == expected


def test_least_squares_and_folds_match_numpy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ids, x, y = _load(tables)
    target, design = x[:, 0], np.column_stack([np.ones(len(x)), x[:, 1:]])
    coef = np.linalg.lstsq(design, target, rcond=None)[0]
    e = design @ coef - target
    r = q.regression_metrics_report(spark, tables).first()
    assert r.rmse == pytest.approx(math.sqrt((e ** 2).mean()), rel=1e-6)
    assert r.r2 == pytest.approx(1 - (e ** 2).sum() / ((target - target.mean()) ** 2).sum(), rel=1e-6)
    import hashlib

    folds = np.array([math.floor(5 * int(hashlib.md5(f"5:{i}".encode()).hexdigest()[:8], 16)
                                 / 2**32) for i in ids])
    got = {row.fold: row for row in q.kfold_regression(spark, tables).collect()}
    for k in range(5):
        tr, te = folds != k, folds == k
        c = np.linalg.lstsq(design[tr], target[tr], rcond=None)[0]
        ek = design[te] @ c - target[te]
        assert got[k].n_rows == te.sum()
        assert got[k].rmse == pytest.approx(math.sqrt((ek ** 2).mean()), rel=1e-6)


def test_pca_matches_numpy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ids, x, _ = _load(tables)
    z = (x - x.mean(0)) / x.std(0)
    zt = z[~_split(ids)]
    s = np.linalg.svd(zt - zt.mean(0), compute_uv=False)
    ratios = s ** 2 / (s ** 2).sum()
    got = sorted(q.pca_variance(spark, tables).collect(), key=lambda r: r.component)
    assert [r.singular_value for r in got] == pytest.approx(list(s), rel=1e-6)
    assert [r.explained_variance_ratio for r in got] == pytest.approx(list(ratios), rel=1e-6)


def test_linear_threshold_matches_numpy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ids, x, y = _load(tables)
    test = _split(ids)
    d = np.column_stack([np.ones(len(x)), x])
    c = np.linalg.lstsq(d[~test], y[~test], rcond=None)[0]
    pred = (d @ c >= 0.5).astype(int)
    r = q.linear_threshold_classifier(spark, tables).first()
    assert r.train_accuracy == pytest.approx((pred[~test] == y[~test]).mean())
    assert r.test_accuracy == pytest.approx((pred[test] == y[test]).mean())


def test_oob_coverage_follows_bags(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ids, _, y = _load(tables)
    bags = q.bootstrap_counts(spark, tables)
    in_all = bags.groupBy("sample_id").count().filter(F.col("count") == 10).count()
    r = q.bagged_forest_oob(spark, tables).first()
    assert r.n_rows == len(ids)
    assert r.covered == len(ids) - in_all
    assert r.oob_accuracy >= max(y.mean(), 1 - y.mean())


@pytest.mark.parametrize("fn", [q.forest_classifier_accuracy, q.linear_svm_accuracy,
                                q.rbf_svm_accuracy])
def test_classifiers_beat_majority(spark, data_root, fn):
    tables = os.path.join(data_root, "sf0.01")
    ids, _, y = _load(tables)
    test = _split(ids)
    r = fn(spark, tables).first()
    assert r.train_accuracy >= max(y[~test].mean(), 1 - y[~test].mean())
    assert r.test_accuracy >= max(y[test].mean(), 1 - y[test].mean())


def test_feature_importances_sum_to_one(spark, data_root):
    rows = q.forest_feature_importances(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(rows) == 8
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert sorted(r.rank for r in rows) == list(range(1, 9))


def test_stratified_folds_balance_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = q.complete_split(spark, tables).filter(F.col("split") == "train")
    folds = q.stratified_folds(rows, 10).groupBy("fold", "y").count().collect()
    per_label: dict = {}
    for r in folds:
        per_label.setdefault(r.y, []).append(r["count"])
    for counts in per_label.values():
        assert len(counts) == 10 and max(counts) - min(counts) <= 1


def test_tree_predictions_follow_its_nodes(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ids, x, y = _load(tables)
    nodes = {r.node_id: r for r in q.decision_tree_nodes(spark, tables).collect()}
    expected = {}
    for i in np.flatnonzero(_split(ids)):
        at = 1
        while nodes[at].prediction is None:
            at = 2 * at + int(x[i, nodes[at].feature] > nodes[at].threshold)
        expected[int(ids[i])] = (nodes[at].prediction, int(y[i]))
    rows = q.decision_tree_predict(spark, tables).collect()
    assert {r.sample_id: (r.prediction, r.y) for r in rows if r.prediction is not None} == expected


def test_first_trees_cut_at_a_depth_are_a_smaller_forest(spark, data_root):
    rows = q._forest_inputs(spark, os.path.join(data_root, "sf0.01")).persist()
    model = models.fit_forest(rows, "label", 7, 5)
    nodes = models.forest_nodes(spark, model)
    scored = model.transform(rows).toPandas()
    found = models.smaller_forest_predictions(scored[q.FEATURES].to_numpy(float), nodes, (1, 7), (0, 2, 5))
    assert (found[7, 5] == scored["prediction"]).all()
    first = np.array([model.trees[0].predict(v) for v in scored["features"][:50]])
    assert (found[1, 5][:50] == first).all()
    assert len(set(found[7, 0])) == 1 and (found[7, 2] != found[7, 5]).any()


def test_grid_searches_rank_their_candidates(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    ids, _, y = _load(tables)
    train = ~_split(ids)
    majority = max(y[train].mean(), 1 - y[train].mean())

    forests = q.forest_grid_search(spark, tables, trees=(3,), depths=(1, 4), folds=2).collect()
    assert [(r.num_trees, r.max_depth) for r in forests] == [(3, 1), (3, 4)]
    best = max(r.mean_accuracy for r in forests)
    assert best >= majority and all((r.rank == 1) == (r.mean_accuracy == best) for r in forests)

    grid = (("linear", 0.001), ("linear", 0.1))
    searched = q.svm_grid_search(spark, tables, scratch_dir, grid, folds=2).collect()
    report = q.cv_report(spark, tables, grid, folds=2).collect()
    assert {(r.kernel, r.c) for r in searched} == set(grid)
    assert {(r.kernel, r.c): r.mean_accuracy for r in searched} == pytest.approx(
        {(r.kernel, r.c): r.mean_test_score for r in report}, abs=0.02
    )
    refit = spark.read.parquet(f"{scratch_dir}/refit").first()
    assert (refit.kernel, refit.c) == next((r.kernel, r.c) for r in searched if r["rank"] == 1)
    assert refit.train_accuracy >= majority and all(r.std_test_score >= 0 for r in report)


@pytest.mark.parametrize("kernel", ["linear", "rbf"])
def test_svms_fitted_side_by_side_are_as_good_as_single_ones(spark, data_root, kernel):
    tables = os.path.join(data_root, "sf0.01")
    rows = q.stratified_folds(q._svm_inputs(spark, tables, kernel), 2).coalesce(1).persist()
    expand = models.fourier_map(len(q.SCALED), q.SVM_GAMMA) if kernel == "rbf" else None
    fitted = models.fit_fold_svms(rows.select(*q.SCALED, "label", "fold"), q.SCALED, (0.01, 0.1), expand)
    assert [(m.c, m.fold) for m in fitted] == [(0.01, 0), (0.01, 1), (0.1, 0), (0.1, 1)]
    for svm in fitted[1:3]:
        train = rows.filter(F.col("fold") != svm.fold)
        single = models.fit_linear_svm(train, "label", svm.c)
        local = train.select("features", "label").collect()
        x, y = np.array([r.features.toArray() for r in local]), np.array([2 * r.label - 1 for r in local])

        def cost(weights, intercept):
            return svm.c * np.maximum(0, 1 - y * (x @ weights + intercept)).sum() + weights @ weights / 2

        assert cost(svm.weights[:-1], svm.weights[-1]) <= 1.01 * cost(single.coefficients.toArray(), single.intercept)
    rows.unpersist()
