import json
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quarry.operators import forests
from quarry.operators import training as tr
from quarry.plans import modelling
from quarry.plans import features as fp


def test_grid_validation():
    assert len(tr.expand_grid({"n_estimators": [1, 2, 3], "max_depth": [1, 2, 3, 4],
                               "min_samples_split": [2, 3, 4, 5, 6]})) == 60
    with pytest.raises(ValueError):
        tr.expand_grid({"n_estimators": [1, 2, 3, 4], "max_depth": [1, 2, 3, 4], "min_samples_split": [2, 3, 4, 5]})
    with pytest.raises(ValueError):
        tr.expand_grid({"min_samples_split": [1]})
    grid = tr.expand_grid({"min_samples_split": [5, 5, 7]})
    assert list(grid[0]) == ["max_depth", "min_samples_split", "n_estimators"]
    assert [(g["min_samples_split"], g["n_estimators"]) for g in grid[:4]] == [(5, 100), (5, 200), (5, 300), (7, 100)]


def test_forests_that_share_trees_learn_the_rule(spark):
    rows = [([float(i % 10), float(i % 7)], float(i % 10 > 4), i // 10 % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "f array<double>, label double, fold int").withColumn(
        "features", array_to_vector("f"))
    combos = tr.expand_grid({"n_estimators": [2, 5], "max_depth": [3], "min_samples_split": [2]})
    scores = tr.cross_validate_forests(df, "fold", 2, lambda train: lambda part: part, combos,
                                       lambda p, seed: tr.random_forest(p, 2, seed))
    assert len(scores) == 2 and all(0.9 < s <= 1 for s in scores)


def test_logistic_regression_reaches_the_optimum(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3)) * np.array([1.0, 10.0, 0.1])
    y = (x @ np.array([1.0, -0.2, 3.0]) + rng.normal(size=300) > 0).astype(float)
    c = 0.1
    w = np.zeros(4)
    xa = np.hstack([x, np.ones((300, 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = c * xa.T @ (p - y) + np.r_[w[:3], 0.0]
        hess = c * (xa.T * (p * (1 - p))) @ xa + np.diag([1.0, 1.0, 1.0, 0.0])
        w -= np.linalg.solve(hess, grad)
    df = spark.createDataFrame([([float(v) for v in r], float(t)) for r, t in zip(x, y)],
                               "f array<double>, label double").select(array_to_vector("f").alias("features"), "label")
    model = tr.logistic_regression(c, 300).fit(df)
    got = np.array([r[0] for r in model.transform(df).select(tr.positive_probability()).collect()])
    want = 1 / (1 + np.exp(-xa @ w))
    assert np.max(np.abs(got - want) / want) < 1e-4


def test_uploads_without_a_model_input_are_refused(spark, scratch):
    # Made-up uploads.
    with open(os.path.join(scratch, "7.csv"), "w") as fh:
        fh.write('row_id,row_no,pclass,sex,age,sibsp,parch,fare,embarked,name,extra\n'
                 '1,1, 3 ,male,NaN,,0,"7,5",S,"A ""b""\nc",z\n')
    with open(os.path.join(scratch, "8.csv"), "w") as fh:
        fh.write("row_id,row_no,pclass,sex,age,sibsp,parch\n2,1,3,male,1,1,1\n")
    rows, refused = fp.land_uploads(spark, scratch)
    assert [tuple(r) for r in rows.collect()] == [
        (1, 7, 1, " 3 ", "male", None, None, "0", "7,5", "S", 'A "b"\nc', None)]
    assert [tuple(r) for r in refused.collect()] == [("8.csv", ["fare", "embarked"])]


def test_logistic_settings_are_fitted_side_by_side_in_few_passes(spark, monkeypatch):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 2)) * [1, 200]
    label = x[:, 0] + x[:, 1] / 300 + rng.normal(size=400) > 0.8
    df = spark.createDataFrame([(i % 2, row.tolist(), float(y)) for i, (row, y) in enumerate(zip(x, label))],
                               "fold int, f array<double>, label double").withColumn("features", array_to_vector("f")).cache()
    combos = modelling.logistic_candidate().combos
    passes, sums = [], tr.logistic_sums
    monkeypatch.setattr(tr, "logistic_sums", lambda *args: passes.append(1) or sums(*args))
    together = tr.cross_validate_logistic(df, "fold", 2, lambda train: lambda part: part, combos)
    assert len(passes) <= 12
    assert together == pytest.approx(tr.cross_validate(df, "fold", 2, lambda train: lambda part: part, combos, tr.fit_logistic))
    one_class = df.where("label = 1")
    assert tr.cross_validate_logistic(one_class, "fold", 2, lambda train: lambda part: part, combos[:2]) == [1.0, 1.0]


def test_candidates_of_both_kinds_are_compared_and_explained(spark, sf_small):
    forests = modelling.forest_candidate({"n_estimators": [5], "max_depth": [4], "min_samples_split": [10]})
    logistic = modelling.logistic_candidate((0.1,))
    report, model, searches = modelling.train_and_evaluate(spark, sf_small, [forests, logistic])
    rows = report.orderBy("position").collect()
    assert [r["name"] for r in rows] == ["RandomForest", "LogisticRegression"]
    assert [len(s) for s in searches] == [1, 2] and rows[1]["cv_score"] == max(searches[1])
    test = modelling.registry_split(spark, sf_small).where("split = 'test'")
    found = modelling.input_reliance(model, test, shuffles=2).collect()
    assert sorted(r["rank"] for r in found) == list(range(1, 8))
    whole = max(r["test_accuracy"] for r in rows)
    assert all(abs(r["loss"] + r["shuffled_accuracy"] - whole) < 1e-12 for r in found)


def separable(spark):
    """Forty rows, of which the last five are of class 1."""
    return spark.createDataFrame([([float(i), 0.0], float(i >= 35)) for i in range(40)], "f array<double>, label double").select(
        array_to_vector("f").alias("features"), "label")


def test_split_size_bounds_the_node_that_is_split_not_its_children(spark):
    rows = separable(spark)
    found = tr.random_forest({"n_estimators": 25, "min_samples_split": 20}, 2).fit(rows).transform(rows)
    assert found.where("prediction <> label").count() == 0


def test_smaller_trees_are_upper_parts_of_larger_ones():
    rng = np.random.default_rng(3)
    cells, counts = rng.integers(0, 9, (400, 3), np.uint8), rng.integers(0, 4, (400, 2))
    deep, flat = (forests.grow_tree(cells, counts, 2, depth, 2, np.random.default_rng(5)) for depth in (np.inf, 3))
    assert deep["depth"][-1] > 3 and flat["depth"][-1] == 3
    cut_off = forests.shares_under_limits(deep, [(3, 2)])[0][forests.leaves(deep, forests.first_children(deep), cells)]
    assert (cut_off == flat["share"][forests.leaves(flat, forests.first_children(flat), cells)]).all()


def test_the_best_cut_of_each_node_is_the_purest_one():
    rng = np.random.default_rng(4)
    value, node, drawn = rng.integers(0, 6, 90), np.sort(rng.integers(0, 9, 90)), rng.integers(1, 4, (2, 90)).astype(float)
    purity, cut = forests.best_cuts(value, drawn, node, 9, 6)
    for n in range(9):
        def pure(at):
            sides = [drawn[:, (node == n) & side].sum(axis=1) for side in (value <= at, value > at)]
            return sum((side ** 2).sum() / side.sum() for side in sides)
        found = [pure(at) for at in range(value[node == n].max()) if (value[node == n] <= at).any()]
        lowest = value[node == n].min()
        assert purity[n] == pytest.approx(max(found)) and cut[n] == lowest + int(np.argmax(found))


def test_rows_of_a_forest_search_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def features(i):
        made.add(1)
        return [float(i % 10)]

    rows = spark.range(40).select(F.lit(0).alias("part"), (F.col("id") >= 30).alias("held"), features("id").alias("x"),
                                  (F.col("id") % 10 > 4).cast("double").alias("label"))
    found = forests.forest_scores(rows, 1, 1, [(3, 2)], [5], 42)
    assert made.value == 40 and found == {(0, 0, 5): 1.0}


def test_holdout_rows_are_predicted_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def probability(i):
        made.add(1)
        return i / 20

    rows = spark.range(20).select((F.col("id") % 2).cast("int").alias("survived"), probability("id").alias("probability_1"))
    report = modelling.holdout_report(rows.withColumn("predicted", (F.col("probability_1") > 0.5).cast("int")))
    assert made.value == 20 and sum(map(sum, report["confusion_matrix"])) == 20


def test_a_saved_forest_gives_the_same_probabilities(spark, scratch):
    rows = separable(spark)
    model = PipelineModel([tr.random_forest({"n_estimators": 7, "max_depth": 2}, 2).fit(rows)])
    model.save(f"{scratch}/model")
    before, after = (m.transform(rows).select("features", "probability").collect()
                     for m in (model, PipelineModel.load(f"{scratch}/model")))
    assert before == after and len({r["probability"] for r in before}) > 1
