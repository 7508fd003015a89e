"""Golden evaluation case: 110 negatives, 69 positives and a 59-point curve."""

from fractions import Fraction

from quarry.operators import evaluation as ev

CURVE = ("0/0 0/1 0/14 1/14 1/24 2/24 2/26 3/26 3/28 3/29 4/29 4/35 5/35 5/37 6/37 6/40 10/40 10/44 13/44 13/45 "
         "15/45 15/47 19/47 19/49 21/49 21/55 27/55 27/56 28/56 30/56 30/57 34/57 34/59 39/59 39/60 40/60 41/61 "
         "56/61 58/61 60/61 60/62 64/62 64/63 66/63 66/64 67/64 74/64 86/64 88/64 97/64 97/67 101/67 101/68 "
         "103/68 105/68 106/68 106/69 109/69 110/69").split()


def scored_table(spark):
    """Each curve step gets its own descending score with its new negatives and positives."""
    pts = [tuple(int(x) for x in p.split("/")) for p in CURVE]
    rows = []
    for i in range(1, len(pts)):
        dfp, dtp = pts[i][0] - pts[i - 1][0], pts[i][1] - pts[i - 1][1]
        score = 1.0 - i / 100.0
        rows += [(0, score)] * dfp + [(1, score)] * dtp
    return spark.createDataFrame(rows, "label int, score double")


def test_golden_auc(spark):
    row = ev.roc_auc(scored_table(spark), "label", "score").first()
    assert (row["positives"], row["negatives"]) == (69, 110)
    assert abs(row["auc"] - float(Fraction(12751, 15180))) < 1e-12


def test_golden_curve_drops_two_collinear_points(spark):
    curve = ev.roc_curve(scored_table(spark), "label", "score").orderBy("idx").collect()
    assert len(curve) == 57
    got = {f"{r['fp']}/{r['tp']}" for r in curve}
    assert got == set(CURVE) - {"58/61", "103/68"}
    assert ev.thin_curve(ev.roc_curve(scored_table(spark), "label", "score"), 60).count() == 57


def test_metrics_from_golden_counts(spark):
    rows = [(0, 0)] * 98 + [(0, 1)] * 12 + [(1, 0)] * 25 + [(1, 1)] * 44
    df = spark.createDataFrame(rows, "label int, pred int")
    m = ev.classification_metrics(df, "label", "pred").first()
    assert abs(m["accuracy"] - 142 / 179) < 1e-12 and abs(m["precision"] - 44 / 56) < 1e-12
    assert abs(m["recall"] - 44 / 69) < 1e-12 and abs(m["f1"] - 0.704) < 1e-12
    op = ev.operating_point(df, "label", "pred").first()
    assert abs(op["fpr"] - 12 / 110) < 1e-12 and abs(op["tpr"] - 44 / 69) < 1e-12
    cells = {(r["actual"], r["predicted"]): r["count"] for r in ev.confusion_matrix(df, "label", "pred").collect()}
    assert cells == {(0, 0): 98, (0, 1): 12, (1, 0): 25, (1, 1): 44}


def test_no_predicted_positives_gives_zero_precision(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "label int, pred int")
    m = ev.classification_metrics(df, "label", "pred").first()
    assert m["precision"] == 0.0 and m["f1"] == 0.0


def test_one_class_gives_empty_curve_and_null_auc(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.5)], "label int, score double")
    assert ev.roc_curve(df, "label", "score").count() == 0
    assert ev.roc_auc(df, "label", "score").first()["auc"] is None


def test_nearest_point_ties_take_smaller_idx(spark):
    curve = spark.createDataFrame([(0, 0.0, 0.0), (1, 0.2, 0.5), (2, 0.4, 0.9)], "idx int, fpr double, tpr double")
    targets = spark.createDataFrame([(0.1,), (0.3,)], "target double")
    got = {r["target"]: r["idx"] for r in ev.nearest_points(curve, targets).collect()}
    assert got == {0.1: 0, 0.3: 1}


def test_results_do_not_depend_on_partitioning(spark):
    df = scored_table(spark)
    a = ev.roc_curve(df.repartition(1), "label", "score").orderBy("idx").collect()
    b = ev.roc_curve(df.repartition(7), "label", "score").orderBy("idx").collect()
    assert a == b
