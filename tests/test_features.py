from pyspark.sql import functions as F

from quarry.operators import features as fx
from quarry.plans import features as fp


def test_fill_values_hand_cases(spark):
    rows = [(1.0, 9, "S", 10), (2.0, 9, "S", 9), (3.0, 7, "C", 9), (10.0, 7, "C", 10), (None, None, None, None)]
    df = spark.createDataFrame(rows, "a double, b int, port string, size int")
    got = {r["column"]: r for r in fx.column_fills(df, ["a", "b"], ["port", "size"]).collect()}
    assert (got["a"]["median"], got["b"]["median"], got["port"]["mode"], got["size"]["mode"]) == (2.5, 8.0, "C", "9")
    assert got["port"]["categories"] == ["C", "S"] and {r["missing_rows"] for r in got.values()} == {1}
    for nothing in (df.limit(0), df.where("a is null")):
        assert all(r["median"] is None and r["mode"] is None and r["categories"] == []
                   for r in fx.column_fills(nothing, ["a", "b"], ["port", "size"]).collect())


def test_coercion_hand_cases(spark):
    # Made-up upload rows with blank, NaN, padded and malformed cells.
    rows = [(1, 1, 1, " 3 ", "male", "", "", " 1 ", "7.25", ""),
            (2, 1, 2, "3rd", "female", "NaN", "1", "0", "abc", "S"),
            (3, 1, 3, "", " ", "22.0000", "nan", "", "1,5", "q")]
    df = spark.createDataFrame(rows, "row_id long, upload_id long, row_no int, pclass string, sex string, "
                                     "age string, sibsp string, parch string, fare string, embarked string") \
        .withColumn("name", F.lit("x")).withColumn("ticket", F.lit("t"))
    got = {r["row_id"]: r for r in fp.coerce_requests(df).collect()}
    assert (got[1]["pclass"], got[1]["age"], got[1]["sibsp"], got[1]["embarked"], got[1]["error"]) == \
        (3, None, 0, None, None)
    assert got[2]["error"] == "malformed:pclass,malformed:fare"
    assert got[3]["error"] == "missing:pclass,missing:sex,malformed:fare"
    assert got[3]["age"] == 22.0 and got[3]["sibsp"] == 0 and got[3]["embarked"] == "q"


def test_missing_upload_columns_are_all_named(spark):
    df = spark.createDataFrame([(1, "3")], "row_id long, pclass string")
    try:
        fp.coerce_requests(df)
    except ValueError as e:
        assert "sex" in str(e) and "embarked" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_unseen_category_gives_zeros(spark):
    cats = spark.createDataFrame([(["C", "Q", "S"], "X")], "c array<string>, v string")
    assert cats.select(fx.one_hot(F.col("v"), F.col("c"))).first()[0] == [0, 0, 0]


def test_split_has_exact_class_quotas(spark, sf_mid):
    split = fp.stratified_holdout_split(spark, sf_mid).collect()
    n = len(split)
    t = -(-n // 5)
    by = {}
    for r in split:
        by.setdefault(r["survived"], []).append(r["split"])
    tests = {c: v.count("test") for c, v in by.items()}
    assert sum(tests.values()) == t
    for c, v in by.items():
        assert abs(tests[c] - t * len(v) / n) < 1
    assert len({r["passenger_id"] for r in split}) == n


def test_split_does_not_depend_on_partitioning(spark, sf_small):
    train = fp.registry_train(spark, sf_small).select("passenger_id", "survived")
    a = {r[0]: r[2] for r in fx.stratified_split(train.repartition(1), "survived", "passenger_id").collect()}
    b = {r[0]: r[2] for r in fx.stratified_split(train.repartition(5), "survived", "passenger_id").collect()}
    assert a == b


def test_folds_are_balanced(spark, sf_mid):
    folds = fp.stratified_folds(spark, sf_mid).collect()
    sizes = [sum(1 for r in folds if r["fold"] == f) for f in range(5)]
    assert max(sizes) - min(sizes) <= 1
    for c in (0, 1):
        per = [sum(1 for r in folds if r["fold"] == f and r["survived"] == c) for f in range(5)]
        assert max(per) - min(per) <= 1


def test_approx_median_within_rank_error(spark, sf_mid):
    exact = {r["column"]: r for r in fp.impute_passenger_numbers(spark, sf_mid).collect()}
    approx = {r["column"]: r for r in fp.approx_passenger_medians(spark, sf_mid).collect()}
    train = fp.registry_train(spark, sf_mid)
    for c in ("age", "fare"):
        assert approx[c]["missing_rows"] == exact[c]["missing_rows"]
        vals = sorted(r[0] for r in train.select(c).where(F.col(c).isNotNull()).collect())
        m, v = len(vals), approx[c]["fill_value"]
        lo, hi = vals.index(v) + 1, m - vals[::-1].index(v)
        assert lo - 0.01 * m <= m / 2 <= hi + 0.01 * m


def test_medians_do_not_depend_on_the_number_of_tasks(spark, monkeypatch):
    rows = spark.createDataFrame([(float(i % 7), float(i)) for i in range(30)], "a double, b double")
    found = []
    for values in (3, 100):
        monkeypatch.setattr(fx, "VALUES_PER_TASK", values)
        found.append({r["column"]: r["median"] for r in fx.column_fills(rows, ["a", "b"], []).collect()})
    assert found == [{"a": 3.0, "b": 14.5}] * 2
