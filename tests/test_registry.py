import pytest
from pyspark.sql import functions as F

from quarry.functions.strings import like_contains, url_quote
from quarry.operators import paging, validation
from quarry.plans import registry


def test_like_folds_ascii_only_and_keeps_wildcards(spark):
    df = spark.createDataFrame([("ABC",), ("É",), ("a\\c",), (None,)], "name string")
    def got(t):
        return [r[0] for r in df.where(like_contains(F.col("name"), t)).collect()]
    assert got("a_c") == ["ABC", "a\\c"]
    assert got("é") == []
    assert got("\\") == ["a\\c"]
    assert len(got("")) == 4


def test_pages_of_891_rows(spark):
    df = spark.range(1, 892).withColumnRenamed("id", "k")
    summary = paging.page_summary(df, 20).first()
    assert (summary["total"], summary["pages"]) == (891, 45)
    page45 = paging.paginate(df, [F.col("k")], 45, 20).collect()
    assert len(page45) == 11 and page45[0]["position"] == 881
    assert paging.paginate(df, [F.col("k")], 46, 20).count() == 0
    assert paging.paginate(df, [F.col("k")], 1, -1).count() == 891
    assert paging.paginate(df, [F.col("k")], -3, 20).first()["position"] == 1


def test_age_range_rule_boundaries(spark):
    df = spark.createDataFrame([(None,), (0.0,), (120.0,), (120.01,), (-1.0,)], "age double")
    rule = validation.Rule("age", "range", low=0, high=120)
    assert [r[0] for r in df.select(rule.broken()).collect()] == [False, False, False, True, True]


def test_pages_concatenate_to_sorted_matches(spark, sf_small):
    whole = registry.search_page(registry.passengers(spark, sf_small), "a", 1, -1).orderBy("position")
    parts = [registry.search_page(registry.passengers(spark, sf_small), "a", p, 7) for p in range(1, 40)]
    joined = parts[0]
    for p in parts[1:]:
        joined = joined.unionByName(p)
    assert [r["passenger_id"] for r in joined.orderBy("position").collect()] == \
        [r["passenger_id"] for r in whole.collect()]


def test_rule_counts_cover_every_rule(spark, sf_small):
    rows = registry.passenger_rule_counts(spark, sf_small).collect()
    assert len(rows) == 20 and all(r["broken_rows"] >= 0 for r in rows)


def test_url_quote_matches_path_quoting(spark):
    df = spark.createDataFrame([("a b/c~*",)], "t string")
    assert df.select(url_quote(F.col("t"))).first()[0] == "a%20b/c~%2A"


@pytest.mark.parametrize("term", ["ra", "RA"])
def test_case_variants_match_alike(spark, sf_small, term):
    s = {r["term"]: r["total"] for r in registry.passenger_match_summary(spark, sf_small).collect()}
    assert s["ra"] == s["RA"]
    assert s[""] >= s["%"]
