"""Vector search, embedding groups, url filter and revisits on small rows made up for the tests."""

import math

import numpy as np
import pytest

from quarry.llm import embedding_dedup, graph_search, url_filter
from quarry.llm.revisits import canonical_url, resolve_revisits

VECTORS = "vec_id long, embedding array<float>, key int"
ODD = [(9001, None, 0), (9002, [0.0] * 16, 0), (9003, [float("nan")] + [1.0] * 15, 0), (9004, [None] + [1.0] * 15, 0),
       (9005, [math.inf] * 16, 0)]


def _vectors(n, seed=0):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n, 16)).astype(np.float32)
    points[n // 2:n // 2 + 30] = points[3]  # exact copies
    points[-40:] = points[:40] + rng.normal(scale=0.06, size=(40, 16))
    return points


def test_graph_search_recall_and_ties(spark):
    points = _vectors(900)
    table = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)] + ODD, VECTORS)
    found = graph_search.nearest_vectors(table, table.where("vec_id % 10 = 3"), 10).toPandas()
    exact, hits = points.astype(np.float64), 0
    for query, rows in found.sort_values("rank").groupby("query_id"):
        far = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(len(far)), far))[:10]
        hits += len(set(best) & set(rows["vec_id"]))
        np.testing.assert_allclose(rows["score"], far[rows["vec_id"]], rtol=1e-12)
        assert rows["rank"].tolist() == list(range(1, 11))
        if query == 3:
            assert rows["vec_id"].tolist() == list(range(450, 460))
    assert found["query_id"].nunique() == 90 and hits >= 0.95 * 900
    assert graph_search.nearest_vectors(table.limit(0), table).count() == 0
    assert graph_search.nearest_vectors(table.where("vec_id < 3"), table.where("vec_id = 1")).count() == 2


def test_embedding_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 25)
    points = _vectors(700, seed=2)
    table = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)] + ODD, VECTORS)
    got = embedding_dedup.embedding_groups(table, visits=None, cell_rows=60).toPandas().set_index("vec_id").sort_index()
    unit = points.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    group = np.arange(len(points))
    for _ in range(20):
        group = np.array([min(group[i], *group[near[i]]) if near[i].any() else group[i] for i in range(len(group))])
    assert near.sum() > 900
    assert got["n_links"].loc[:699].tolist() == near.sum(axis=1).tolist()
    assert got["component_id"].loc[:699].tolist() == group.tolist()
    assert got["kept"].loc[:699].tolist() == (group == np.arange(len(group))).tolist()
    assert got.loc[9001:, "n_links"].sum() == 0 and got.loc[9001:, "kept"].all()
    assert embedding_dedup.embedding_groups(table.limit(0)).count() == 0
    assert embedding_dedup.embedding_groups(table.where("vec_id > 9000")).count() == 5


@pytest.mark.parametrize("most_centres", [2_048, 6])
def test_a_few_visits_find_nearly_all_links(spark, most_centres):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3_000, 64))
    near = points[:600] + rng.normal(scale=0.3, size=(600, 64))  # cosines of 0.93 to 0.98
    points = np.concatenate([points, near])
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = embedding_dedup.embedding_groups(table, cell_rows=100, most_centres=most_centres).toPandas()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum() - len(unit)
    assert links > 800 and 0.9 * links <= got["n_links"].sum() <= links


def test_embeddings_of_two_widths_and_null_ids_never_link(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0, 0.0]), (3, [1.0, 2.0]), (None, [1.0, 2.0]), (None, None), (3, [2.0, 4.0])]
    got = embedding_dedup.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in got if r["vec_id"]) == [
        (1, 2, 1, True), (2, 0, 2, True), (3, 2, 1, False), (3, 2, 1, False)]
    assert [(r["n_links"], r["component_id"]) for r in got if not r["vec_id"]] == [(0, None)] * 2


def test_url_rules_and_reputation(spark):
    urls = ["HTTP://WWW.Example.ORG/en/12?x", "http://example.org/en/2#a", "https://a.example.org/es/", "http://x.com/fr/1",
            "http://notexample.org/es/", "http://x.com/de/1", "x.com/fr/", None, "http://h.net?q=/a", "http://bad.net/1",
            "http://new.bad.net/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([("bad.net", True)] * 60 + [("h.net", False)] * 60 + [("y.com", False)] * 60,
                                     "host string, bad boolean")
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages, labelled).collect()}
    assert [got[i]["rule"] for i in range(9)] == [
        "example.org/en/1", "org/", "example.org/es/", "com/fr/", "org/", "com/de/", None, None, None]
    assert (got[0]["host"], got[0]["path"]) == ("www.example.org", "/en/12")
    assert (got[8]["host"], got[8]["path"]) == ("h.net", "") and (got[7]["host"], got[6]["path"]) == ("", "")
    assert [got[i]["verdict"] for i in (0, 1, 3, 5, 8, 9)] == ["block", "allow", "allow", "block", "allow", "block"]
    assert url_filter.filter_urls(pages.limit(0), labelled.limit(0)).count() == 0


def test_labels_reach_urls_with_a_final_slash(spark, scratch):
    urls = [f"http://bad.net/en/{i}/" for i in range(60)] + [f"http://good.net/en/{i}.html" for i in range(60, 120)]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    spark.createDataFrame([(i, int(i < 60), 1) for i in range(120)], "doc_id long, toxic int, quality int") \
        .write.parquet(f"{scratch}/labels.parquet")
    verdicts = {(r["host"], r["verdict"]) for r in url_filter.filtered_urls(spark, scratch).collect()}
    assert verdicts == {("bad.net", "block"), ("good.net", "allow")}


def test_revisits_take_the_latest_earlier_response(spark):
    def record(i, url, hour, kind, etag=None, status=None, **headers):
        named = [("ETag", etag)] * (etag is not None) + [(k.replace("_", "-"), v) for k, v in headers.items()]
        return i, url, f"2026-01-01 {hour}", kind, status or (200 if kind == "response" else 304), named or None, None

    rows = [record(1, "http://A.com:80/x#top", "01:00", "response", "v1", Content_Type="text/html", Date="1"),
            record(2, "http://a.com/x", "02:00", "revisit", 'W/v1', Content_Type="none", date="2"),
            record(3, "http://a.com/x", "03:00", "response", "v2"), record(4, "http://a.com/x", "03:30", "revisit", "v1"),
            record(5, "http://a.com/x", "03:40", "response", "v3", status=500), record(6, "http://a.com/x", "09:00", "revisit", "v2"),
            record(7, "http://a.com/x", "00:30", "revisit", "v1"), record(8, None, "05:00", "revisit")]
    schema = ("record_id long, url string, captured_at string, kind string, status int, "
              "headers array<struct<name: string, value: string>>, digest string")
    records = spark.createDataFrame(rows + rows[:2], schema).selectExpr(
        "* except (captured_at)", "cast(captured_at as timestamp) captured_at")
    got = {r["record_id"]: r for r in resolve_revisits(records).collect()}
    assert {i: (r["state"], r["source_id"]) for i, r in got.items()} == {
        1: ("full", 1), 2: ("resolved", 1), 3: ("full", 3), 4: ("changed", None), 5: ("full", None), 6: ("resolved", 3),
        7: ("missing", None), 8: ("missing", None)}
    assert sorted(tuple(h) for h in got[2]["headers"]) == [("Content-Type", "text/html"), ("ETag", "W/v1"), ("date", "2")]
    # Without an id nothing is lost; of two records with one id always the same one is taken.
    odd = [record(None, "http://a.com/x", "04:00", "revisit", "v1"), record(None, "http://b.com/", "04:00", "response", "v9"),
           record(9, "http://b.com/", "06:00", "revisit", "v9"), record(9, "http://a.com/x", "02:30", "revisit", "v1")]
    unnamed = spark.createDataFrame(rows + odd, schema).selectExpr(
        "* except (captured_at)", "cast(captured_at as timestamp) captured_at").repartition(5)
    found = resolve_revisits(unnamed).collect()
    assert sorted(r["state"] for r in found if r["record_id"] is None) == ["full", "missing"]
    assert [(r["url"], r["source_id"]) for r in found if r["record_id"] == 9] == [("http://a.com/x", 1)] and len(found) == 11
    assert got[2]["status"] == 200 and resolve_revisits(records.limit(0)).count() == 0


def test_canonical_urls(spark):
    from pyspark.sql import functions as F
    urls = spark.createDataFrame([("HTTPS://A.b:443?",), ("http://a.b/C?d=E#f",), ("x",), (None,)], "url string")
    assert [r[0] for r in urls.select(canonical_url(F.col("url"))).collect()] == ["https://a.b/", "http://a.b/C?d=E", "x", ""]


def test_a_search_task_holds_one_graph_and_one_block_of_queries(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "BLOCK_QUERIES", 20)
    points = np.random.default_rng(4).normal(size=(90, 4))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "key long, vector array<double>")
    index = graph_search.build_index(rows, shard_rows=30)
    found = graph_search.search_index(index, rows.withColumnRenamed("key", "query_id"), 1)
    assert "FlatMapCoGroupsInPandas" in found._jdf.queryExecution().executedPlan().toString()
    hits = found.toPandas()
    assert len(hits) == 90 * index.count()
    assert (hits.query("score == 0")["query_id"] == hits.query("score == 0")["key"]).sum() == 90
