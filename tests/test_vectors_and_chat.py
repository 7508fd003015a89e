import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import qa, reports
from quarry.functions import vectors as vf
from quarry.operators import vectors as vx
from quarry.operators import inference
from quarry.plans import modelling
from quarry.sources import buckets as bk


def test_cosine_hand_cases(spark):
    df = spark.createDataFrame([([1.0, 0.0], [1.0, 0.0, 9.0]), ([0.0, 0.0], [1.0, 1.0])],
                               "a array<float>, b array<float>")
    assert [r[0] for r in df.select(vf.cosine(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0]


def test_knn_never_returns_more_than_the_corpus(spark):
    corpus = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id long, vector array<float>")
    queries = spark.createDataFrame([(9, [1.0, 1.0])], "query_id long, qvec array<float>")
    hits = vx.knn(corpus, queries, 3, "dot").orderBy("rank").collect()
    assert [(h["rank"], h["id"]) for h in hits] == [(1, 1), (2, 2)]


@pytest.mark.parametrize("score", ["dot", "l2"])
def test_knn_across_tiles_equals_brute_force(spark, monkeypatch, score):
    monkeypatch.setattr(vx, "CORPUS_TILE_ROWS", 90)
    monkeypatch.setattr(vx, "QUERY_TILE_ROWS", 20)
    monkeypatch.setattr(vx, "PRODUCT_ROWS", 7)
    rng = np.random.default_rng(0)
    vectors, points = rng.normal(size=(400, 8)), rng.normal(size=(70, 8))
    vectors[200:230] = vectors[5]  # ties
    corpus = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "query_id long, qvec array<double>")
    hits = vx.knn(corpus, queries, 12, score).toPandas().sort_values(["query_id", "rank"])
    far = -(points[:, None] * vectors).sum(axis=2) if score == "dot" else ((points[:, None] - vectors) ** 2).sum(axis=2)
    best = np.lexsort((np.broadcast_to(np.arange(400), far.shape), far), axis=1)[:, :12]
    assert hits["id"].tolist() == best.ravel().tolist()
    np.testing.assert_allclose(hits["score"].abs(), np.abs(np.take_along_axis(far, best, 1)).ravel())
    assert vx.knn(corpus.limit(0), queries, 3, score).count() == vx.knn(corpus, queries.limit(0), 3, score).count() == 0


def test_audit_counts_the_searchable_ids(spark, sf_small):
    rows = reports.audit_qa_index(spark, sf_small).collect()
    indexed = {r["id"] for r in qa.build_qa_vector_index(spark, sf_small).select("id").collect()}
    assert len({r["id"] for r in rows}) == len(rows)
    assert {r["id"] for r in rows if r["well_formed"] > 0} == indexed
    assert {"ok", "missing"} <= {r["status"] for r in rows} <= {"ok", "missing", "orphan", "unusable", "zero"}


def test_a_collection_rewrites_only_touched_buckets(spark, sf_small, scratch):
    root = scratch + "/vectors"
    qa.write_qa_collection(spark, sf_small, root)
    before = {r["id"]: r["vector"] for r in vx.read_collection(spark, root).collect()}
    qa.write_qa_collection(spark, sf_small, root)
    assert list(bk.versions(spark, root)) == [0]  # a second build adds nothing
    held = min(before)
    batch = spark.createDataFrame([(-1, [3.0, 4.0], "2026-01-01"), (held, [9.0, 9.0], "2999-01-01"),
                                   (held + 1, [0.0, 2.0], "1999-01-01")], "id long, vector array<float>, indexed_at string")
    assert vx.merge_vectors(batch, root) <= 2
    after = {r["id"]: r["vector"] for r in vx.read_collection(spark, root).collect()}
    assert after.pop(-1) == pytest.approx([0.6, 0.8]) and after.pop(held + 1) == [0.0, 1.0]
    before.pop(held + 1, None)
    assert after == before


def test_unusable_vectors_are_reported(spark):
    rows = spark.createDataFrame([(1, None), (2, [1.0]), (3, [1.0, 2.0])], "id long, vector array<float>")
    assert {tuple(r) for r in vx.rejected_vectors(rows, "id", "vector", 2).collect()} == {(1, "null"), (2, "dimension 1")}


def _client():
    """A made-up model that tells what it was given, and fails on request."""
    def call(messages, options):
        if messages[-1]["content"] == "fail":
            raise ValueError("no answer")
        yield "|".join(f"{m['role']}:{m['content']}" for m in messages)
        yield str(options)
    return call


def test_requests_see_their_whole_history_once(spark):
    turns = spark.createDataFrame([(1, 2, "model", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (2, 1, "user", "z"),
                                   (None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    asked = spark.createDataFrame([(10, 1, "c", (0.5, None)), (11, 1, "fail", None), (12, 3, "d", (None, None)),
                                   (13, None, "e", None)],
                                  "input_id long, conv_id long, message string, options struct<temperature double, seed long>")
    got = {r["input_id"]: r for r in inference.answer_requests(turns, asked, _client).collect()}
    assert got[10]["reply"] == "user:a|assistant:b|user:c{'temperature': 0.5}"
    assert (got[11]["reply"], got[11]["error"]) == (None, "ValueError: no answer")
    assert got[12]["reply"] == "user:d{}" and got[13]["reply"] == "user:e{}"
    assert inference.answer_requests(turns, asked.limit(0), _client).count() == 0


def test_files_are_described_in_bounded_groups(spark):
    def client():
        def call(prompt, files):
            assert sum(len(content) for _, content in files[:-1]) < 10
            yield prompt + "".join(path for path, _ in files)
        return call
    files = spark.createDataFrame([("x", p, bytearray(b"12345")) for p in "abcdefg"] + [("y", "a", bytearray(b""))],
                                  "request_id string, path string, content binary")
    prompts = spark.createDataFrame([("x", "see "), ("y", "see "), ("z", "see ")], "request_id string, prompt string")
    got = {r["request_id"]: r for r in inference.describe_files(files, prompts, client, max_bytes=10).collect()}
    assert got["x"]["reply"].replace("see ", "").replace("\n", "") == "abcdefg" and "\n" in got["x"]["reply"]
    assert [got[k]["files"] for k in "xyz"] == [7, 1, 0] and got["z"]["reply"] == "see "


def test_scored_uploads_come_back_whole(spark, scratch):
    rows = spark.createDataFrame([(1, 7, "存活", None), (2, 8, "", 0.5)],
                                 "row_id long, upload_id long, predicted_text string, probability double")
    path = modelling.write_scored_uploads(rows, scratch + "/scored")
    assert sorted(modelling.read_scored_uploads(spark, path, rows.schema).collect()) == sorted(rows.collect())
    assert all('"probability":' in r["value"] and '"upload_id":' in r["value"] for r in spark.read.text(path).collect())


def test_requests_of_a_conversation_share_its_messages(spark):
    # A made-up conversation; copying its turns for every request would grow with the square of its length.
    def client():
        lists = []

        def call(messages, options):
            lists.append(messages)
            yield f"{len({id(m) for m in lists})} {len(messages)} {messages[-1]['content']}"
        return call

    turns = spark.range(30).selectExpr("1L conv_id", "id turn", "'user' role", "'hello' text")
    asked = spark.range(5).selectExpr("1L conv_id", "concat('ask ', id) message", "cast(null as map<string,string>) options")
    got = inference.answer_requests(turns, asked, client)
    assert sorted(r["reply"] for r in got.collect()) == [f"1 31 ask {i}" for i in range(5)]
