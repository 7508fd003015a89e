"""The corpus pipeline on the smallest tables."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import packing


def test_stages_hand_on_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small).checkpoint()
        assert tuple(docs.columns) == corpus_pipeline.COLUMNS
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] and counts[4]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.where("piece = 0").count() == counts[4]


def test_documents_with_null_or_shared_ids_stay(spark):
    texts = [" ".join(f"{name}{i * i % 97}" for i in range(80)) for name in ("red", "green", "blue", "grey", "pink")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (4, texts[2]), (4, texts[3]), (4, texts[3]),
            (9, texts[3]), (None, texts[4]), (7, texts[4])]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").checkpoint()
    expected = {(None, texts[0]), (None, texts[1]), (4, texts[2]), (4, texts[3]), (7, texts[4])}
    assert kept.count() == 5 and {(r["doc_id"], r["text"]) for r in kept.collect()} == expected
    # Without ids, each source still gets its own share: b, with twice the weight of a, is repeated.
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(
        [(None, t, "en", s, len(t)) for t, s in zip(texts[:4], "aabb")], docs.schema), "")
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["b"] > counts["a"]


def test_packed_sequences_hold_the_token_ids(spark, scratch):
    # Made-up texts, of which the second is longer than a sequence.
    texts = ["one small step", "many more words " * 2000, "", "the end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    corpus_pipeline.pack(spark, docs, "").write.parquet(f"{scratch}/packed")
    packed = spark.read.parquet(f"{scratch}/packed").toPandas()
    packed["ids"] = [np.frombuffer(ids, "<u4").tolist() for ids in packed["ids"]]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    for doc_id, pieces in packed.sort_values("piece").groupby("doc_id"):
        expected = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert pieces["ids"].sum() == expected
    for _, pieces in packed.groupby("sequence_id"):  # in the order in which they were written
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
        assert len(pieces["ids"].sum()) <= packing.SEQUENCE_TOKENS
