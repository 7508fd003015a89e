import os
import random
import re
import time

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.functions import spans as sp
from quarry.operators import text as tx
from quarry.plans import books


def test_clause_split_hand_case(spark):
    df = spark.createDataFrame([(1, "a, b..3.14"), (2, None), (3, "")], "doc_id long, text string")
    got = [r["clause"] for r in tx.split_clauses(df, "doc_id", "text").orderBy("doc_id", "clause_no").collect()]
    assert got == ["a", " b", "3", "14"]


def test_literal_spans_hand_case():
    assert sp.literal_starts(sp.simple_lower("AaAaa"), "aa") == [0, 2]
    assert sp.literal_starts("abc", "") == []


def test_overlap_resolution_hand_cases():
    assert sp.resolve_overlaps([(0, 5, None), (3, 8, None), (1, 4, None)]) == [(0, 5, None), (1, 4, None)]
    assert sp.resolve_overlaps([(0, 5, None), (0, 3, None)]) == [(0, 5, None)]
    assert sp.resolve_overlaps([(0, 3, None), (0, 5, None)]) == [(0, 3, None), (0, 5, None)]


def test_markup_hand_case(spark):
    df = spark.createDataFrame([("a<b",)], "t string").withColumn(
        "s", F.array(F.struct(F.lit(0).alias("start"), F.lit(1).alias("stop"), F.lit(None).cast("string").alias("cls")),
                     F.struct(F.lit(1).alias("start"), F.lit(3).alias("stop"), F.lit(None).cast("string").alias("cls"))))
    assert df.select(tx.mark_spans(F.col("t"), F.col("s"))).first()[0] == "<mark>a</mark><mark>&lt;b</mark>"


def test_full_width_delimiters_and_non_bmp_text(spark):
    # Made-up text with full-width punctuation, an ideographic space and emoji.
    text = "第一句，第二句。3.5 😀好　End"
    df = spark.createDataFrame([(7, text)], "doc_id long, text string")
    clauses = [r["clause"] for r in tx.split_clauses(df, "doc_id", "text").orderBy("clause_no").collect()]
    assert clauses == ["第一句", "第二句", "3", "5 😀好", "End"]
    nums = [(r["start"], r["stop"]) for r in tx.number_spans(df, "doc_id", "text").collect()]
    assert nums == [(8, 11)]


def test_highlight_matches_direct_rendering(spark, sf_small):
    bt = pd.read_parquet(os.path.join(sf_small, "book_texts.parquet"))
    got = {r["doc_id"]: r["html"] for r in books.highlight_book_texts(spark, sf_small).collect()}
    num = re.compile(tx.NUMBER_PATTERN)
    for r in bt.itertuples():
        if r.text is None:
            continue
        clauses = [p for p in re.split("[" + re.escape(tx.CLAUSE_DELIMITERS) + "]", r.text) if p]
        rules = []
        if clauses:
            rules += [(s, s + len(clauses[0]), "yellow")
                      for s in sp.literal_starts(sp.simple_lower(r.text), sp.simple_lower(clauses[0]))]
        rules += [(a, b, "num") for a, b, _ in sp.pattern_spans(r.text, num)]
        rules += [(0, min(10, len(r.text)), "lead")]
        kept = sp.resolve_overlaps([x for x in rules if x[1] > x[0]])
        assert got[r.doc_id] == sp.mark_spans(r.text, kept)


def test_speech_manifest_names(spark):
    import hashlib
    df = spark.createDataFrame([(1, "a b/c~*"), (2, "a b/c~*")], "doc_id long, clause string")
    r = books.speech_manifest(df).first()
    assert r["url"].endswith("q=a%20b/c~%2A") and r["books"] == 2
    assert r["file_name"] == hashlib.sha256("zh-TW\na b/c~*".encode()).hexdigest() + ".mp3"


def _crosses(span, kept):
    return (kept[0] < span[0] < kept[1]) != (kept[0] < span[1] < kept[1])


def test_overlap_index_equals_comparing_all_pairs():
    draw = random.Random(3)
    for size in [0, 1, 5, 40, 300]:
        spans = [(a, a + draw.randrange(0, 12), None) for a in (draw.randrange(size * 3) for _ in range(size))]
        kept = []
        for span in spans:
            if not any(_crosses(span, k) for k in kept):
                kept.append(span)
        assert sp.resolve_overlaps(spans) == kept


def test_a_long_text_with_many_spans_is_marked_in_seconds(spark):
    text = "12 <b>, " * 250_000
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    html = books.annotate(df).select(tx.mark_spans(F.col("text"), F.col("spans"))).first()[0]
    assert html.count("<mark") == html.count("</mark>") >= 250_000
    assert re.sub("</?mark[^>]*>", "", html) == sp.escape_markup(text)
    assert time.monotonic() - started < 60


def test_matches_leave_text_by_text():
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": ["a,A,b", None, "b"], "clauses": [["a", "A", "b"], None, ["b"]]})
    got = [batch.to_pydict() for batch in tx.occurrence_batches(iter([texts]))]
    assert [batch["doc_id"] for batch in got] == [[1] * 5, [3]]
    assert got[0]["clause_no"] == [0, 0, 1, 1, 2] and got[0]["start"] == [0, 2, 0, 2, 4]
