"""Book reader jobs: clauses, highlight spans, markup and speech requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.strings import url_quote
from quarry.operators import text as tx
from quarry.session import run_dir
from quarry.sources.tables import read_table

KEY = "doc_id"
SPEECH_LANG = "zh-TW"
SPEECH_URL = "https://speech.example/tts?ie=UTF-8&tl=zh-TW&q="
LEAD_CHARS = 10


def books(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "book_texts").select(KEY, "text")


def split_book_clauses(spark: SparkSession, base: str) -> DataFrame:
    return tx.split_clauses(books(spark, base), KEY, "text")


def clause_occurrence_spans(spark: SparkSession, base: str) -> DataFrame:
    """Every place each clause of a book occurs in that book, ignoring case."""
    return tx.clause_occurrences(books(spark, base), KEY, "text")


def number_spans(spark: SparkSession, base: str) -> DataFrame:
    return tx.number_spans(books(spark, base), KEY, "text")


def highlight_rules(text: str = "text") -> list:
    """The reader's rules, in order: first-clause matches, numbers, the lead."""
    t = F.col(text)
    clauses = tx.clause_array(t)
    first = tx.literal_occurrences(t, F.slice(clauses, 1, 1))
    nums = tx.number_matches(t)
    lead = F.array(F.struct(F.lit(0).alias("start"), F.least(F.lit(LEAD_CHARS), F.char_length(t)).alias("stop")))
    return [tx.classed(first, "yellow"), tx.classed(nums, "num"), tx.classed(lead, "lead")]


def annotate(df: DataFrame, text: str = "text") -> DataFrame:
    rows = df.where(F.col(text).isNotNull())
    return rows.select(KEY, text, tx.annotate_spans(highlight_rules(text)).alias("spans"))


def annotate_book_spans(spark: SparkSession, base: str) -> DataFrame:
    return annotate(books(spark, base)).select(KEY, "spans")


def highlight_book_texts(spark: SparkSession, base: str) -> DataFrame:
    spans = annotate(books(spark, base))
    return spans.select(KEY, tx.mark_spans(F.col("text"), F.col("spans")).alias("html"))


def speech_file_name(clause: Column, lang: str = SPEECH_LANG) -> Column:
    return F.concat(F.sha2(F.concat(F.lit(lang + "\n"), clause), 256), F.lit(".mp3"))


def speech_manifest(clauses: DataFrame, lang: str = SPEECH_LANG, url_prefix: str = SPEECH_URL) -> DataFrame:
    """One synthesis request per distinct clause: URL, output file name, books using it.

    (clause, book) pairs are de-duplicated map-side before the shuffle, so a
    clause shared by every book costs one row per partition.
    """
    per_clause = clauses.select("clause", KEY).distinct().groupBy("clause").agg(
        F.count(F.lit(1)).cast("long").alias("books"))
    return per_clause.select("clause", F.lit(lang).alias("lang"),
                             F.concat(F.lit(url_prefix), url_quote(F.col("clause"))).alias("url"),
                             speech_file_name(F.col("clause"), lang).alias("file_name"), "books")


def book_speech_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Write the manifest of all books as a table for the synthesis service, and return it."""
    path = run_dir(spark, "speech-manifest")
    speech_manifest(split_book_clauses(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def build_reading_playlists(spark: SparkSession, base: str) -> DataFrame:
    """Every book's clauses in order, each with its audio file and the place to highlight."""
    return tx.clause_places(books(spark, base), KEY, "text").select(
        KEY, "clause_no", "clause", speech_file_name(F.col("clause")).alias("file_name"), "start", "stop")


_CLAUSES = """
WITH p AS (
  SELECT doc_id, unnest(string_split_regex(text, '[\\n,.，。　]')) AS clause,
         unnest(generate_series(1, len(string_split_regex(text, '[\\n,.，。　]')))) AS i
  FROM book_texts WHERE text IS NOT NULL AND text <> '')
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY i) - 1 AS INTEGER) AS clause_no, clause
FROM p WHERE clause <> ''
"""

SPLIT_BOOK_CLAUSES_SQL = _CLAUSES

NUMBER_SPANS_SQL = """
WITH m AS (
  SELECT doc_id, regexp_extract_all(text, '[0-9]+(?:\\.[0-9]+)?') AS ms,
         string_split_regex(text, '[0-9]+(?:\\.[0-9]+)?') AS ps
  FROM book_texts WHERE text IS NOT NULL),
e AS (SELECT doc_id, ms, ps, unnest(generate_series(1, len(ms))) AS i FROM m WHERE len(ms) > 0)
SELECT doc_id,
  CAST(list_sum(list_transform(ps[1:i], lambda x: length(x)))
       + coalesce(list_sum(list_transform(ms[1:i - 1], lambda x: length(x))), 0) AS INTEGER) AS start,
  CAST(list_sum(list_transform(ps[1:i], lambda x: length(x)))
       + list_sum(list_transform(ms[1:i], lambda x: length(x))) AS INTEGER) AS stop,
  ms[i] AS match
FROM e
"""

CLAUSE_OCCURRENCE_SPANS_SQL = f"""
WITH c AS ({_CLAUSES}),
s AS (SELECT c.doc_id, c.clause_no, length(c.clause) AS l,
             string_split(lower(b.text), lower(c.clause)) AS ps
      FROM c JOIN book_texts b USING (doc_id)),
e AS (SELECT doc_id, clause_no, l, ps, unnest(generate_series(1, len(ps) - 1)) AS i FROM s WHERE len(ps) > 1)
SELECT doc_id, clause_no,
  CAST(list_sum(list_transform(ps[1:i], lambda x: length(x))) + (i - 1) * l AS INTEGER) AS start,
  CAST(list_sum(list_transform(ps[1:i], lambda x: length(x))) + i * l AS INTEGER) AS stop
FROM e
"""

BUILD_READING_PLAYLISTS_SQL = """
WITH p AS (
  SELECT doc_id, unnest(string_split_regex(text, '[\\n,.，。　]')) AS clause,
         unnest(generate_series(1, len(string_split_regex(text, '[\\n,.，。　]')))) AS i
  FROM book_texts WHERE text IS NOT NULL),
s AS (SELECT doc_id, clause, i, sum(length(clause) + 1) OVER (PARTITION BY doc_id ORDER BY i) - 1 AS stop FROM p)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY i) - 1 AS INTEGER) AS clause_no, clause,
       sha256('zh-TW' || chr(10) || clause) || '.mp3' AS file_name,
       CAST(stop - length(clause) AS INTEGER) AS start, CAST(stop AS INTEGER) AS stop
FROM s WHERE clause <> ''
"""
