"""Text jobs: clause splitting, match spans, span annotation and markup.

Each text is handled in its own row: clauses come from a JVM ``split``;
finding every match of a literal or a pattern with its offsets runs in an
Arrow-batched pandas UDF over whole texts, and so does markup. No text is ever joined to its own clauses, which would copy a
long text once per clause.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import spans as sp

# The reader's clause delimiters: newline, comma, full stop, and the full-width
# comma, ideographic full stop and ideographic space.
CLAUSE_DELIMITERS = "\n,.，。　"
CLAUSE_SPLIT = "[" + CLAUSE_DELIMITERS.replace("\n", "\\n").replace(".", "\\.") + "]"
# A number: ASCII digits, optionally a '.' and more digits.
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

SPAN_TYPE = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType()),
    T.StructField("cls", T.StringType())]))
OCCURRENCE_TYPE = T.ArrayType(T.StructType([
    T.StructField("clause_no", T.IntegerType()), T.StructField("start", T.IntegerType()),
    T.StructField("stop", T.IntegerType())]))
NUMBER_TYPE = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType()),
    T.StructField("match", T.StringType())]))


def clause_array(text: Column) -> Column:
    """Delimiter-free runs of ``text``, empty pieces dropped; null for null text."""
    return F.filter(F.split(text, CLAUSE_SPLIT, -1), lambda piece: piece != F.lit(""))


def split_clauses(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row per (key, clause_no, clause), numbered from 0 in text order."""
    return df.select(key, F.posexplode(clause_array(F.col(text))).alias("clause_no", "clause")).select(
        key, F.col("clause_no").cast("int"), "clause")


def clause_places(df: DataFrame, key: str, text: str) -> DataFrame:
    """The clauses of ``split_clauses`` with their own place [start, stop) in the text.

    Delimiters are one character each, so a piece starts after all earlier
    pieces and their delimiters. A window holds the pieces of one row's text.
    """
    pieces = (df.select(key, text).withColumn("_row", F.monotonically_increasing_id())
              .select(key, "_row", F.posexplode(F.split(text, CLAUSE_SPLIT, -1)).alias("_at", "clause")))
    so_far = Window.partitionBy("_row").orderBy("_at")
    length = F.char_length("clause")
    stop = F.sum(length + 1).over(so_far) - 1
    return (pieces.select(key, (F.count_if(F.col("clause") != "").over(so_far) - 1).cast("int").alias("clause_no"),
                          "clause", (stop - length).cast("int").alias("start"), stop.cast("int").alias("stop"))
            .where("clause <> ''"))


def _occurrences_of(text: str | None, needles) -> list[dict]:
    if text is None or needles is None:
        return []
    low = sp.simple_lower(text)
    out = []
    seen: dict[str, list[int]] = {}
    for i, needle in enumerate(needles):
        n_low = sp.simple_lower(needle)
        if n_low not in seen:
            seen[n_low] = sp.literal_starts(low, n_low)
        for s in seen[n_low]:
            out.append({"clause_no": i, "start": s, "stop": s + len(needle)})
    return out


@F.pandas_udf(OCCURRENCE_TYPE)
def literal_occurrences(text: pd.Series, needles: pd.Series) -> pd.Series:
    """For each needle (numbered by position), every case-insensitive match in the text."""
    return pd.Series([_occurrences_of(t, n) for t, n in zip(text, needles)])


_NUMBER_RE = re.compile(NUMBER_PATTERN)


@F.pandas_udf(NUMBER_TYPE)
def number_matches(text: pd.Series) -> pd.Series:
    """Every number in each text with its code-point offsets."""
    return pd.Series([[] if t is None else
                      [{"start": a, "stop": b, "match": m} for a, b, m in sp.pattern_spans(t, _NUMBER_RE)]
                      for t in text])


def occurrence_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The matches of each text in batches of (key, text, clauses), one text at a time."""
    places = pa.schema([(name, pa.int32()) for name in OCCURRENCE_TYPE.elementType.names])
    for batch in batches:
        for i in range(batch.num_rows):
            found = _occurrences_of(batch.column(1)[i].as_py(), batch.column(2)[i].as_py())
            if found:
                keys = batch.column(0).take(pa.array([i] * len(found)))
                yield pa.RecordBatch.from_arrays([keys, *pa.RecordBatch.from_pylist(found, places).columns],
                                                 names=[batch.schema.names[0], *places.names])


def clause_occurrences(df: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (key, clause_no, start, stop): every match of every clause in its own text.

    A text's matches leave the task before the next text is searched, as there may be many more of them than clauses.
    """
    texts = df.select(key, F.col(text).alias("text"), clause_array(F.col(text)).alias("clauses"))
    return texts.mapInArrow(occurrence_batches, T.StructType([texts.schema[key], *OCCURRENCE_TYPE.elementType.fields]))


def number_spans(df: DataFrame, key: str, text: str) -> DataFrame:
    found = df.select(key, number_matches(F.col(text)).alias("nums"))
    return found.select(key, F.inline("nums"))


@F.pandas_udf(SPAN_TYPE)
def resolve_overlaps(spans: pd.Series) -> pd.Series:
    """Greedy overlap resolution of each row's span list (see ``spans.resolve_overlaps``)."""
    res = []
    for row in spans:
        items = [] if row is None else [(s["start"], s["stop"], s["cls"]) for s in row]
        res.append([{"start": a, "stop": b, "cls": c} for a, b, c in sp.resolve_overlaps(items)])
    return pd.Series(res)


def classed(spans: Column, cls: str) -> Column:
    """Tag a (start, stop, ...) span array with a class name."""
    return F.transform(spans, lambda s: F.struct(s["start"].cast("int").alias("start"),
                                                 s["stop"].cast("int").alias("stop"),
                                                 F.lit(cls).alias("cls")))


def annotate_spans(rules: list[Column]) -> Column:
    """Concatenate span rules in order, drop empty spans, then resolve overlaps."""
    listed = F.filter(F.concat(*rules), lambda s: s["stop"] > s["start"])
    return resolve_overlaps(listed)


@F.pandas_udf(T.StringType())
def mark_spans(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Escaped markup of each text with <mark> tags around its spans; each text is cut once, from start to end."""
    return pd.Series([None if t is None or found is None else
                      sp.mark_spans(t, [(s["start"], s["stop"], s["cls"]) for s in found])
                      for t, found in zip(text, spans)], dtype=object)
