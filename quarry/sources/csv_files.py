"""Headered CSV files."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Quotes inside a cell are doubled; cells may hold commas, backslashes, line breaks and outer spaces.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
NULL_CELLS = ("", "NaN", "nan")


def cell(name: str) -> Column:
    """The text of a CSV cell; empty and NaN cells are null."""
    return F.when(~F.col(name).isin(*NULL_CELLS), F.col(name))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headered CSV files with the columns of ``schema``, a DDL string, in that order.

    A malformed row or number fails the read. Cells may hold line breaks, so one
    task reads each file; large exports should come as several files.
    """
    columns = [c.split() for c in schema.split(", ")]
    text = ", ".join(f"{name} string" for name, _ in columns)
    rows = spark.read.options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST").schema(text).csv(path)
    return rows.select(*[cell(name).cast(kind).alias(name) for name, kind in columns])


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` to a new folder of CSV files that ``read_csv`` reads back."""
    df.write.options(**CSV_OPTIONS, quoteAll="true", emptyValue="").csv(path)
    return path


def read_uploads(files: DataFrame, required: tuple[str, ...], extra: tuple[str, ...] = ()) -> DataFrame:
    """The lines of headered CSV ``files(file_name, content)``, whose columns may differ.

    Returns file_name, missing and the ``required`` and ``extra`` columns as text,
    empty and NaN cells being null. A file that lacks a required column gives one
    row that names all it lacks in ``missing``, which is null for all lines.
    """
    names = [*required, *extra]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["content"]):
                lines = csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
                missing = [c for c in required if c not in (lines.fieldnames or ())]
                cells = [[None]] if missing else [[line.get(c) for c in names] for line in lines]
                rows = pd.DataFrame(cells, columns=names[:1] if missing else names, dtype=object).reindex(columns=names)
                rows.insert(0, "file_name", file_name)
                rows.insert(1, "missing", [missing or None] * len(rows))
                yield rows.astype(object)

    columns = ", ".join(f"{c} string" for c in names)
    found = files.select("file_name", "content").mapInPandas(parse, f"file_name string, missing array<string>, {columns}")
    return found.select("file_name", "missing", *[cell(c).alias(c) for c in names])
