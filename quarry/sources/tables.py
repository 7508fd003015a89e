"""Table scans over Parquet snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Full scan of table ``name`` stored under ``base``.

    Filters and projections applied later are pushed into the Parquet scan by
    Catalyst, so callers select only what they need.
    """
    return spark.read.parquet(table_path(base, name))


def write_snapshot(df: DataFrame, path: str, sort_by: list[str] | None = None) -> str:
    """Write ``df`` as a new immutable snapshot at ``path``.

    Sorting within files by the key gives min/max statistics that let later
    key lookups skip row groups.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(path)
    return path
