"""Keyed tables stored in hash buckets, of which an update rewrites only those it touches.

Version ``v=N`` of a table holds a folder for each bucket that it changed; the current
table is the newest folder of every bucket. A version counts once it is complete, so
readers never see half an update, and an update that runs again replaces its own version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 256


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def versions(spark: SparkSession, root: str) -> dict[int, str]:
    """The complete versions below ``root``, newest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    found = {int(f.getPath().getName()[2:]): f.getPath().toString() for f in fs.listStatus(path)
             if f.getPath().getName().startswith("v=")}
    done = spark._jvm.org.apache.hadoop.fs.Path
    return {n: found[n] for n in sorted(found, reverse=True) if fs.exists(done(found[n], "_SUCCESS"))}


def bucket_folders(spark: SparkSession, root: str, below: int | None = None) -> dict[int, str]:
    """The newest folder of each bucket, looking only at versions under ``below`` if given."""
    newest: dict[int, str] = {}
    for number, folder in versions(spark, root).items():
        if below is None or number < below:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path):
                name = status.getPath().getName()
                if name.startswith("bucket="):
                    newest.setdefault(int(name[7:]), status.getPath().toString())
    return newest


def read_folders(spark: SparkSession, folders: list[str], schema) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_buckets(rows: DataFrame, root: str, version: int) -> None:
    """Write ``rows``, the whole new content of every bucket in column ``bucket``, as one version."""
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/v={version:012d}")
