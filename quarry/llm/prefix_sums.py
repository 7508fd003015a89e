"""Running totals inside groups that may be very large."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

BUCKET_BITS = 10


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def hash_bucket(hashed: Column) -> Column:
    """The leading bits of a 64-bit hash: a bucket that follows the order of unsigned hashes."""
    return F.shiftrightunsigned(hashed, 64 - BUCKET_BITS)


def running_total(rows: DataFrame, group: list[str], bucket: Column, order: list[Column],
                  value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same group.

    Rows are ordered by ``bucket``, then by ``order``. A window never holds more
    than one bucket of a group: the totals of earlier buckets arrive through a
    small table, so a group with a large share of all rows is spread over its
    buckets. ``rows`` is read twice and must give the same rows each time.
    """
    rows = rows.withColumn("_bucket", bucket).withColumn("_value", value)
    totals = rows.groupBy(*group, "_bucket").agg(F.sum("_value").alias("_total"))
    earlier_buckets = (Window.partitionBy(*group).orderBy("_bucket")
                       .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *[F.col(g).alias(f"_of_{g}") for g in group], F.col("_bucket").alias("_of_bucket"),
        F.coalesce(F.sum("_total").over(earlier_buckets), F.lit(0)).alias("_offset"))
    earlier_rows = (Window.partitionBy(*group, "_bucket").orderBy(*order)
                    .rowsBetween(Window.unboundedPreceding, -1))
    inside = rows.withColumn("_inside", F.coalesce(F.sum("_value").over(earlier_rows), F.lit(0)))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group],
                  F.col("_bucket") == F.col("_of_bucket"))
    return (inside.join(offsets, same)
            .withColumn(name, F.col("_offset") + F.col("_inside"))
            .drop("_bucket", "_value", "_inside", "_offset", "_of_bucket", *[f"_of_{g}" for g in group]))
