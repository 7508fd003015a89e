"""Global positions and running sums without a single-task window.

An unpartitioned ``Window.orderBy`` moves every row into one task. These
helpers instead range-partition the rows, number them inside each partition,
and add the row count (or running totals) of all earlier partitions, taken
from a table with one row per partition. The numbered rows are checkpointed
so that both uses see identical partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ordered(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    numbered = (ranged.withColumn("_mid", mid)
                .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
                .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))))
    # Row numbers and per-partition counts must come from one and the same
    # partitioning; re-sampling the range bounds in a second branch could
    # shift rows between partitions. Materialising once in the shared folder
    # also survives lost executors.
    ensure_checkpoint_dir(df.sparkSession)
    return numbered.checkpoint(eager=True)


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    Rows tied on ``order`` get distinct positions in an unspecified order.
    Partition row counts come from the same (reused) range exchange, and at
    most one row per partition is broadcast back.
    """
    ranged = _ordered(df, order, num_partitions)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
            .drop("_mid", "_part", "_local", "_offset"))


def with_running_sums(df: DataFrame, order: list[Column], sums: dict[str, Column],
                      position: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of each ``sums`` column in the order ``order``.

    Within a range partition the running sum is a window over that partition
    only; earlier partitions contribute through a one-row-per-partition table
    of totals.
    """
    ranged = _ordered(df, order, num_partitions)
    for name, col in sums.items():
        ranged = ranged.withColumn(f"_v_{name}", col)
    totals = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums])
    inside = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), "_part")
    for name in sums:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.sum(f"_v_{name}").over(inside))
    if position:
        out = out.withColumn(position, F.col("_offset") + F.col("_local") + F.lit(1))
    drop = ["_mid", "_part", "_local", "_offset"]
    drop += [f"_v_{n}" for n in sums] + [f"_o_{n}" for n in sums]
    return out.drop(*drop)
