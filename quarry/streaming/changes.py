"""Apply registry change requests continuously, one snapshot per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import changes as ch
from quarry.plans.registry import KEY, PASSENGER_COLUMNS, REGISTRY_RULES, VALUE_COLUMNS, passengers
from quarry.streaming.common import latest_version, run_available, stream_table, version_path


def apply_change_batch(batch: DataFrame, batch_id: int, start: DataFrame, root: str) -> None:
    """Publish snapshot and statuses for everything received up to this batch.

    Received changes are kept (once per change id) as versioned tables. When
    every new change comes after all earlier ones in seq order, the batch is
    applied to the previous snapshot; otherwise the registry is rebuilt from
    the starting snapshot with all received changes, so the result never
    depends on how changes were split into batches. A re-run of a batch
    rewrites the same version.
    """
    spark = batch.sparkSession
    prev = latest_version(spark, f"{root}/received", below=batch_id)
    received_before = spark.read.parquet(prev) if prev else None
    new = batch.dropDuplicates(["change_id"])
    if received_before is not None:
        new = new.join(received_before.select("change_id"), "change_id", "left_anti")
    new = new.checkpoint()
    received = new if received_before is None else received_before.unionByName(new)
    received.write.mode("overwrite").parquet(version_path(f"{root}/received", batch_id))
    received = spark.read.parquet(version_path(f"{root}/received", batch_id))
    in_order = True
    snapshot_prev = latest_version(spark, f"{root}/snapshots", below=batch_id)
    if received_before is not None and snapshot_prev is not None:
        bounds = new.agg(F.min("seq").alias("lo")).first()["lo"]
        top = received_before.agg(F.max("seq").alias("hi")).first()["hi"]
        in_order = bounds is None or top is None or bounds > top
    if in_order and snapshot_prev is not None and received_before is not None:
        table, changes = spark.read.parquet(snapshot_prev), new
    else:
        table, changes = start, received
    resolved = ch.resolve_changes(table, changes, KEY, VALUE_COLUMNS, REGISTRY_RULES).checkpoint()
    snapshot = ch.apply_resolved(table, resolved, KEY, VALUE_COLUMNS).select(*PASSENGER_COLUMNS)
    snapshot.write.mode("overwrite").parquet(version_path(f"{root}/snapshots", batch_id))
    ch.change_status(resolved).write.mode("overwrite").parquet(version_path(f"{root}/status", batch_id))


def run_change_stream(source: DataFrame, start: DataFrame, root: str, checkpoint: str) -> None:
    q = (source.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: apply_change_batch(df, bid, start, root))
         .trigger(availableNow=True).start())
    run_available(q)


def current_registry(spark: SparkSession, root: str, start: DataFrame) -> DataFrame:
    path = latest_version(spark, f"{root}/snapshots")
    return start if path is None else spark.read.parquet(path)


def apply_passenger_changes_stream(spark: SparkSession, base: str) -> DataFrame:
    from quarry.session import run_dir
    root = run_dir(spark, "registry-stream")
    start = passengers(spark, base)
    run_change_stream(stream_table(spark, base, "passenger_changes"), start, root, f"{root}/checkpoint")
    return current_registry(spark, root, start).select(*PASSENGER_COLUMNS)


def batch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """For each batch ``v`` that brought new changes: how many, how many were applied, and the registry after it."""
    first = spark.read.parquet(f"{root}/received").groupBy("change_id").agg(F.min("v").alias("v"))
    # A late change makes later batches judge earlier ones again; the last word counts.
    last = spark.read.parquet(f"{root}/status").groupBy("change_id").agg(F.max_by("status", "v").alias("status"))
    snapshots = spark.read.parquet(f"{root}/snapshots").groupBy("v").agg(
        F.count("*").alias("registry_rows"), F.max(KEY).alias(f"max_{KEY}"))
    return (first.join(last, "change_id").groupBy("v")
            .agg(F.count("*").alias("changes"), F.count_if(F.col("status") == "applied").alias("applied"))
            .join(snapshots, "v", "left").withColumn("registry_rows", F.coalesce("registry_rows", F.lit(0))))
