"""Follow streamed reply chunks and emit the growing reply per request.

The state of a request is the list of its chunks so far. When none has come for a
while, the chunks move from the state store to a table, so the store holds only
replies in progress. A chunk that comes later still is put together with those.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.operators.conversations import assemble_replies
from quarry.session import run_dir
from quarry.streaming.common import folder_exists, run_available, stream_table, version_path

QUIET_MS = 3_600_000
_PARTS = ("seq", "text", "done", "arrived_at")
STATE_SCHEMA = "seq array<long>, text array<string>, done array<boolean>, arrived_at array<long>"
UPDATE_SCHEMA = f"request_id long, {STATE_SCHEMA}, parked boolean"


def follow_chunks(quiet_ms: int):
    """Add a request's new chunks to its state and emit all of them; after ``quiet_ms`` without any, emit and drop the state."""
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = [list(column) for column in state.get] if state.exists else [[], [], [], []]
        parked = state.hasTimedOut
        if parked:
            state.remove()
        else:
            known = set(zip(*held))
            for batch in batches:
                for chunk in zip(batch["seq"].tolist(), batch["text"].where(batch["text"].notna(), None).tolist(),
                                 batch["done"].tolist(), batch["arrived_at"].tolist()):
                    if chunk not in known:
                        known.add(chunk)
                        for column, value in zip(held, chunk):
                            column.append(value)
            state.update(tuple(held))
            state.setTimeoutDuration(quiet_ms)
        yield pd.DataFrame([(key[0], *held, parked)], columns=["request_id", *_PARTS, "parked"])

    return follow


def chunk_updates(chunks: DataFrame, quiet_ms: int = QUIET_MS) -> DataFrame:
    """Streaming rows of a request with the lists of its chunks, ``parked`` when they leave the state store."""
    rows = chunks.select("request_id", F.col("seq").cast("long"), "text", F.coalesce("done", F.lit(False)).alias("done"),
                         F.unix_micros(F.col("arrived_at").cast("timestamp")).alias("arrived_at"))
    return rows.groupBy("request_id").applyInPandasWithState(
        follow_chunks(quiet_ms), UPDATE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout)


def publish_replies(updates: DataFrame, batch_id: int, root: str) -> None:
    """Write what a batch parked, and the current reply of every request with new chunks.

    A batch that runs again writes the same folders anew and reads only what earlier batches parked.
    """
    spark = updates.sparkSession
    updates = updates.checkpoint()
    updates.where("parked").drop("parked").write.mode("overwrite").parquet(version_path(f"{root}/parked", batch_id))
    current = updates.where("not parked").drop("parked")
    if batch_id and folder_exists(spark, f"{root}/parked"):
        schema = updates.drop("parked").schema.add("v", "long")
        earlier = spark.read.schema(schema).parquet(f"{root}/parked").where(F.col("v") < batch_id).drop("v")
        current = current.unionByName(earlier.join(current.select("request_id"), "request_id", "left_semi"))
    chunks = current.select("request_id", F.inline(F.arrays_zip(*_PARTS))).withColumn(
        "arrived_at", F.timestamp_micros("arrived_at"))
    assemble_replies(chunks).write.mode("overwrite").parquet(version_path(f"{root}/replies", batch_id))


def run_reply_stream(source: DataFrame, root: str, checkpoint: str, quiet_ms: int = QUIET_MS) -> None:
    """Follow all chunks that ``source`` has now; a later run goes on from there.

    State expires in batches that bring data: batches without any would follow each
    other for good, as Spark starts one whenever a timeout could have passed.
    """
    spark, setting = source.sparkSession, "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        query = (chunk_updates(source, quiet_ms).writeStream.option("checkpointLocation", checkpoint).outputMode("append")
                 .foreachBatch(lambda batch, number: publish_replies(batch, number, root))
                 .trigger(availableNow=True).start())
        run_available(query)
    finally:
        spark.conf.set(setting, before)


def latest_replies(spark: SparkSession, root: str) -> DataFrame:
    """The last emitted reply of each request."""
    updates = spark.read.parquet(f"{root}/replies")
    best = updates.groupBy("request_id").agg(F.max_by(F.struct("reply", "chunks", "complete"), "v").alias("r"))
    return best.select("request_id", "r.reply", "r.chunks", "r.complete")


def stream_reply_text(spark: SparkSession, base: str) -> DataFrame:
    """Follow the chunk table as a stream to the end; the latest row per request."""
    root = run_dir(spark, "reply-stream")
    run_reply_stream(stream_table(spark, base, "reply_chunks"), root, f"{root}/checkpoint")
    return latest_replies(spark, root)
