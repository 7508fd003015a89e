"""Cut a table into contiguous shards of nearly equal size in bytes.

Documents are ordered by id over range partitions. A document's place is the
total of all earlier partitions plus what lies before it in its own, so no task
ever sees more than its partition. Equal cuts of the whole then give the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import with_running_sums
from quarry.sources.tables import read_table

SHARDS = 8


def stored_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 and its line end; a null text has the line end only."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add size, shard and slot to ``docs(doc_id, text or size, ...)``, keeping all other columns.

    Shards are ranges of doc_id, null first; ``slot`` counts from 0 inside each.
    A document belongs to the shard that holds its middle byte, so no shard is
    further than one document from its share, and a document larger than a share
    leaves shards empty. Rows of one id are ordered by their text's hash: any
    number of them can share an id. Rows are stored once, so leave out wide
    columns that aren't needed. Columns named size, shard or slot are replaced,
    except that a table without ``text`` brings its own ``size``.
    """
    if "text" in docs.columns:
        docs = docs.withColumn("size", stored_size(F.col("text"))).withColumn("_tie", F.xxhash64("text"))
    else:
        docs = docs.withColumn("_tie", F.xxhash64("size"))
    # Equal rows are told apart by their place in the input, so they too spread over partitions.
    docs = docs.drop("shard", "slot").withColumn("_row", F.monotonically_increasing_id())
    order = [F.col("doc_id"), F.col("_tie"), F.col("_row")]
    placed = with_running_sums(docs, order, {"_end": F.col("size")}, position="_position")
    total = placed.agg(F.coalesce(F.max("_end"), F.lit(0))).first()[0]
    middle = F.col("_end") - F.col("size") / 2
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards / F.lit(float(total or 1))),
                                                F.lit(shards - 1)).cast("int"))
    firsts = placed.groupBy(F.col("shard").alias("_shard")).agg(F.min("_position").alias("_first"))
    # One row for each shard is broadcast.
    return (placed.join(F.broadcast(firsts), F.col("shard") == F.col("_shard"))
            .withColumn("slot", F.col("_position") - F.col("_first"))
            .drop("_tie", "_row", "_end", "_position", "_shard", "_first"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` below the new folder ``path``, one subfolder for each shard, rows in the order of their slots."""
    assign_shards(docs, shards).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Shard, slot, size and checksum of every row of the ``documents`` table, by the law of near-equal bytes."""
    docs = read_table(spark, base, "documents").select(
        "doc_id", stored_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
