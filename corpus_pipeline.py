"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept; ``run`` writes them
between stages, so a lost executor never sets the work back by more than one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import mixing, packing, quality, secret_scan, simhash
from quarry.session import run_dir
from quarry.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def document_key() -> Column:
    """A digest of all values of a document, which tells documents apart whose ids are null or shared."""
    values = F.to_json(F.struct(*[c for c in COLUMNS if c != "text"]))
    return F.sha2(F.concat(values, F.coalesce("text", F.lit(""))), 256)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on ``labels``, rates as toxic or poor."""
    grades = quality.label_grades(read_table(spark, sf_dir, "labels"))
    return quality.select_good(docs, grades).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, null last.

    Ids may be null or shared: documents are dropped for their texts only.
    """
    keyed = docs.select(*COLUMNS, document_key().alias("key"))
    return keyed.dropDuplicates(["key"]).join(simhash.first_of_groups(keyed, "key"), "key").select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    scanned = secret_scan.scan_secrets(docs.select(*COLUMNS))
    return (scanned.withColumn("text", secret_scan.redacted(F.col("text"), F.col("secrets")))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target share of words.

    A document that the mix takes in part is kept whole. Documents without words
    weigh nothing and stay.
    """
    keyed = docs.select(*COLUMNS, document_key().alias("key"))
    taken = (mixing.words_taken(keyed.select(F.col("key").alias("doc_id"), "text", "source"))
             .groupBy(F.col("doc_id").alias("key")).agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")))
    times = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.col("size"))).cast("int")
    return (keyed.join(taken.select("key", times.alias("times")).where("times > 0"), "key")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select(*COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: token ids in pieces, which lie whole sequence after whole sequence in each file."""
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    return packing.pack_pieces(pieces).repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each one's result written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
