"""Reports that people read beside the jobs: survival by group, chat models compared, index audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import vectors as vx
from quarry.operators.ranking import with_position
from quarry.plans import chat, features, qa
from quarry.plans.registry import REGISTRY_TRAINING_ROWS_SQL
from quarry.sources.tables import read_table

GROUPS = ["pclass", "sex", "embarked"]


def survival_rates_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Survival by class, sex and port, with 'all' standing for every value of a column.

    Training rows have a class and a sex; a missing port counts as 'unknown'.
    """
    rows = features.registry_train(spark, base).select(
        F.col("pclass").cast("string").alias("pclass"), "sex",
        F.coalesce("embarked", F.lit("unknown")).alias("embarked"), F.col("survived").cast("long").alias("survived"))
    counts = rows.cube(*GROUPS).agg(F.count("*").alias("passengers"), F.sum("survived").alias("survivors"))
    return counts.select(*[F.coalesce(g, F.lit("all")).alias(g) for g in GROUPS], "passengers", "survivors",
                         (F.col("survivors") / F.col("passengers")).alias("survival_rate"))


def group_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group``: the mean of the one or two middle rows.

    Rows are numbered across the whole sorted table, so no group has to fit in one task.
    """
    placed = with_position(rows.select(group, value), [F.col(group), F.col(value)], "_pos")
    ends = placed.groupBy(group).agg(F.min("_pos").alias("_first"), F.max("_pos").alias("_last"))
    twice = F.col("_first") + F.col("_last")
    return (placed.join(ends, group).where((F.col("_pos") * 2 - twice).between(-1, 1))
            .groupBy(group).agg(F.avg(value).alias(value)))


def reply_report_by_model(spark: SparkSession, base: str) -> DataFrame:
    """How many requests each chat model answers in full, and how long and slow its full replies are."""
    times = read_table(spark, base, "reply_chunks").groupBy("request_id").agg(
        (F.unix_micros(F.max("arrived_at").cast("timestamp"))
         - F.unix_micros(F.min("arrived_at").cast("timestamp"))).alias("micros"))
    replies = chat.assemble_replies(spark, base).select(
        "request_id", "complete", F.char_length("reply").alias("chars")).join(times, "request_id")
    asked = chat.chat_requests(spark, base).select("model", F.col("input_id").alias("request_id")).join(
        replies, "request_id", "left")
    counts = asked.groupBy("model").agg(
        F.count("*").alias("requests"), F.count_if("complete").alias("complete"),
        F.count_if(~F.col("complete")).alias("interrupted"), F.count_if(F.col("complete").isNull()).alias("unanswered"),
        F.avg(F.when(F.col("complete"), F.col("chars"))).alias("mean_chars"))
    medians = group_medians(asked.where("complete").withColumn("median_seconds", F.col("micros") / 1e6),
                            "model", "median_seconds")
    return counts.join(medians, "model", "left").select(
        "model", "requests", "complete", "interrupted", "unanswered", "mean_chars", "median_seconds")


def audit_qa_index(spark: SparkSession, base: str) -> DataFrame:
    """Whether search can reach each document, and whether each vector leads to one.

    The status is the first that holds: orphan (no such document), missing (no
    vector), unusable (no well-formed vector), zero (its vector is all zero), ok.
    """
    vectors = read_table(spark, base, "qa_vectors").groupBy("id").agg(
        F.count("*").alias("vector_rows"), F.count_if(vx.well_formed(F.col("vector"), qa.DIM)).alias("well_formed"))
    zeros = qa.qa_collection(spark, base).where(~F.exists("vector", lambda x: x != 0)).select(
        "id", F.lit(True).alias("zero"))
    records = read_table(spark, base, "qa_records").select(F.col("doc_id").alias("id")).distinct().withColumn(
        "known", F.lit(True))
    status = (F.when(F.col("known").isNull(), "orphan").when(F.col("vector_rows").isNull(), "missing")
              .when(F.col("well_formed") == 0, "unusable").when(F.col("zero"), "zero").otherwise("ok"))
    return records.join(vectors, "id", "full").join(zeros, "id", "left").select(
        "id", status.alias("status"), F.coalesce("vector_rows", F.lit(0)).alias("vector_rows"),
        F.coalesce("well_formed", F.lit(0)).alias("well_formed"))


SURVIVAL_RATES_BY_GROUP_SQL = f"""
WITH t AS (SELECT CAST(pclass AS VARCHAR) AS pclass, sex, coalesce(embarked, 'unknown') AS embarked, survived
           FROM ({REGISTRY_TRAINING_ROWS_SQL}))
SELECT coalesce(pclass, 'all') AS pclass, coalesce(sex, 'all') AS sex, coalesce(embarked, 'all') AS embarked,
       count(*) AS passengers, CAST(sum(survived) AS BIGINT) AS survivors, sum(survived) / count(*) AS survival_rate
FROM t GROUP BY CUBE (pclass, sex, embarked)
"""

REPLY_REPORT_BY_MODEL_SQL = f"""
WITH replies AS ({chat.ASSEMBLE_REPLIES_SQL}),
times AS (SELECT request_id, epoch_us(max(arrived_at)) - epoch_us(min(arrived_at)) AS micros
          FROM reply_chunks GROUP BY request_id),
asked AS (SELECT i.model, r.complete, length(r.reply) AS chars, t.micros / 1e6 AS seconds
          FROM ({chat.REQUESTS_SQL}) i LEFT JOIN replies r ON r.request_id = i.input_id
          LEFT JOIN times t ON t.request_id = i.input_id)
SELECT model, count(*) AS requests, count(*) FILTER (WHERE complete) AS complete,
       count(*) FILTER (WHERE NOT complete) AS interrupted, count(*) FILTER (WHERE complete IS NULL) AS unanswered,
       avg(chars) FILTER (WHERE complete) AS mean_chars, median(seconds) FILTER (WHERE complete) AS median_seconds
FROM asked GROUP BY model
"""
