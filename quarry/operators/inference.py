"""Calling caller-supplied models from Spark tasks.

A model is built once per task by ``make_client()`` / ``make_encoder()``
(the factory is shipped to executors), and rows reach it in Arrow batches.
Failures are recorded per row rather than failing the job, because a
retried task would call the model again anyway.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ranking import with_running_sums

# Options forwarded to a chat model when present on a request.
GENERATION_OPTIONS = ["system_instruction", "temperature", "top_p", "top_k", "candidate_count", "seed",
                      "max_output_tokens", "stop_sequences", "presence_penalty", "frequency_penalty",
                      "think", "keep_alive"]


def _plain(v):
    if isinstance(v, np.ndarray):
        return [_plain(x) for x in v.tolist()]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, float) and np.isnan(v):
        return None
    return v


def _timed(chunks: Callable) -> tuple[str | None, str | None, float]:
    """The joined chunks of a model call, or its error, and the seconds it took."""
    start = time.perf_counter()
    try:
        return "".join(c for c in chunks() if c), None, time.perf_counter() - start
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}", time.perf_counter() - start


def _outcome_fields() -> list[T.StructField]:
    return [T.StructField("reply", T.StringType()), T.StructField("error", T.StringType()),
            T.StructField("elapsed_s", T.DoubleType())]


def generate_text(requests: DataFrame, make_client: Callable, messages: str = "messages",
                  options: str | None = "options", keep: list[str] | None = None) -> DataFrame:
    """One completion per request row: adds ``reply``, ``error`` and ``elapsed_s``.

    ``make_client()`` returns ``call(messages, options) -> iterable of text
    chunks``; ``messages`` is a list of {role, content} dicts and ``options``
    holds only the non-null forwarded options.
    """
    keep = keep or [c for c in requests.columns if c not in (messages, options)]
    cols = keep + [messages] + ([options] if options else [])
    schema = T.StructType([requests.schema[c] for c in keep] + _outcome_fields())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = make_client()
        for pdf in batches:
            outcomes = []
            for _, row in pdf.iterrows():
                msgs = [{"role": m["role"], "content": m["content"]} for m in _plain(row[messages])]
                opts = {}
                if options and row[options] is not None:
                    opts = {k: v for k, v in _plain(row[options]).items() if v is not None}
                outcomes.append(_timed(lambda: call(msgs, opts)))
            out = pdf[keep].copy()
            out["reply"], out["error"], out["elapsed_s"] = map(list, zip(*outcomes)) if outcomes else ([], [], [])
            yield out
    return requests.select(*cols).mapInPandas(run, schema)


def answer_requests(turns: DataFrame, requests: DataFrame, make_client: Callable) -> DataFrame:
    """Answer each request (conv_id, message, options, ...) in the light of its conversation's stored turns.

    The turns of a conversation are sorted in front of its requests and go by once,
    however many requests there are; the model sees all of them, then the message.
    All requests of a conversation get the same list of messages, which the model must neither change nor keep.
    Repeated turns count once. Adds ``reply``, ``error`` and ``elapsed_s`` and drops ``options``.
    """
    keep = [c for c in requests.columns if c != "options"]
    schema = T.StructType([requests.schema[c] for c in keep] + _outcome_fields())
    role = F.when(F.col("role") == "model", F.lit("assistant")).otherwise(F.col("role"))
    stored = turns.where("conv_id is not null").select(
        "conv_id", F.lit(False).alias("_asks"), F.col("turn").alias("_turn"), role.alias("_role"), F.col("text").alias("_text"))
    rows = (stored.unionByName(requests.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", "_asks", "_turn"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call, conversation, last, history = make_client(), None, None, []
        for batch in batches:
            outcomes = []
            for row in batch.select(["conv_id", "_asks", "_turn", "_role", "_text", "message", "options"]).to_pylist():
                if row["conv_id"] != conversation:
                    conversation, last, history = row["conv_id"], None, []
                if row["_asks"]:
                    options = {k: v for k, v in (row["options"] or {}).items() if v is not None}
                    history.append({"role": "user", "content": row["message"]})
                    outcomes.append(_timed(lambda: call(history, options)))
                    history.pop()
                elif not history or row["_turn"] != last:
                    last = row["_turn"]
                    history.append({"role": row["_role"], "content": row["_text"]})
            asked = batch.filter(batch.column("_asks")).select(keep)
            replies, errors, elapsed = zip(*outcomes) if outcomes else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*asked.columns, pa.array(replies, pa.string()), pa.array(errors, pa.string()),
                 pa.array(elapsed, pa.float64())], names=schema.names)
    return rows.mapInArrow(run, schema)


def embed_column(col: Column, make_encoder: Callable, batch_size: int = 8) -> Column:
    """Vectors from ``make_encoder()(list[str]) -> array`` in batches of ``batch_size``."""
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = make_encoder()
        for texts in batches:
            vals = texts.fillna("").tolist()
            out = []
            for i in range(0, len(vals), batch_size):
                mat = np.asarray(encode(vals[i:i + batch_size]), dtype=np.float32)
                out.extend(list(row) for row in mat)
            yield pd.Series(out)
    return embed(col)


def describe_files(files: DataFrame, prompts: DataFrame, make_client: Callable, key: str = "request_id",
                   max_bytes: int = 16_000_000) -> DataFrame:
    """Describe the files attached to each request.

    ``files``: (key, path, content); ``prompts``: (key, prompt). The client is
    ``call(prompt, [(path, bytes), ...]) -> iterable of chunks``. A request's files go to
    the model in path order, in groups of fewer than ``max_bytes`` besides their last
    file; the replies of the groups are joined by newlines. Errors are joined likewise,
    and a request with any has no reply. One without files is asked once.
    """
    sizes = files.groupBy(key, "path").agg(F.sum(F.length("content")).alias("_size"))
    placed = with_running_sums(sizes, [F.col(key), F.col("path")], {"_upto": F.col("_size")})
    group = F.floor((F.col("_upto") - F.col("_size")) / max_bytes).alias("_group")
    grouped = (files.join(placed.select(key, "path", group), [key, "path"]).groupBy(key, "_group")
               .agg(F.array_sort(F.collect_list(F.struct("path", "content"))).alias("files")))
    asked = prompts.join(grouped, key, "left").select(key, "prompt", "_group", "files")
    schema = T.StructType([asked.schema[key], T.StructField("prompt", T.StringType()),
                           T.StructField("_group", T.LongType()), T.StructField("files", T.LongType()),
                           *_outcome_fields()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = make_client()
        for batch in batches:
            counts, outcomes = [], []
            for i in range(batch.num_rows):  # one group in memory at a time
                row = batch.slice(i, 1).to_pylist()[0]
                attached = [(f["path"], f["content"]) for f in row["files"] or []]
                counts.append(len(attached))
                outcomes.append(_timed(lambda: call(row["prompt"], attached)))
            replies, errors, elapsed = zip(*outcomes) if outcomes else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.select([key, "prompt", "_group"]).columns, pa.array(counts, pa.int64()),
                 pa.array(replies, pa.string()), pa.array(errors, pa.string()), pa.array(elapsed, pa.float64())],
                names=schema.names)

    def joined(c: str) -> Column:
        parts = F.array_sort(F.collect_list(F.when(F.col(c).isNotNull(), F.struct("_group", c))))
        return F.when(F.count(c) > 0, F.array_join(F.transform(parts, lambda p: p[c]), "\n"))
    return asked.mapInArrow(run, schema).groupBy(key, "prompt").agg(
        F.sum("files").alias("files"), F.when(F.count("error") == 0, joined("reply")).alias("reply"),
        joined("error").alias("error"), F.sum("elapsed_s").alias("elapsed_s"))
