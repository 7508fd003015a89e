"""Resolve "not modified" captures in web archives.

A crawler that finds a page unchanged stores a revisit record without content.
Each one is matched, by canonical url, to the latest full response before it.
If their validators agree, the revisit takes over that response's content and
headers, updated with the headers that a "not modified" answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.prefix_sums import materialize
from quarry.llm.url_filter import LOWER, UPPER

#: These describe the stored content, so a revisit's own values don't replace them.
FIXED_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")
NO_HEADERS = "cast(array() as array<struct<name: string, value: string>>)"


def canonical_url(url: Column) -> Column:
    """``url`` with scheme and host in lower case, without fragment, default port and trailing ``?``."""
    plain = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)#.*$", "")
    site = F.translate(F.regexp_extract(plain, r"^[^:/?]*://[^/?]*", 0), UPPER, LOWER)
    rest = F.regexp_replace(F.substring(plain, F.length(site) + 1, F.length(plain)), r"\?$", "")
    site = F.regexp_replace(F.regexp_replace(site, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.concat(site, F.when((site != "") & ~F.startswith(rest, F.lit("/")), F.lit("/")).otherwise(F.lit("")), rest)


def header(headers: Column, name: str) -> Column:
    """Value of the first header ``name``, in either case; null if there is none."""
    return F.try_element_at(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(1))["value"]


def latest_response(captures: DataFrame, bucket: str = "hour") -> DataFrame:
    """Add ``source``: the latest full response to the same page before each row of ``captures``.

    A page's captures are windowed one ``bucket`` of time at a time. What earlier
    buckets leave comes from a table with one row per page and bucket, so a page
    with very many captures is spread over its buckets. Captures at the same time
    are in the order of their record ids.
    """
    rows = captures.withColumn("bucket", F.date_trunc(bucket, "captured_at"))
    page_bucket = Window.partitionBy("page", "bucket").orderBy("captured_at", "record_id")
    inside = rows.withColumn("_inside", F.last("response", ignorenulls=True).over(
        page_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    latest = rows.groupBy("page", "bucket").agg(F.max("response").alias("latest"))
    earlier = Window.partitionBy("page").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(F.col("page").alias("_page"), F.col("bucket").alias("_bucket"),
                            F.last("latest", ignorenulls=True).over(earlier).alias("_carried"))
    return (inside.join(carried, (F.col("page") == F.col("_page")) & F.col("bucket").eqNullSafe(F.col("_bucket")))
            .withColumn("source", F.coalesce("_inside", "_carried"))
            .drop("bucket", "_inside", "_page", "_bucket", "_carried"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Complete the revisits among ``records``.

    ``records`` has record_id, url, captured_at, kind (response or revisit),
    status, headers (array of name and value) and digest, that of the content.
    Returns record_id, url, captured_at, kind, state, source_id (the record that
    holds the content), status, headers and digest. State is ``full`` for
    responses, ``resolved``, ``changed`` if a validator differs or none can be
    compared, or ``missing`` if no full response came before; the last two keep
    their own values and have no source. Only responses with status 200 count as
    full. Records without a time come before all others. Of records that share a
    record_id the one with the smallest values, in the order above, stands for all.
    Records without a record_id come back as they are, revisits as ``missing``, and
    are no source for others.
    """
    headers = F.coalesce("headers", F.expr(NO_HEADERS))
    records = records.select("record_id", "url", "captured_at", "kind", "status", headers.alias("headers"), "digest")
    unnamed = records.where("record_id is null")
    values = F.min(F.struct("url", "captured_at", "kind", "status", "headers", "digest")).alias("first")
    records = records.where("record_id is not null").groupBy("record_id").agg(values).select("record_id", "first.*")
    full = F.coalesce((F.col("kind") == "response") & (F.col("status") == 200), F.lit(False))
    checks = {"etag": F.regexp_replace(header(F.col("headers"), "etag"), "^W/", ""),
              "modified": header(F.col("headers"), "last-modified"), "digest": F.col("digest")}
    slim = materialize(records.select(
        "record_id", "captured_at", "kind", canonical_url(F.col("url")).alias("page"),
        F.struct(*[c.alias(n) for n, c in checks.items()]).alias("own"),
        F.when(full, F.struct("captured_at", "record_id", *[c.alias(n) for n, c in checks.items()])).alias("response")))
    agree = [F.col(f"own.{n}") == F.col(f"source.{n}") for n in checks]
    same = F.coalesce(*agree, F.lit(False))  # the strongest validator that both have decides
    found = materialize(latest_response(slim).where(F.col("kind") == "revisit").select(
        "record_id", F.when(F.col("source").isNull(), "missing").when(same, "resolved").otherwise("changed").alias("state"),
        F.when(same, F.col("source.record_id")).alias("source_id")))
    sources = records.select(F.col("record_id").alias("source_id"), F.col("status").alias("_status"),
                             F.col("headers").alias("_headers"), F.col("digest").alias("_digest"))
    # Only resolved revisits look up a source: all others would meet in one task under the null key.
    completed = found.where("source_id is not null").join(sources, "source_id").unionByName(
        found.where("source_id is null"), allowMissingColumns=True)
    joined = records.join(completed, "record_id", "left")
    updates = F.filter("headers", lambda h: ~F.lower(h["name"]).isin(*FIXED_HEADERS))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    stored = F.filter("_headers", lambda h: ~F.array_contains(names, F.lower(h["name"])))
    resolved = F.col("source_id").isNotNull()
    own_state = F.when(F.col("kind") == "response", "full").otherwise("missing")
    as_is = unnamed.select("record_id", "url", "captured_at", "kind", own_state.alias("state"),
                           F.lit(None).cast(unnamed.schema["record_id"].dataType).alias("source_id"), "status", "headers", "digest")
    return joined.select(
        "record_id", "url", "captured_at", "kind",
        F.coalesce("state", own_state).alias("state"),
        F.coalesce("source_id", F.when(full, F.col("record_id"))).alias("source_id"),
        F.when(resolved, F.col("_status")).otherwise(F.col("status")).alias("status"),
        F.when(resolved, F.concat(stored, updates)).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("_digest")).otherwise(F.col("digest")).alias("digest")).unionByName(as_is)
