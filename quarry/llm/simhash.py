"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments. If two fingerprints differ in at most
``max_bits`` bits, some segment differs in at most ``max_bits // segments`` of
them, so looking up the small Hamming ball around each segment value finds every
such pair; the full distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.prefix_sums import materialize
from quarry.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 3
HASH_SEED = 42


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash, as a signed integer, of the word shingles of ``text``.

    A bit is set if more than half of the shingle hashes have it. ASCII letters
    are lower-cased and words are separated by ASCII white space. A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[-n:].tolist())),
                         np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        octets = hashes[at:at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, key: str | None = None) -> DataFrame:
    """doc_id and fingerprint (long) of each row of ``docs``; a null text counts as empty.

    The string column ``key``, if given, is kept too.
    """
    keys = [key] if key else []

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_fingerprint(t, shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": found,
                                **{k: batch[k] for k in keys}})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *keys)
    return texts.mapInPandas(hashed, ", ".join(["doc_id long", "fingerprint long", *[f"{k} string" for k in keys]]))


def _segment_bounds(segments: int) -> list[tuple[int, int]]:
    cuts = [64 * i // segments for i in range(segments + 1)]
    return list(zip(cuts, cuts[1:]))


def _segment_keys(fingerprint: Column, segments: int) -> Column:
    """One struct(segment, value) for each segment of the fingerprint."""
    return F.array(*[F.struct(F.lit(i).alias("segment"),
                              F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
                              .alias("value"))
                     for i, (low, high) in enumerate(_segment_bounds(segments))])


def _ball(segments: int, radius: int) -> list[tuple[int, int]]:
    """(segment, mask) for every way to flip up to ``radius`` bits of a segment."""
    return [(i, sum(1 << b for b in bits)) for i, (low, high) in enumerate(_segment_bounds(segments))
            for r in range(radius + 1) for bits in combinations(range(high - low), r)]


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Groups of distinct ``prints(fingerprint)`` linked by at most ``max_bits`` differing bits.

    Copies in one segment bucket are first linked to the bucket's smallest
    fingerprint. Only pairs that this leaves in different groups are looked up
    in the multi-index tables, so a large group of copies gives no more links
    than it has members, and what is found links whole groups. Returns fingerprint, group.
    """
    def near(x: str, y: str) -> Column:
        return F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= max_bits

    # Fingerprints are small but each has many keys, so they are dealt out before the keys are listed.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = materialize(prints.select("fingerprint").distinct().repartition(tasks, "fingerprint"))
    table = distinct.select("fingerprint", F.explode(_segment_keys(F.col("fingerprint"), segments)).alias("key")) \
        .select("fingerprint", "key.*")
    pivots = table.groupBy("segment", "value").agg(F.min("fingerprint").alias("pivot"), F.count("*").alias("n"))
    stars = materialize(table.join(pivots.where("n > 1"), ["segment", "value"])
                        .where((F.col("fingerprint") != F.col("pivot")) & near("fingerprint", "pivot"))
                        .select(F.col("pivot").alias("a"), F.col("fingerprint").alias("b")).distinct())
    groups = connected_components(stars)
    grouped = materialize(distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
                          .select("fingerprint", F.coalesce("component", "fingerprint").alias("group"))
                          .repartition(tasks, "fingerprint"))

    keys = F.explode(_segment_keys(F.col("fingerprint"), segments)).alias("key")
    index = grouped.select("fingerprint", "group", keys).select("fingerprint", "group", "key.*")
    masks = [F.array(*[F.lit(m).cast("long") for s, m in _ball(segments, max_bits // segments) if s == i])
             for i in range(segments)]
    # Of two values that differ, one lookup is enough: the side with the smaller value flips.
    probes = (index.withColumn("mask", F.explode(F.element_at(F.array(*masks), F.col("segment") + 1)))
              .withColumn("value", F.col("value").bitwiseXOR(F.col("mask")))
              .where((F.col("mask") == 0) | (F.col("value") > F.col("value").bitwiseXOR(F.col("mask"))))
              .select(F.col("fingerprint").alias("a"), F.col("group").alias("group_a"), "segment", "value", "mask"))
    entries = index.select(F.col("fingerprint").alias("b"), F.col("group").alias("group_b"), "segment", "value")
    found = (probes.join(entries, ["segment", "value"])
             .where((F.col("group_a") != F.col("group_b")) & near("a", "b")
                    & ((F.col("mask") != 0) | (F.col("a") < F.col("b")))))
    joined = connected_components(found.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    return (grouped.join(joined, F.col("group") == F.col("node"), "left")
            .select("fingerprint", F.coalesce("component", "group").alias("group")))


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                   segments: int = SEGMENTS) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose fingerprints are linked, directly or through others.

    Returns one row per input row: doc_id, fingerprint as 16 hex digits, and
    component_id, the smallest doc_id of the group. Texts without words share
    fingerprint 0 and so form a group like any other; null ids take part but
    never name a group that has another id.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    groups = fingerprint_groups(prints, max_bits, segments)
    by_print = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = by_print.join(groups, "fingerprint")
    names = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "group").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def first_of_groups(docs: DataFrame, key: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    segments: int = SEGMENTS) -> DataFrame:
    """The ``key`` of one row of ``docs(doc_id, text, key)`` for each group of near-duplicates.

    That is the row with the smallest doc_id, null last, then the smallest key.
    Ids may be null or shared by different texts; only keys tell rows apart.
    """
    prints = materialize(fingerprints(docs, shingle_words, key))
    groups = fingerprint_groups(prints, max_bits, segments)
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", key)).alias("first")
    by_print = prints.groupBy("fingerprint").agg(first)
    return (by_print.join(groups, "fingerprint").groupBy("group").agg(F.min("first").alias("first"))
            .select(F.col("first")[key].alias(key)))


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return simhash_groups(read_table(spark, base, "documents"))
