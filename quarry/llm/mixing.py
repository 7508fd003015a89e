"""Mix document sources to target weights with a low-discrepancy schedule.

Every source is a shuffled stream of words, cut into equal blocks and repeated
as often as its target asks. Golden-ratio points, mapped through the cumulative
target weights, decide which source fills each slot of the mix; the n-th slot of
a source takes its n-th block. Neighbouring slots thus follow the weights far
more closely than random draws would.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.prefix_sums import BUCKET_BITS, hash_bucket, materialize, running_total
from quarry.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 1024
GOLDEN_RATIO = 0.6180339887498949


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of each row, with a ``row`` number of its own."""
    return materialize(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("row", F.monotonically_increasing_id()))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """One row per source: source_size, its target in words, and its share [low, high) of the mix.

    Sources in code-point order, null last, get ``weights`` in turn. No target
    exceeds ``most`` times its source: what is over goes to the other sources by
    weight. With sources ordered by ceiling per weight, those at their ceiling
    come first, so running sums find the level of the others at once. The
    windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.col("place") % len(weights) + 1).cast("int")))
               .withColumn("ceiling", F.col("source_size") * most))
    every = Window.partitionBy()
    by_need = Window.orderBy(F.col("ceiling") / F.col("weight"), "place")
    filled = (sources
              .withColumn("total", F.sum("source_size").over(every))
              .withColumn("before", F.sum("ceiling").over(by_need) - F.col("ceiling"))
              .withColumn("open", F.sum("weight").over(every) - F.sum("weight").over(by_need) + F.col("weight"))
              .withColumn("level", (F.col("total") - F.col("before")) / F.col("open")))
    is_open = F.col("ceiling") / F.col("weight") > F.col("level")
    target = F.least(F.col("ceiling").cast("double"),
                     F.coalesce(F.max(F.when(is_open, F.col("level"))).over(every) * F.col("weight"),
                                F.col("ceiling").cast("double")))
    running = Window.orderBy("place")
    return (filled.withColumn("target", target)
            .withColumn("high", F.sum("target").over(running) / F.sum("target").over(every))
            .withColumn("low", F.coalesce(F.lag("high").over(running), F.lit(0.0)))
            .select("source", "place", "source_size", "target", "low", "high"))


def _slots(targets: DataFrame, slots: int, block_words: int) -> DataFrame:
    """slot, place, block: the source of each slot and how many slots it had before.

    The points follow the targets up to a few blocks. What a source then still
    lacks gets slots of its own after all others.
    """
    cells = 1 << BUCKET_BITS
    # Each source lists the cells that its share touches, so a point finds its source by an equi-join.
    ranges = targets.where("high > low").select("place", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)))).alias("cell"))
    points = (targets.sparkSession.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", F.pmod((F.col("slot") + 0.5) * GOLDEN_RATIO, F.lit(1.0)))
              .withColumn("cell", F.floor(F.col("point") * cells)))
    given = (points.join(ranges, "cell").where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
             .select("slot", "place"))
    stretch = max(1, math.ceil(slots / cells))
    dealt = running_total(given, ["place"], F.floor(F.col("slot") / stretch), [F.col("slot")], F.lit(1), "block")
    had = F.coalesce("count", F.lit(0))
    blocks = F.ceil(F.round("target") / block_words)
    # One window over all sources is enough here: each lacks few blocks, however long the mix is.
    rest = (targets.join(given.groupBy("place").count(), "place", "left").where(blocks > had)
            .select("place", F.explode(F.sequence(had, blocks - 1)).alias("block"))
            .withColumn("slot", slots - 1 + F.row_number().over(Window.orderBy("block", "place"))))
    return dealt.select("slot", "place", "block").unionByName(rest)


def mix_sources(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix of ``sizes(row, doc_id, source, size)`` as stretches of documents.

    Returns slot, place (of the source), row, doc_id, epoch (how often the source
    was used up before), start and words. Each source gives its target, rounded
    to a word, so no document is taken more often than its target allows. Only
    what has a slot is part of the mix.
    """
    targets = materialize(targets)
    total = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    hashed = F.xxhash64("doc_id", F.lit(seed))
    placed = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source")
              .where("size > 0 and target > 0")
              .select("row", "doc_id", "size", "place", "source_size",
                      F.least(F.round("target").cast("long"), F.col("source_size") * MOST_REPEATS).alias("goal")))
    streams = running_total(placed, ["place"], hash_bucket(hashed),
                            [hashed, F.col("doc_id"), F.col("size"), F.col("row")], F.col("size"), "at")
    epochs = (streams.where("at < goal")
              .withColumn("epoch", F.explode(F.expr("sequence(0L, (goal - 1 - at) div source_size)")))
              .withColumn("first", F.col("epoch") * F.col("source_size") + F.col("at"))
              .withColumn("last", F.least(F.col("first") + F.col("size"), F.col("goal")) - 1))
    cut = (epochs.withColumn("block", F.explode(F.expr(f"sequence(first div {block_words}, last div {block_words})")))
           .withColumn("from", F.greatest("first", F.col("block") * block_words))
           .withColumn("words", F.least(F.col("last") + 1, (F.col("block") + 1) * block_words) - F.col("from"))
           .withColumn("start", F.col("from") - F.col("first")))
    return (cut.join(_slots(targets, math.ceil(total / block_words), block_words), ["place", "block"])
            .select("slot", "place", "row", "doc_id", "epoch", "start", "words"))


def words_taken(docs: DataFrame) -> DataFrame:
    """What the mix takes of each row of ``docs(doc_id, text, source)``.

    Returns doc_id, size, source_size, target, taken and first_slot, where in the
    mix the row first comes up. Null and wordless texts have size 0 and are not
    taken; repeated rows count as documents of their own.
    """
    sizes = document_sizes(docs)
    targets = materialize(source_targets(sizes))
    taken = mix_sources(sizes, targets).groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    "first_slot"))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Mix the whole ``documents`` table by source."""
    return words_taken(read_table(spark, base, "documents"))
