"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.prefix_sums import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Group the ends of ``links(a, b)``: returns node, component (its smallest node).

    Every round merges each node into the neighbour of lowest random rank and
    redraws the links between the merged nodes, so long chains and large stars
    alike shrink quickly. All steps are aggregates and equi-joins; a node with
    many links is never gathered in one place. Ranks stay the same in all rounds,
    so Spark compiles the code of a round once. Loops are allowed; no links give
    no rows.
    """
    def ranked(node: str) -> Column:
        return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))

    links = materialize(links.where(F.col("a") != F.col("b")).distinct())
    labels = materialize(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                         .withColumn("label", F.col("node")))
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        merged = materialize(both.groupBy("a").agg(F.min(ranked("b")).alias("best"))
                             .select(F.col("a").alias("old"),
                                     F.least(F.col("best"), ranked("a"))["node"].alias("new")))
        labels = materialize(labels.join(merged, F.col("label") == F.col("old"), "left")
                             .select("node", F.coalesce("new", "label").alias("label")))
        first = merged.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        second = merged.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        links = materialize(links.join(first, "a").join(second, "b").where("new_a <> new_b")
                            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                            .distinct())
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
