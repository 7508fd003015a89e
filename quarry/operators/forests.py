"""Random forests over binned features, grown side by side in Spark tasks.

Features are cut into bins, and the training rows are counted by combination of
bins and class. That table of counts is as large as the bins allow, however many
rows there are. Each task grows some of the trees from it; a tree draws its rows
with replacement by drawing every count anew.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
TREES_PER_TASK = 5
# A leaf has feature -1. The children of the i-th node that is split are nodes 2 i + 1 and 2 i + 2.
NODE = np.dtype([("feature", "i1"), ("cut", "u1"), ("share", "f4"), ("size", "f8"), ("depth", "i4")])
STORED = np.dtype([("feature", "i1"), ("cut", "u1"), ("share", "f4")])


def bin_cuts(rows: DataFrame, width: int) -> dict[int, list[list[float]]]:
    """The upper bounds of all bins but the last, by feature, for each ``part`` of ``rows(part, x)``.

    A feature with few values has a bin for each; others are cut at their quantiles.
    """
    steps = [i / BINS for i in range(1, BINS)]
    values = [F.col("x")[i] for i in range(width)]
    spread = rows.groupBy("part").agg(*[F.percentile_approx(v, steps).alias(f"q{i}") for i, v in enumerate(values)],
                                      *[F.approx_count_distinct(v).alias(f"n{i}") for i, v in enumerate(values)]).collect()
    few = [i for i in range(width) if all(r[f"n{i}"] <= BINS for r in spread)]
    listed = {r["part"]: r for r in rows.groupBy("part").agg(
        F.count("*"), *[F.collect_set(values[i]).alias(f"v{i}") for i in few]).collect()}

    def cuts(r, i: int) -> list[float]:
        if i not in few:
            return sorted(set(r[f"q{i}"]))
        found = sorted(listed[r["part"]][f"v{i}"])
        return [(a + b) / 2 for a, b in zip(found, found[1:])]

    return {r["part"]: [cuts(r, i) for i in range(width)] for r in spread}


def binned(x: np.ndarray, cuts: list[list[float]]) -> np.ndarray:
    return np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.uint8)


def count_cells(rows: DataFrame, cuts: dict[int, list[list[float]]]) -> DataFrame:
    """Rows of each class for every combination of bins in ``rows(part, held, x, label)``, packed by the thousand.

    Returns part, held, cells and counts (two for each cell).
    """
    width = len(next(iter(cuts.values()), []))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, x = batch.column("part").to_numpy(), batch.column("x").flatten().to_numpy().reshape(-1, width)
            cells = np.zeros(x.shape, np.uint8)
            for p in np.unique(part):
                cells[part == p] = binned(x[part == p], cuts[p])
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(cells), [None, pa.py_buffer(cells)])
            yield pa.RecordBatch.from_arrays([*batch.select(["part", "held", "label"]).columns, packed.cast(pa.binary())],
                                             ["part", "held", "label", "cell"])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (part, held), found in batch.groupby(["part", "held"]):
                yield pd.DataFrame({"part": [part], "held": [held], "cells": [b"".join(found["cell"])],
                                    "counts": [found[["zeros", "ones"]].to_numpy(np.int64).tobytes()]})

    cells = rows.mapInArrow(place, "part int, held boolean, label double, cell binary").groupBy("part", "held", "cell").agg(
        F.count_if(F.col("label") == 0).alias("zeros"), F.count_if(F.col("label") == 1).alias("ones"))
    return cells.mapInPandas(pack, "part int, held boolean, cells binary, counts binary")


def unpacked(packed: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells and their counts, always in the same order."""
    cells = np.frombuffer(b"".join(packed["cells"]), np.uint8).reshape(-1, width)
    counts = np.frombuffer(b"".join(packed["counts"]), np.int64).reshape(-1, 2)
    order = np.lexsort(cells.T)
    return cells[order], counts[order]


def best_cuts(value: np.ndarray, drawn: np.ndarray, node: np.ndarray, nodes: int, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Purity by Gini (-inf if all rows share a bin) and bin of the best cut of each node by one feature.

    Only bins that hold rows are looked at: deep trees have many nodes of few rows.
    """
    sums = [np.bincount(node * bins + value, rows, nodes * bins) for rows in drawn]
    filled = np.flatnonzero(sums[0] + sums[1])
    owner = filled // bins
    last = np.flatnonzero(np.diff(owner, append=nodes))
    low, high = [], []
    for upto in (np.cumsum(rows.take(filled)) for rows in sums):
        totals = upto.take(last)
        low.append(upto - np.append(0, totals[:-1]).take(owner))
        high.append(totals.take(owner) - upto)
    purity = (low[0] ** 2 + low[1] ** 2) / (low[0] + low[1]) + (high[0] ** 2 + high[1] ** 2) / np.maximum(high[0] + high[1], 1)
    purity[last] = -np.inf
    best = np.maximum.reduceat(purity, np.append(0, last[:-1] + 1))
    equal = np.flatnonzero(purity == best.take(owner))
    first = equal[np.flatnonzero(np.diff(owner.take(equal), prepend=-1))]
    return best, filled.take(first) % bins


def values_at(cells: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """The bin of each row by its own ``feature``."""
    return cells.ravel().take(np.arange(0, cells.size, cells.shape[1]) + feature)


def best_splits(cells: np.ndarray, drawn: np.ndarray, node: np.ndarray, nodes: int, tries: int,
                rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Feature (-1 if all are constant) and bin that part the classes of each node best, by Gini impurity.

    ``tries`` features are drawn for each node among those that vary in it. Rows are sorted by node.
    """
    starts = np.flatnonzero(np.diff(node, prepend=-1))
    varies = np.maximum.reduceat(cells, starts) > np.minimum.reduceat(cells, starts)
    lots = np.where(varies, rng.random(varies.shape), np.inf)
    each, bins = np.arange(nodes), int(cells.max()) + 1
    best, feature, cut = np.full(nodes, -np.inf), np.full(nodes, -1, np.int8), np.zeros(nodes, np.uint8)
    for tried in np.argsort(lots, axis=1)[:, :tries].T:
        purity, at = best_cuts(values_at(cells, tried.take(node)), drawn, node, nodes, bins)
        better = varies[each, tried] & (purity > best)
        best[better], feature[better], cut[better] = purity[better], tried[better], at[better]
    return feature, cut


def grow_tree(cells: np.ndarray, counts: np.ndarray, tries: int, max_depth: float, min_split: int,
              rng: np.random.Generator) -> np.ndarray:
    """The nodes of one tree, level by level; nodes under ``min_split`` rows or at ``max_depth`` are not split."""
    drawn = rng.poisson(counts).T.astype(float)
    node, nodes, levels, kept = np.zeros(len(cells), np.int64), 1, [], np.flatnonzero(drawn.any(axis=0))
    while nodes:
        cells, drawn, node = cells.take(kept, axis=0), drawn.take(kept, axis=1), node.take(kept)
        level = np.zeros(nodes, NODE)
        zeros, ones = (np.bincount(node, rows, nodes) for rows in drawn)
        level["size"] = zeros + ones
        level["share"] = ones / np.maximum(level["size"], 1)
        level["feature"], level["depth"] = -1, len(levels)
        split = (level["size"] >= min_split) & (ones > 0) & (zeros > 0) & (len(levels) < max_depth)
        levels.append(level)
        if not split.any():
            break
        inside = np.flatnonzero(split.take(node))
        cells, drawn, node = cells.take(inside, axis=0), drawn.take(inside, axis=1), node.take(inside)
        level["feature"][split], level["cut"][split] = best_splits(
            cells, drawn, (np.cumsum(split) - 1).take(node), int(split.sum()), tries, rng)
        split = level["feature"] >= 0
        right = values_at(cells, level["feature"].take(node)) > level["cut"].take(node)
        # Rows of nodes that could not be split after all come first, and are left out.
        node = np.where(split.take(node), 2 * (np.cumsum(split) - 1).take(node) + right, -1)
        kept, nodes = np.argsort(node, kind="stable")[np.count_nonzero(node < 0):], 2 * int(split.sum())
    return np.concatenate(levels)


def first_children(tree: np.ndarray) -> np.ndarray:
    return (2 * np.cumsum(tree["feature"] >= 0) - 1).astype(np.int32)


def leaves(tree: np.ndarray, children: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The leaf that each cell comes to."""
    node, going = np.zeros(len(cells), np.int64), np.arange(len(cells))
    while len(going):
        feature = tree["feature"][node[going]]
        going, feature = going[feature >= 0], feature[feature >= 0]
        at = node[going]
        node[going] = children[at] + (cells[going, feature] > tree["cut"][at])
    return node


def shares_under_limits(tree: np.ndarray, limits: list[tuple[float, int]]) -> np.ndarray:
    """For each (max_depth, min_split), the share of class 1 at every node if the tree had stopped there.

    A tree is split from the root on, so one with tighter limits is the upper part of this one.
    """
    shares = np.repeat(tree["share"][None].astype(float), len(limits), axis=0)
    ends = np.array([(tree["depth"] >= depth) | (tree["size"] < size) for depth, size in limits])
    children = first_children(tree)
    for depth in range(tree["depth"][-1]):
        split = np.flatnonzero((tree["depth"] == depth) & (tree["feature"] >= 0))
        for child in (children[split], children[split] + 1):
            shares[:, child] = np.where(ends[:, split], shares[:, split], shares[:, child])
            ends[:, child] |= ends[:, split]
    return shares


def in_tree_blocks(packed: DataFrame, parts: int, sizes: list[int]) -> DataFrame:
    """``packed`` once for each block of trees, ``first`` to ``end``, dealt to tasks of their own.

    No block reaches over one of ``sizes``, so every such forest is a number of whole blocks.
    """
    bounds = sorted({*range(0, max(sizes), TREES_PER_TASK), *sizes, 0})
    blocks = F.array(*[F.struct(F.lit(a).alias("first"), F.lit(b).alias("end")) for a, b in zip(bounds, bounds[1:])])
    return packed.select("*", F.inline(blocks)).repartition(4 * parts * len(bounds), "part", "first", "end")


def forest_scores(rows: DataFrame, width: int, tries: int, limits: list[tuple[float, int]], sizes: list[int],
                  seed: int) -> dict[tuple[int, int, int], float]:
    """Accuracy on the held rows of each part, by part, place in ``limits`` and size of the forest.

    ``rows`` has part, held, x and label. All forests of a part share their trees: the
    smaller ones are the first trees of the largest, cut off where their limits say.
    """
    rows = rows.cache()
    packed = count_cells(rows, cuts := bin_cuts(rows.where("not held"), width)).cache()
    loosest = max(depth for depth, _ in limits), min(size for _, size in limits)

    def grow(found: pd.DataFrame) -> pd.DataFrame:
        part, first, end = (int(found[c].iloc[0]) for c in ("part", "first", "end"))
        training = unpacked(found[~found["held"]], width)
        cells, counts = unpacked(found[found["held"]], width)
        votes = np.zeros((len(limits), len(cells)))
        for number in range(first, end):
            tree = grow_tree(*training, tries, *loosest, np.random.default_rng([seed, part, number]))
            votes += shares_under_limits(tree, limits)[:, leaves(tree, first_children(tree), cells)]
        return pd.DataFrame({"part": part, "family": range(len(limits)), "end": end,
                             "votes": [v.tobytes() for v in votes], "counts": counts.tobytes()})

    def score(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("end")
        counts = np.frombuffer(found["counts"].iloc[0], np.int64).reshape(-1, 2)
        votes = np.cumsum([np.frombuffer(v) for v in found["votes"]], axis=0)
        right = [np.where(v / end > 0.5, counts[:, 1], counts[:, 0]).sum() for v, end in zip(votes, found["end"])]
        return found[["part", "family", "end"]].assign(accuracy=np.array(right) / max(counts.sum(), 1))

    scores = (in_tree_blocks(packed, len(cuts), sizes).groupBy("part", "first", "end")
              .applyInPandas(grow, "part int, family int, end int, votes binary, counts binary")
              .groupBy("part", "family").applyInPandas(score, "part int, family int, end int, accuracy double").collect())
    packed.unpersist()
    rows.unpersist()
    return {(r["part"], r["family"], r["end"]): r["accuracy"] for r in scores}


class ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        trees = [(i, bytearray(tree.tobytes())) for i, tree in enumerate(self.instance.trees)]
        self.sparkSession.createDataFrame(trees, "number int, nodes binary").write.parquet(f"{path}/trees")


class ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        model = super().load(path)
        model.trees = stored_trees(self.sparkSession.read.parquet(f"{path}/trees"))
        return model


def stored_trees(trees: DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(r["nodes"], STORED) for r in sorted(trees.collect(), key=lambda r: r["number"])]


class ForestModel(Model, MLWritable, MLReadable):
    """Adds ``probability`` (a vector of both classes') and ``prediction``, 1 when class 1 has more than half."""

    cuts = Param(Params._dummy(), "cuts", "upper bounds of each feature's bins as JSON", typeConverter=TypeConverters.toString)

    def __init__(self, cuts: str = "[]", trees: list[np.ndarray] | None = None):
        super().__init__()
        self._set(cuts=cuts)
        self.trees = trees or []

    def write(self) -> ForestWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> ForestReader:
        return ForestReader(cls)

    def _transform(self, df: DataFrame) -> DataFrame:
        cuts, trees = json.loads(self.getOrDefault(self.cuts)), self.trees

        @F.pandas_udf("array<double>")
        def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            children = [first_children(tree) for tree in trees]
            for rows in batches:
                if rows.empty:
                    yield pd.Series([], dtype=object)
                    continue
                cells, place = np.unique(binned(np.stack(rows), cuts), axis=0, return_inverse=True)
                share = sum(tree["share"][leaves(tree, below, cells)].astype(float)
                            for tree, below in zip(trees, children)) / len(trees)
                yield pd.Series(list(np.stack([1 - share, share], axis=1)[place.ravel()]))

        found = df.withColumn("probability", array_to_vector(probability(vector_to_array("features"))))
        return found.withColumn("prediction", (vector_to_array("probability")[1] > 0.5).cast("double"))


class BinnedForest(Estimator):
    """A random forest for two classes, fitted on ``features`` and ``label``.

    ``tries`` features are tried for each split; nodes of fewer than ``min_split`` rows stay whole.
    """

    def __init__(self, trees: int, tries: int, max_depth: int | None = None, min_split: int = 2, seed: int = 42):
        super().__init__()
        self.size, self.tries, self.seed = trees, tries, seed
        self.limits = math.inf if max_depth is None else max_depth, min_split

    def _fit(self, df: DataFrame) -> ForestModel:
        rows = df.select(F.lit(0).alias("part"), F.lit(False).alias("held"), vector_to_array("features").alias("x"), "label")
        width = len(df.select("features").first()["features"])
        cuts, tries, limits, seed = bin_cuts(rows, width), self.tries, self.limits, self.seed

        def grow(found: pd.DataFrame) -> pd.DataFrame:
            training, numbers = unpacked(found, width), range(int(found["first"].iloc[0]), int(found["end"].iloc[0]))
            grown = [grow_tree(*training, tries, *limits, np.random.default_rng([seed, 0, i])) for i in numbers]
            return pd.DataFrame({"number": numbers, "nodes": [tree[list(STORED.names)].astype(STORED).tobytes() for tree in grown]})

        packed = in_tree_blocks(count_cells(rows, cuts), 1, [self.size])
        trees = packed.groupBy("part", "first", "end").applyInPandas(grow, "number int, nodes binary")
        return ForestModel(json.dumps(cuts[0]), stored_trees(trees))
