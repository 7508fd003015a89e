"""Near-duplicate embeddings: spherical k-means cells, compared in blocks.

Each vector lives in the cell of its nearest centre. Two near-duplicates can lie
on both sides of a border, so vectors close to one also visit the cells next to
it: a few of them by default, or all that could hold a near-duplicate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.prefix_sums import materialize
from quarry.sources.tables import read_table

MIN_COSINE = 0.95
VISITS = 3
SAMPLE_ROWS = 20_000
MOST_CENTRES = 2_048
CELL_ROWS = 500
BLOCK_ROWS = 2_000


def is_usable(vector: Column) -> Column:
    """Whether a vector is neither null, zero nor holding null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def spherical_centres(sample: np.ndarray, cells: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """``cells`` unit-length centres fitted to the unit vectors ``sample``."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), cells, replace=False)]
    for _ in range(rounds):
        cell = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def _unit(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """Unit vectors as rows; shorter ones are filled up with zeros to ``width``."""
    if width and (vectors.str.len() != width).any():
        matrix = np.zeros((len(vectors), width))
        for row, vector in zip(matrix, vectors):
            row[:len(vector)] = vector
    else:
        matrix = np.array(vectors.tolist(), np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class Cells:
    """Finds the cells of a vector.

    The rest between a vector and its centre has centres of its own, the same in
    all cells, once the table needs more cells than there are centres. So the
    centres stay small while the number of cells grows with the table.
    """

    def __init__(self, sample: np.ndarray, cells: int, min_cosine: float, visits: int | None,
                 most_centres: int = MOST_CENTRES):
        count = max(1, min(cells, most_centres, len(sample) // 4))
        self.centres = spherical_centres(sample, count)
        self.inner = 1 if visits is None else max(1, min(-(-cells // count), most_centres, len(sample) // 4))
        if self.inner > 1:
            rest = sample - self.centres[np.argmax(sample @ self.centres.T, axis=1)]
            norms = np.linalg.norm(rest, axis=1, keepdims=True)
            rest = rest[norms[:, 0] > 0] / norms[norms[:, 0] > 0]
            self.inner = min(self.inner, max(1, len(rest)))
        self.rest_centres = spherical_centres(rest, self.inner) if self.inner > 1 else None
        self.visits = visits
        self.half_chord = math.sqrt(2 - 2 * min_cosine) / 2 + 1e-9
        self.apart = np.sqrt(np.maximum(2 - 2 * self.centres @ self.centres.T, 0))

    def of(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The cells of each unit vector: its own, and others that may hold its near-duplicates."""
        near = vectors @ self.centres.T
        rows = np.arange(len(vectors))
        home = np.argmax(near, axis=1)
        meets = near[rows, home][:, None] - near <= self.half_chord * self.apart[home]
        meets[rows, home] = True
        if self.visits is not None and self.visits < near.shape[1]:
            least = -np.partition(-near, self.visits - 1, axis=1)[:, self.visits - 1]
            meets &= near >= least[:, None]
        row, cell = np.nonzero(meets)
        if self.inner > 1:
            inner = (vectors[row] - self.centres[cell]) @ self.rest_centres.T
            two = np.argpartition(-inner, 1, axis=1)[:, :2]
            row, cell = np.repeat(row, 2), (cell[:, None] * self.inner + two).ravel()
        return np.split(cell.astype(np.int32), np.flatnonzero(np.diff(row)) + 1)


def _with_cells(vectors: DataFrame, cells: Cells, width: int) -> DataFrame:
    """``vectors(key, copies, vector)`` with the array ``cells``."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                part = batch.iloc[at:at + 2_000]
                yield part.assign(cells=cells.of(_unit(part["vector"], width)))

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("key", "copies", "vector").mapInPandas(
        assign, f"key long, copies long, vector {kind}, cells array<int>")


def _first_shared(left: list[np.ndarray], right: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest cell that both ends of each pair (a, b) are in."""
    def table(lists: list[np.ndarray], filler: int) -> np.ndarray:
        out = np.full((len(lists), max(map(len, lists))), filler, np.int64)
        for row, cells in zip(out, lists):
            row[:len(cells)] = cells
        return out

    none = np.iinfo(np.int64).max
    first, (left, right) = np.full(len(a), none), (table(left, -1), table(right, -2))
    for i in range(left.shape[1]):
        for j in range(right.shape[1]):
            cell = left[a, i]
            first = np.minimum(first, np.where(cell == right[b, j], cell, none))
    return first


def _compare(min_cosine: float):
    """Links between the rows of one pair of blocks: how many each row has, and enough to connect them."""
    def compare(task: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cell, _, first, second = task
        left, right = (rows[rows["block"] == b] for b in (first, second))
        if not len(left) or not len(right):
            return pd.DataFrame({"key": [], "links": [], "other": []})
        a, b = np.nonzero(_unit(left["vector"]) @ _unit(right["vector"]).T >= min_cosine)
        # A pair counts once: in the first cell that both are in.
        keep = _first_shared(left["cells"].tolist(), right["cells"].tolist(), a, b) == cell
        if first == second:
            keep &= a < b
        a, b = a[keep], b[keep]
        key_l, key_r = left["key"].to_numpy(), right["key"].to_numpy()
        counts = pd.DataFrame({"key": np.r_[key_l[a], key_r[b]],
                               "links": np.r_[right["copies"].to_numpy()[b], left["copies"].to_numpy()[a]]})
        counts = counts.groupby("key", as_index=False)["links"].sum()
        joined = _spanning(a, b + (0 if first == second else len(left)), len(left) + len(right))
        ends = pd.DataFrame({"key": key_l[a[joined]], "links": 0, "other": key_r[b[joined]]})
        return pd.concat([counts.assign(other=pd.array([None] * len(counts), "Int64")), ends.astype({"other": "Int64"})])

    return compare


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Positions of links that suffice to connect what all links (a, b) connect."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = root(x), root(y)
        if x != y:
            parent[y] = x
            kept.append(i)
    return np.array(kept, np.int64)


def embedding_groups(embeddings: DataFrame, min_cosine: float = MIN_COSINE, visits: int | None = VISITS,
                     sample_rows: int = SAMPLE_ROWS, cell_rows: int = CELL_ROWS,
                     most_centres: int = MOST_CENTRES) -> DataFrame:
    """Group ``embeddings(vec_id, embedding)`` linked by a cosine of at least ``min_cosine``.

    Returns vec_id, n_links, component_id (the smallest vec_id that links lead
    to) and kept, true for one representative of each group. Equal vectors are
    compared once and counted as often as they occur. Unusable vectors (see
    ``is_usable``) and rows of a null vec_id stay alone; vectors of different
    widths never link.

    A vector is compared in its ``visits`` nearest cells, which finds nearly all
    links; with None it visits every cell that could hold a near-duplicate, so
    that none is missed, at a far higher price. The centres are fitted on at most
    ``sample_rows`` vectors; there is a cell for every ``cell_rows`` vectors.
    """
    rows = embeddings.select(
        "vec_id", F.col("embedding").alias("vector"),
        (is_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).alias("usable"))
    same = F.md5(F.to_json(F.struct("vector")))
    ids = rows.select("vec_id", F.when(F.col("usable"), same).alias("same"))
    usable = materialize(rows.where("usable").groupBy(same.alias("same")).agg(
        F.min("vec_id").alias("key"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    n, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    if not n:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    sample = _unit(usable.select("vector").orderBy(F.xxhash64("same")).limit(sample_rows).toPandas()["vector"], width)
    cells = Cells(sample, max(1, n // cell_rows), min_cosine, visits, most_centres)
    placed = _with_cells(usable, cells, width)
    blocks = materialize(placed.select(F.explode("cells").alias("cell")).groupBy("cell")
                         .agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).where("blocks > 1"))
    # A cell of many rows is cut into blocks, and each pair of blocks is a task of its own.
    paired = (placed.withColumn("cell", F.explode("cells")).join(blocks, "cell", "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("width", F.size("vector"))
              .withColumn("first", F.least("block", "with")).withColumn("second", F.greatest("block", "with"))
              .select("cell", "width", "first", "second", "block", "key", "copies", "vector", "cells"))
    links = materialize(paired.groupBy("cell", "width", "first", "second")
                        .applyInPandas(_compare(min_cosine), "key long, links long, other long"))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("other is not null").select(F.col("key").alias("a"), F.col("other").alias("b")))
    found = (usable.select("same", "key", "copies").join(counts, "key", "left")
             .join(groups, F.col("key") == F.col("node"), "left")
             .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "key").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (ids.join(found, "same", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return embedding_groups(read_table(spark, base, "embeddings"))
