"""Approximate nearest neighbours by robust-pruned directed graphs, one per shard.

A shard's graph is built by searching it for each of its own vectors: what the
search meets is proposed as neighbours, and a neighbour is dropped if one that
is kept lies clearly nearer to it. That leaves long edges beside short ones, so
a beam search reaches any region in few steps. A query searches every shard, and
its best finds are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.embedding_dedup import is_usable
from quarry.llm.prefix_sums import materialize
from quarry.sources.tables import read_table

SHARD_ROWS = 4_000
DEGREE = 32
BEAM = 64
RELAXED = 1.2
NEIGHBOURS = 10
QUERY_EVERY = 100
BLOCK_QUERIES = 10_000
_BATCH = 256
_PRUNED = 64


def _distances(points: np.ndarray, rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances between each query and the points in its row; infinite for row -1."""
    gaps = points[rows] - queries[:, None, :]
    found = np.einsum("qrd,qrd->qr", gaps, gaps)
    found[rows < 0] = np.inf
    return found


def _once(rows: np.ndarray) -> np.ndarray:
    """``rows`` of positions, sorted, with -1 for all but one of equal positions."""
    rows = np.sort(rows, axis=1)
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = -1
    return rows


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points that a greedy search meets, for all ``queries`` at once.

    Returns their positions (-1 where fewer were met) and squared distances.
    """
    n = len(queries)
    each = np.arange(n)[:, None]
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for position -1
    seen[:, [entry, -1]] = True
    ids = np.full((n, beam), -1)
    ids[:, 0] = entry
    near = _distances(points, ids, queries)
    done = ids < 0
    while not done.all():
        nearest = np.argmin(np.where(done, np.inf, near), axis=1)[:, None]
        active = ~done[each, nearest]
        step = np.where(active, edges[ids[each, nearest][:, 0]], -1)
        done[each, nearest] = True
        step = _once(np.where(seen[each, step], -1, step))
        seen[each, step] = True
        ids = np.concatenate([ids, step], axis=1)
        near = np.concatenate([near, _distances(points, step, queries)], axis=1)
        done = np.concatenate([done, step < 0], axis=1)
        best = np.argsort(near, axis=1, kind="stable")[:, :beam]
        ids, near, done = ids[each, best], near[each, best], done[each, best]
    return ids, near


def robust_prune(points: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, degree: int,
                 relaxed: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each node out of its row of ``proposed`` positions.

    The nearest proposal is kept, and every other one that is ``relaxed`` times
    nearer to it than to the node is dropped; then the nearest of the rest.
    """
    kept = np.full((len(nodes), degree), -1)
    proposed = _once(np.where(proposed == nodes[:, None], -1, proposed))
    for at in range(0, len(nodes), _PRUNED):
        rows = proposed[at:at + _PRUNED]
        each = np.arange(len(rows))
        vectors = points[rows]
        near = _distances(points, rows, points[nodes[at:at + _PRUNED]])
        norms = np.einsum("qrd,qrd->qr", vectors, vectors)
        between = norms[:, :, None] + norms[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
        for i in range(degree):
            best = np.argmin(near, axis=1)
            found = np.isfinite(near[each, best])
            if not found.any():
                break
            kept[at + each, i] = np.where(found, rows[each, best], -1)
            near[relaxed ** 2 * between[each, best] <= near] = np.inf
            near[each, best] = np.inf
    return kept


def _add_edges(points: np.ndarray, edges: np.ndarray, added: pd.DataFrame, relaxed: float) -> None:
    """Give each node of ``added(node, new)`` its new neighbours, pruning only where there is no room."""
    if added.empty:
        return
    ends, row = np.unique(added["node"], return_inverse=True)
    proposed = np.full((len(ends), added.groupby("node").size().max()), -1)
    proposed[row, added.groupby("node").cumcount()] = added["new"]
    proposed = -np.sort(-_once(np.concatenate([edges[ends], proposed], axis=1)), axis=1)
    degree = edges.shape[1]
    fits = (proposed >= 0).sum(axis=1) <= degree
    edges[ends[fits]] = proposed[fits, :degree]
    edges[ends[~fits]] = robust_prune(points, ends[~fits], proposed[~fits], degree, relaxed)


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxed: float = RELAXED,
                seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges (n x degree, -1 for none) and the entry point of a search graph over ``points``."""
    rng = np.random.default_rng(seed)
    n = len(points)
    edges = rng.integers(0, n, (n, degree))
    centre = points.mean(axis=0)
    entry = int(np.argmin(((points - centre) ** 2).sum(axis=1)))
    for slack in (1.0, relaxed):
        for nodes in np.array_split(rng.permutation(n), -(-n // _BATCH)):
            met, _ = beam_search(points, edges, entry, points[nodes], beam)
            edges[nodes] = robust_prune(points, nodes, np.concatenate([met, edges[nodes]], axis=1), degree, slack)
            back = pd.DataFrame({"node": edges[nodes].ravel(), "new": np.repeat(nodes, degree)})
            _add_edges(points, edges, back[back["node"] >= 0], slack)
    return edges, entry


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One search graph per shard of ``vectors(key, vector)``.

    Returns shard, keys, points, edges (packed arrays), width and entry. Vectors
    are dealt to shards by a hash, so all shards have nearly ``shard_rows`` rows.
    """
    shards = max(1, -(-vectors.count() // shard_rows))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        points = _matrix(rows["vector"])
        edges, entry = build_graph(points)
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "keys": [rows["key"].to_numpy(np.int64).tobytes()],
                             "points": [points.tobytes()], "edges": [edges.astype(np.int32).tobytes()],
                             "width": [points.shape[1]], "entry": [entry]})

    return (vectors.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))
            .groupBy("shard").applyInPandas(
                build, "shard int, keys binary, points binary, edges binary, width int, entry int"))


def search_index(index: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest keys that each shard has for each of ``queries(query_id, vector)``.

    Returns query_id, key and score, the Euclidean distance. Queries go to every
    shard in blocks, and a task holds one graph and one block at a time.
    """
    index = materialize(index)
    shards = [r["shard"] for r in index.select("shard").collect()]  # one number for thousands of vectors
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": rows["block"].iloc[:1], "query_ids": [rows["query_id"].to_numpy(np.int64).tobytes()],
                             "queries": [_matrix(rows["vector"]).tobytes()]})

    def search(graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "key": [], "score": []}).astype({"query_id": "int64", "key": "int64"})]
        for g, q in zip(graph.itertuples(), block.itertuples()):  # one of each, or none
            points = np.frombuffer(g.points).reshape(-1, g.width)
            edges = np.frombuffer(g.edges, np.int32).reshape(len(points), -1)
            keys, ids = np.frombuffer(g.keys, np.int64), np.frombuffer(q.query_ids, np.int64)
            wanted = np.frombuffer(q.queries).reshape(-1, g.width)
            for at in range(0, len(ids), _BATCH):
                met, near = beam_search(points, edges, g.entry, wanted[at:at + _BATCH], max(beam, k))
                met, near = met[:, :k], np.sqrt(near[:, :k])
                hits = met >= 0
                found.append(pd.DataFrame({"query_id": np.repeat(ids[at:at + _BATCH], hits.sum(axis=1)),
                                           "key": keys[met[hits]], "score": near[hits]}))
        return pd.concat(found)

    packed = (queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
              .groupBy("block").applyInPandas(pack, "block int, query_ids binary, queries binary")
              .withColumn("shard", F.explode(F.array(*map(F.lit, shards)))))
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return graphs.groupBy("shard", "block").cogroup(packed.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, key long, score double")


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows of ``embeddings(vec_id, embedding)`` found for each row of ``queries``.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance;
    ties go to the smaller vec_id, and a query never finds its own id. Unusable
    vectors (see ``is_usable``), those without an id and those of another width than most take no part.
    Equal vectors are one point of the graph, and stand for their ``k + 1``
    smallest ids: no query can need more.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    rows = (embeddings.select("vec_id", vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & is_usable(F.col("vector"))))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if width is None:
        return embeddings.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("vector") == width["width"])
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    copies = materialize(rows.distinct().withColumn("copy", F.row_number().over(by_vector)).where(F.col("copy") <= k + 1)
                         .withColumn("key", F.min("vec_id").over(Window.partitionBy("vector"))))
    wanted = (queries.select(F.col("vec_id").alias("query_id"), vector.alias("vector"))
              .where(F.col("query_id").isNotNull() & is_usable(F.col("vector")) & (F.size("vector") == width["width"]))
              .dropDuplicates(["query_id"]))
    found = search_index(build_index(copies.where("copy = 1").select("key", "vector")), wanted, k + 1)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.join(copies.select("key", "vec_id"), "key").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Search ``embeddings`` for the ten nearest of every vector whose id is divisible by 100."""
    embeddings = read_table(spark, base, "embeddings")
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % QUERY_EVERY == 0))
