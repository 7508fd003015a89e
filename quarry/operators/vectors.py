"""Vector collections and exact nearest-neighbour search.

Queries and collection are both cut into tiles. Each pair of tiles is scored in a
task of its own with one matrix product at a time and keeps the k best of each
query; a window then ranks what the tiles kept. Neither side ever has to fit a
task or the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import vectors as vf
from quarry.session import ensure_checkpoint_dir
from quarry.sources import buckets as bk

QUERY_TILE_ROWS = 10_000
CORPUS_TILE_ROWS = 20_000
PRODUCT_ROWS = 256


def well_formed(vector: Column, dim: int) -> Column:
    return vector.isNotNull() & (F.size(vector) == F.lit(dim))


def first_vectors(df: DataFrame, id_col: str, vector: str, time_col: str, dim: int) -> DataFrame:
    """Per id, the earliest well-formed vector (smallest vector on a tie), unit-scaled."""
    ok = df.where(well_formed(F.col(vector), dim))
    first = ok.groupBy(id_col).agg(F.min_by(vector, F.struct(F.col(time_col), F.col(vector))).alias(vector))
    return first.select(F.col(id_col), vf.l2_normalize(F.col(vector)).alias(vector))


def rejected_vectors(df: DataFrame, id_col: str, vector: str, dim: int) -> DataFrame:
    """Rows whose vector is null or of another dimension, with the reason."""
    bad = df.where(~well_formed(F.col(vector), dim))
    return bad.select(id_col, F.when(F.col(vector).isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("dimension "), F.size(vector).cast("string"))).alias("reason"))


def new_ids_only(candidates: DataFrame, existing: DataFrame | None, id_col: str) -> DataFrame:
    """Drop candidates whose id is already in the collection."""
    if existing is None:
        return candidates
    return candidates.join(existing.select(id_col), id_col, "left_anti")


#: A stored vector as it came, when it came, and scaled to unit length.
COLLECTION_SCHEMA = "id long, raw array<float>, indexed_at timestamp, vector array<float>"


def merge_vectors(rows: DataFrame, root: str, version: int | None = None, buckets: int = bk.BUCKETS) -> int:
    """Add well-formed rows (id, vector, indexed_at) to the collection at ``root``; returns the buckets rewritten.

    Each id keeps its earliest vector. Buckets without a new id or an earlier vector are
    left alone, so adding the same rows again writes nothing. ``version`` numbers
    the update; one that runs again starts from the versions before its own.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    if version is None:
        version = max(bk.versions(spark, root), default=-1) + 1
    stored = bk.bucket_folders(spark, root, below=version)
    first = F.struct("indexed_at", "raw")
    fresh = (rows.select("id", F.col("vector").cast("array<float>").alias("raw"),
                         F.col("indexed_at").cast("timestamp").alias("indexed_at"))
             .groupBy("id").agg(F.min(first).alias("first")).withColumn("bucket", bk.bucket_of("id", buckets)).checkpoint())
    # At most one row per bucket comes to the driver, here and below.
    reached = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
    old = bk.read_folders(spark, [stored[b] for b in reached if b in stored], COLLECTION_SCHEMA)
    changed = (fresh.join(old.select("id", first.alias("held")), "id", "left")
               .where(F.col("held").isNull() | (F.col("first") < F.col("held"))).drop("held").checkpoint())
    touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
    if touched:
        kept = bk.read_folders(spark, [stored[b] for b in touched if b in stored], COLLECTION_SCHEMA)
        merged = (kept.select("id", first.alias("first"), bk.bucket_of("id", buckets).alias("bucket"))
                  .unionByName(changed).repartition("bucket").groupBy("bucket", "id").agg(F.min("first").alias("first")))
        bk.write_buckets(merged.select("id", "first.raw", "first.indexed_at",
                                       vf.l2_normalize(F.col("first.raw")).alias("vector"), "bucket"), root, version)
    return len(touched)


def read_collection(spark: SparkSession, root: str) -> DataFrame:
    """(id, vector) of every vector in the collection."""
    return bk.read_folders(spark, list(bk.bucket_folders(spark, root).values()), COLLECTION_SCHEMA).select("id", "vector")


def _top_k(k: int, score: str, names: tuple[str, str, str, str]):
    """The k best vectors of one tile for each query of another. Equal vectors get equal scores, so ties go by id."""
    qid, qvec, id_col, vector = names

    def exact(q: np.ndarray, v: np.ndarray) -> np.ndarray:
        return -(q * v).sum(axis=1) if score == "dot" else ((q - v) ** 2).sum(axis=1)

    def search(queries: pd.DataFrame, corpus: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(corpus):
            ids, vectors = corpus[id_col].to_numpy(), np.array(corpus[vector].tolist(), np.float64)
            query_ids, points = queries[qid].to_numpy(), np.array(queries[qvec].tolist(), np.float64)
            squares = (vectors ** 2).sum(axis=1)
            take = min(k, len(ids))
            for at in range(0, len(points), PRODUCT_ROWS):
                part = points[at:at + PRODUCT_ROWS]
                far = -(part @ vectors.T)
                if score != "dot":
                    far = squares + 2 * far
                # The product rounds differently from place to place: take a little more, then score exactly.
                last = np.partition(far, take - 1, axis=1)[:, take - 1]
                query, hit = np.nonzero(far <= (last + 1e-9 * (1 + np.abs(far).max(axis=1)))[:, None])
                scores = exact(part[query], vectors[hit])
                order = np.lexsort((ids[hit], scores, query))
                query, hit, scores = query[order], hit[order], scores[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                best = place < take
                found.append(pd.DataFrame({qid: query_ids[at + query[best]], id_col: ids[hit[best]],
                                           "score": -scores[best] if score == "dot" else scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({qid: [], id_col: [], "score": []})

    return search


def _tiles(df: DataFrame, key: str, rows: int) -> tuple[Column, Column]:
    """The tile of a row, and the numbers of all tiles."""
    n = max(1, math.ceil(df.count() / rows))
    return F.pmod(F.xxhash64(key), F.lit(n)), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def knn(corpus: DataFrame, queries: DataFrame, k: int, score: str, id_col: str = "id", vector: str = "vector",
        qid: str = "query_id", qvec: str = "qvec") -> DataFrame:
    """Exact top-k per query: rows (query_id, rank, id, score).

    ``score`` is 'dot' (inner product, largest first) or 'l2' (squared distance,
    smallest first). Ties are broken by smaller id. A query never gets more hits
    than the corpus has. Vectors must be non-null and share one dimension.
    """
    ensure_checkpoint_dir(corpus.sparkSession)
    corpus, queries = corpus.select(id_col, vector).checkpoint(), queries.select(qid, qvec).checkpoint()
    corpus_tile, corpus_tiles = _tiles(corpus, id_col, CORPUS_TILE_ROWS)
    query_tile, query_tiles = _tiles(queries, qid, QUERY_TILE_ROWS)
    left = queries.select("*", query_tile.alias("_q"), corpus_tiles.alias("_c")).groupBy("_q", "_c")
    right = corpus.select("*", corpus_tile.alias("_c"), query_tiles.alias("_q")).groupBy("_q", "_c")
    best = left.cogroup(right).applyInPandas(_top_k(k, score, (qid, qvec, id_col, vector)),
                                             f"{qid} long, {id_col} long, score double")
    order = F.col("score").desc() if score == "dot" else F.col("score").asc()
    rank = F.row_number().over(Window.partitionBy(qid).orderBy(order, id_col))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(qid, "rank", id_col, "score")
