"""Question-answer search: the vector collection, query vectors, exact top-k
search with answers, and search quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import vectors as vf
from quarry.operators import vectors as vx
from quarry.session import run_dir
from quarry.sources.tables import read_table

DIM = 64
TOP_K = 3


def qa_collection(spark: SparkSession, base: str) -> DataFrame:
    """One unit vector per id from its earliest well-formed row."""
    raw = read_table(spark, base, "qa_vectors")
    return vx.first_vectors(raw, "id", "vector", "indexed_at", DIM)


def write_qa_collection(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Add the table's vectors to the collection at ``root``; returns the rejected rows with the reason."""
    raw = read_table(spark, base, "qa_vectors")
    vx.merge_vectors(raw.where(vx.well_formed(F.col("vector"), DIM)), root)
    return vx.rejected_vectors(raw, "id", "vector", DIM)


def build_qa_vector_index(spark: SparkSession, base: str) -> DataFrame:
    """Write the vector collection, and the rows it rejects, to a new folder; returns the collection."""
    root = run_dir(spark, "qa-collection")
    write_qa_collection(spark, base, f"{root}/vectors").write.parquet(f"{root}/rejected")
    return vx.read_collection(spark, f"{root}/vectors")


def search_queries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "search_queries")


def normalize_query_vectors(spark: SparkSession, base: str) -> DataFrame:
    q = search_queries(spark, base)
    return q.select("query_id", vf.l2_norm(F.col("vector")).alias("norm"),
                    vf.l2_normalize(F.col("vector")).alias("vector_unit"))


def query_document_cosine(spark: SparkSession, base: str) -> DataFrame:
    """Cosine between each query and the collection vector of the document it came from."""
    q = search_queries(spark, base).where(F.col("ref_doc_id").isNotNull())
    coll = qa_collection(spark, base).select(F.col("id").alias("ref_doc_id"), F.col("vector").alias("dvec"))
    pairs = q.join(coll, "ref_doc_id", "left")
    cos = F.when(F.col("vector").isNotNull() & F.col("dvec").isNotNull(), vf.cosine(F.col("vector"), F.col("dvec")))
    return pairs.select("query_id", "ref_doc_id", cos.alias("cosine"))


def searchable_queries(spark: SparkSession, base: str) -> DataFrame:
    q = search_queries(spark, base)
    return q.where(vx.well_formed(F.col("vector"), DIM)).select("query_id", F.col("vector").alias("qvec"))


def qa_hits(spark: SparkSession, base: str) -> DataFrame:
    return vx.knn(qa_collection(spark, base), searchable_queries(spark, base), TOP_K, "dot")


def attach_answers(hits: DataFrame, queries: DataFrame, records: DataFrame) -> DataFrame:
    """Query text and the matched question and answer for each hit."""
    payload = records.select(F.col("doc_id").alias("id"), "q", "a")
    texts = queries.select("query_id", F.col("text").alias("query_text"))
    return hits.join(texts, "query_id", "left").join(payload, "id", "left").select(
        "query_id", "rank", "id", "score", "query_text", "q", "a")


def search_qa_index(spark: SparkSession, base: str) -> DataFrame:
    """Top three documents by inner product for every query, with their answers."""
    return attach_answers(qa_hits(spark, base), search_queries(spark, base), read_table(spark, base, "qa_records"))


def knn_l2_search(spark: SparkSession, base: str) -> DataFrame:
    hits = vx.knn(qa_collection(spark, base), searchable_queries(spark, base), TOP_K, "l2")
    return hits.withColumnRenamed("score", "distance")


def search_recall_at_3(spark: SparkSession, base: str) -> DataFrame:
    """Share of queries whose source document is among their top three hits, and MRR."""
    q = search_queries(spark, base).where(F.col("ref_doc_id").isNotNull() & F.col("vector").isNotNull())
    hits = qa_hits(spark, base).select("query_id", F.col("id").alias("ref_doc_id"), "rank")
    coll = qa_collection(spark, base).select(F.col("id").alias("ref_doc_id"), F.lit(True).alias("indexed"))
    ev = q.select("query_id", "ref_doc_id").join(hits, ["query_id", "ref_doc_id"], "left").join(
        coll, "ref_doc_id", "left")
    agg = ev.agg(F.count(F.lit(1)).alias("queries"), F.count("rank").alias("found"),
                 F.sum(F.coalesce(1.0 / F.col("rank"), F.lit(0.0))).alias("rr"),
                 F.count_if(F.col("indexed").isNull()).alias("missing_docs"))
    return agg.select(F.col("queries").cast("long"), F.col("found").cast("long"),
                      F.try_divide(F.col("found").cast("double"), F.col("queries").cast("double")).alias("recall"),
                      F.when(F.col("queries") > 0, F.col("rr") / F.col("queries")).alias("mean_reciprocal_rank"),
                      F.col("missing_docs").cast("long"))


_COLLECTION = """
coll0 AS (SELECT id, arg_min(vector, (indexed_at, vector)) AS v FROM qa_vectors
          WHERE vector IS NOT NULL AND len(vector) = 64 GROUP BY id),
coll AS (SELECT id, v, sqrt(list_sum(list_transform(v, lambda x: x::DOUBLE * x::DOUBLE))) AS n FROM coll0),
collection AS (SELECT id, CASE WHEN n > 0 THEN list_transform(v, lambda x: (x::DOUBLE / n)::FLOAT)
                               ELSE v END AS vector FROM coll)
"""

BUILD_QA_VECTOR_INDEX_SQL = "WITH " + _COLLECTION + " SELECT id, vector FROM collection"

NORMALIZE_QUERY_VECTORS_SQL = """
WITH n AS (SELECT query_id, vector, sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
           FROM search_queries)
SELECT query_id, CASE WHEN vector IS NULL THEN NULL WHEN len(vector) = 0 THEN 0.0 ELSE norm END AS norm,
       CASE WHEN norm > 0 THEN list_transform(vector, lambda x: (x::DOUBLE / norm)::FLOAT) ELSE vector END
         AS vector_unit
FROM n
"""

QUERY_DOCUMENT_COSINE_SQL = "WITH " + _COLLECTION + """,
p AS (SELECT q.query_id, q.ref_doc_id, q.vector AS a, c.vector AS b,
             least(len(q.vector), len(c.vector)) AS m
      FROM search_queries q LEFT JOIN collection c ON c.id = q.ref_doc_id WHERE q.ref_doc_id IS NOT NULL),
s AS (SELECT *, list_sum(list_transform(range(1, m + 1), lambda i: a[i]::DOUBLE * b[i]::DOUBLE)) AS d,
             sqrt(list_sum(list_transform(range(1, m + 1), lambda i: a[i]::DOUBLE * a[i]::DOUBLE))) AS na,
             sqrt(list_sum(list_transform(range(1, m + 1), lambda i: b[i]::DOUBLE * b[i]::DOUBLE))) AS nb
      FROM p)
SELECT query_id, ref_doc_id,
       CASE WHEN a IS NULL OR b IS NULL THEN NULL WHEN coalesce(na * nb, 0) > 0 THEN d / (na * nb) ELSE 0.0 END
         AS cosine
FROM s
"""

_HITS = "WITH " + _COLLECTION + """,
q AS (SELECT query_id, text, vector FROM search_queries WHERE vector IS NOT NULL AND len(vector) = 64),
sc AS (SELECT q.query_id, c.id,
              list_sum(list_transform(range(1, 65), lambda i: q.vector[i]::DOUBLE * c.vector[i]::DOUBLE)) AS score,
              list_sum(list_transform(range(1, 65), lambda i: (q.vector[i]::DOUBLE - c.vector[i]::DOUBLE)
                                                             * (q.vector[i]::DOUBLE - c.vector[i]::DOUBLE))) AS dist
       FROM q, collection c),
hits AS (SELECT query_id, id, score, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS INTEGER)
           AS rank FROM sc QUALIFY rank <= 3)
"""

SEARCH_QA_INDEX_SQL = _HITS + """
SELECT h.query_id, h.rank, h.id, h.score, s.text AS query_text, r.q, r.a
FROM hits h JOIN search_queries s USING (query_id) LEFT JOIN qa_records r ON r.doc_id = h.id
"""

KNN_L2_SEARCH_SQL = "WITH " + _COLLECTION + """,
q AS (SELECT query_id, vector FROM search_queries WHERE vector IS NOT NULL AND len(vector) = 64),
sc AS (SELECT q.query_id, c.id,
              list_sum(list_transform(range(1, 65), lambda i: (q.vector[i]::DOUBLE - c.vector[i]::DOUBLE)
                                                             * (q.vector[i]::DOUBLE - c.vector[i]::DOUBLE))) AS distance
       FROM q, collection c)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS INTEGER) AS rank, id, distance
FROM sc QUALIFY rank <= 3
"""

SEARCH_RECALL_AT_3_SQL = _HITS + """,
ev AS (SELECT s.query_id, s.ref_doc_id, h.rank, c.id AS cid FROM search_queries s
       LEFT JOIN hits h ON h.query_id = s.query_id AND h.id = s.ref_doc_id
       LEFT JOIN collection c ON c.id = s.ref_doc_id
       WHERE s.ref_doc_id IS NOT NULL AND s.vector IS NOT NULL)
SELECT count(*) AS queries, count(rank) AS found, count(rank) / nullif(count(*), 0) AS recall,
       CASE WHEN count(*) > 0 THEN sum(coalesce(1.0 / rank, 0.0)) / count(*) END AS mean_reciprocal_rank,
       count(*) FILTER (WHERE cid IS NULL) AS missing_docs
FROM ev
"""
