"""Approximate nearest neighbours by cosine, with an adaptive dimension scan.

Vectors are scaled to length one, rotated at random and put into lists around centroids. A query
probes its nearest lists. Within a list the rotated vectors lie in column blocks: a candidate's
partial distance over the columns read so far estimates its whole distance, and a hypothesis test
abandons it as soon as that estimate is too far above the query's k-th best to be chance. Survivors
are scored exactly, on the original vectors in double precision.

The centroids are fitted on a bounded sample of vectors; every vector is indexed. Lists are scanned
in parts of a bounded size, so a list with a large share of all vectors is shared among tasks.
Vectors that are NULL or all zero, hold a NULL or non-finite component, or are not as long as most
others take no part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.llm.corpus import corpus_table
from partsledger.session import materialize

SAMPLE = 20_000
MOST_LISTS = 4096
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that take part."""
    fine = vectors.select("vec_id", "embedding").where("vec_id is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    usual = fine.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size("embedding") == (usual.n if usual else 0))


def unit_rows(rows) -> np.ndarray:
    matrix = np.stack(rows).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # squares of tiny or huge values stay in range
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def fit_centroids(sample: np.ndarray, n_lists: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Spherical k-means on unit vectors."""
    centroids = sample[np.random.default_rng(seed).choice(len(sample), min(n_lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        lengths = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centroids = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centroids)
    return centroids


def rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


def adaptive_scan(query: np.ndarray, blocks: list[np.ndarray], k: int, slack: float = 2.1,
                  chunk: int = 1024) -> np.ndarray:
    """Rows that may be among the ``k`` nearest of a rotated query.

    ``blocks`` hold the candidates' columns. After d of D columns, a partial squared distance times
    D / d is compared with the k-th best distance times (1 + slack / sqrt(d)) squared.
    """
    total, limit = len(query), np.inf
    rows, distances = np.empty(0, np.int64), np.empty(0)
    for start in range(0, len(blocks[0]), chunk):
        alive = np.arange(start, min(start + chunk, len(blocks[0])))
        partial, seen = np.zeros(len(alive)), 0
        for block in blocks:
            difference = block[alive] - query[seen:seen + block.shape[1]]
            partial += np.einsum("ij,ij->i", difference, difference)
            seen += block.shape[1]
            if limit < np.inf:
                bound = limit * (1 + slack / np.sqrt(seen)) ** 2 if seen < total else limit * (1 + 1e-9) + 1e-12
                stays = partial * total / seen <= bound
                alive, partial = alive[stays], partial[stays]
        rows, distances = np.append(rows, alive), np.append(distances, partial)
        if len(rows) > k:
            limit = np.partition(distances, k - 1)[k - 1]
            near = distances <= limit * (1 + 1e-9) + 1e-12  # rounding must not part equal vectors
            rows, distances = rows[near], distances[near]
    return rows


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row by row, so that equal vectors get equal scores wherever they are stored."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, list_size: int = 1000,
                       probe_share: float = 0.75, part_size: int = 4096, width: int = 16) -> DataFrame:
    """For each query its ``k`` nearest vectors found, itself excluded by id: query_id, rank (from
    1), vec_id, score. Ties go to the smaller id.

    Both tables have vec_id and embedding, pass ``usable`` ones that are stored; a query id counts
    once. Lists hold about ``list_size`` vectors (more once there are ``MOST_LISTS``), and each query
    probes ``probe_share`` of them, and in any case lists with more than ``k`` vectors if there are so
    many. Vectors without structure need a large share: raise or lower it by measured recall.
    """
    n, n_queries = vectors.count(), queries.count()
    spark = vectors.sparkSession
    if not n or not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, 1.5 * SAMPLE / n))
    sample = [r.embedding for r in drawn.limit(SAMPLE).collect()] or [vectors.first().embedding]
    turn = rotation(len(sample[0]))
    centroids = fit_centroids(unit_rows(sample), min(MOST_LISTS, max(1, round(n / list_size))))

    def assign(batch: pd.Series) -> pd.Series:
        return pd.Series((unit_rows(batch) @ centroids.T).argmax(axis=1) if len(batch) else [], dtype="int32")

    indexed = materialize(vectors.withColumn("list", F.pandas_udf(assign, "int")("embedding")), "vector-lists")
    sizes = np.zeros(len(centroids), np.int64)
    for row in indexed.groupBy("list").count().collect():  # at most MOST_LISTS rows
        sizes[row["list"]] = row["count"]
    parts = np.maximum(1, -(-sizes // part_size))
    turns = -(-n_queries // part_size)  # queries of a list are scanned in as many parts

    def probe(batch: pd.Series) -> pd.Series:
        order = np.argsort(-(unit_rows(batch) @ centroids.T), axis=1, kind="stable") if len(batch) else []
        enough = [max(int(np.ceil(probe_share * len(centroids))), 1 + int(np.searchsorted(sizes[o].cumsum(), k + 1)))
                  for o in order]
        return pd.Series([[(int(c), p) for c in o[:e] for p in range(parts[c])] for o, e in zip(order, enough)])

    part_of = F.pmod(F.xxhash64("vec_id"), F.element_at(F.lit(parts.tolist()), F.col("list") + 1)).cast("int")
    candidates = indexed.withColumn("part", part_of).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    asked = (queries.dropDuplicates(["vec_id"]).withColumn("turn", F.pmod(F.xxhash64("vec_id"), F.lit(turns)).cast("int"))
             .withColumn("at", F.explode(F.pandas_udf(probe, "array<struct<list int, part int>>")("embedding")))
             .select("vec_id", "embedding", "turn", "at.list", "at.part"))

    def scan(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(stored):
            ids, raw = stored["vec_id"].to_numpy(), np.stack(stored["embedding"]).astype(np.float64)
            turned = unit_rows(stored["embedding"]) @ turn
            blocks = [np.ascontiguousarray(turned[:, c:c + width]) for c in range(0, turned.shape[1], width)]
            for query_id, query, original in zip(asked["vec_id"], unit_rows(asked["embedding"]) @ turn,
                                                 asked["embedding"]):
                rows = adaptive_scan(query, blocks, k + 1)  # one more: the query itself may be among them
                rows = rows[ids[rows] != query_id]
                scores = cosines(np.asarray(original, np.float64), raw[rows])
                best = np.lexsort((ids[rows], -scores))[:k]
                found += zip([query_id] * len(best), ids[rows][best], scores[best])
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    key = ["list", "part", "turn"]
    found = asked.groupBy(key).cogroup(candidates.groupBy(key)).applyInPandas(scan, FOUND)
    return found.selectExpr(
        "query_id", "row_number() over (partition by query_id order by score desc, vec_id) as rank", "vec_id",
        "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by ``every``."""
    vectors = materialize(usable(corpus_table(spark, folder, "embeddings")), "vectors")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0))
