"""Exact top-k search by inner product, with vectors visited from the longest to the shortest.

Vectors are packed into blocks by descending length. All vectors are rotated so that the first
coordinates carry most of the mass (singular vectors of a sample). For a block of queries, the
inner product over the first half of the coordinates plus the product of the remaining lengths
bounds the score from above (Cauchy-Schwarz). Only vectors whose bound reaches a query's k-th best
score so far are scored exactly, and a block too short to reach any query's k-th score is passed
over. Scores are inner products of whole numbers, so they are exact and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.llm.common import checkpointed, read_table

BLOCK = 2048  # vectors in one packed row
SPANS = 8  # tasks that share the candidates of one group of queries
TOGETHER = 16  # blocks of queries that one task searches for, so that it gets each candidate once for all
SAMPLE = 20_000  # vectors that the rotation is fitted on


def whole_numbers(vector: Column, scale: float = 64.0) -> Column:
    """floor(scale * x) for each component, or NULL for a vector that is NULL, empty or holds a
    component that is NULL, infinite or not a number."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(numbers, lambda x: F.floor(x * scale).cast("double"))
    return F.when((F.size(numbers) > 0) & ~bad, scaled)


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthonormal axes, the one with most mass first, from a bounded sample."""
    share = 1 << 20
    keep = share * SAMPLE // max(1, vectors.count())
    chosen = vectors.where(F.pmod(F.xxhash64("id"), F.lit(share)) <= keep).select("v").toPandas()
    if chosen.empty:
        return np.eye(size)
    return np.linalg.svd(np.stack(chosen["v"]).T @ np.stack(chosen["v"]))[0]


def _packed(vectors: DataFrame, tasks: int) -> DataFrame:
    """Blocks of up to ``BLOCK`` vectors of similar length: (longest, ids, v), the longest first."""
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    ordered = (
        vectors.withColumn("length", length)
        .repartitionByRange(tasks, F.desc("length"), "id")
        .sortWithinPartitions(F.desc("length"), "id")
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                matrix = np.stack(part["v"]).astype(np.float64)
                yield pd.DataFrame(
                    {
                        "longest": [float(part["length"].iloc[0])],
                        "ids": [part["id"].to_numpy(np.int64).tobytes()],
                        "v": [matrix.tobytes()],
                    }
                )

    return ordered.mapInPandas(pack, "longest double, ids binary, v binary")


class _Best:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.half = axes.shape[1] // 2
        rotated = vectors @ axes
        self.head, self.rest = rotated[:, : self.half], np.linalg.norm(rotated[:, self.half :], axis=1)
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.least = np.full(len(ids), -np.inf)
        self.found = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))  # query, score, id

    def add(self, longest: float, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray) -> None:
        open_ = np.flatnonzero(self.lengths * longest * (1 + 1e-9) + 1e-6 >= self.least)
        if not len(open_):
            return
        rotated = vectors @ axes
        rest = np.linalg.norm(rotated[:, self.half :], axis=1)
        bound = self.head[open_] @ rotated[:, : self.half].T + np.outer(self.rest[open_], rest)
        slack = 1e-6 + 1e-9 * self.lengths[open_, None] * longest
        hopeful = np.flatnonzero((bound + slack >= self.least[open_, None]).any(0))
        if not len(hopeful):
            return
        scores = self.vectors[open_] @ vectors[hopeful].T
        scores[self.ids[open_, None] == ids[hopeful]] = -np.inf
        if scores.shape[1] > self.k:
            kth = -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1]
            self.least[open_] = np.maximum(self.least[open_], kth)
        q, c = np.nonzero((scores >= self.least[open_, None]) & (scores > -np.inf))
        new = (open_[q], scores[q, c], ids[hopeful][c])
        query, score, other = (np.concatenate(x) for x in zip(self.found, new))
        order = np.lexsort((other, -score, query))
        query, score, other = query[order], score[order], other[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.k
        self.found = (query[keep], score[keep], other[keep])
        full = rank == self.k - 1
        self.least[query[full]] = score[full]

    def rows(self) -> pd.DataFrame:
        query, score, other = self.found
        return pd.DataFrame({"query_id": self.ids[query], "vec_id": other, "score": score.astype(np.int64)})


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """For each row (id, v) of ``queries`` the ``k`` rows of ``vectors`` with the highest inner
    product: (query_id, rank, vec_id, score), ties to the smaller id.

    ``v`` holds whole numbers as doubles, all of one size; products must stay below 2^53. A vector
    with the query's own id is no candidate. Rows whose ``v`` is NULL take no part. With fewer
    than ``k`` candidates, all are returned.
    """
    spark = vectors.sparkSession
    vectors, queries = (x.select("id", "v").where("v IS NOT NULL") for x in (vectors, queries))
    vectors = checkpointed(vectors)
    first = vectors.select(F.size("v")).first()
    size = first[0] if first else 1
    axes = _rotation(vectors, size)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    # Every group of queries meets every block of candidates; candidates are dealt over SPANS
    # tasks in turn, so that each task starts with long vectors.
    asked = checkpointed(
        _packed(queries, max(1, tasks // SPANS)).select(F.monotonically_increasing_id().alias("q"), "ids", "v")
    )
    blocks = sorted(r.q for r in asked.select("q").collect())  # one number for each 2048 queries
    starts = blocks[::TOGETHER]
    group = F.array_max(F.filter(F.array(*map(F.lit, starts)).cast("array<long>"), lambda start: start <= F.col("q")))
    turn = F.pmod(F.monotonically_increasing_id(), F.lit(SPANS)).alias("span")
    offered = _packed(vectors, tasks).select(turn, "longest", "ids", "v")
    offered = offered.withColumn("group", F.explode(F.array(*map(F.lit, starts)).cast("array<long>")))
    spans = F.explode(F.sequence(F.lit(0), F.lit(SPANS - 1))).alias("span")
    asked = asked.select(group.alias("group"), spans, F.lit(None).cast("double").alias("longest"), "ids", "v")
    met = (
        asked.unionByName(offered)
        .repartition(tasks, "group", "span")
        .sortWithinPartitions("group", "span", F.desc_nulls_first("longest"))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, searches = None, []
        for batch in batches:
            for group, span, longest, ids, v in batch[["group", "span", "longest", "ids", "v"]].itertuples(index=False):
                if (group, span) != now:
                    yield from (best.rows() for best in searches)
                    now, searches = (group, span), []
                ids, v = np.frombuffer(ids, np.int64), np.frombuffer(v).reshape(-1, size)
                if np.isnan(longest):
                    searches.append(_Best(ids, v, axes, k))
                else:
                    for best in searches:
                        best.add(longest, ids, v, axes)
        yield from (best.rows() for best in searches)

    found = met.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("v")
    )
    return top_inner_products(vectors.where(F.col("id") % 20 == 0), vectors)


#: Reference SQL for DuckDB.
TOP_PRODUCTS_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT)) AS x
    FROM embeddings
    WHERE len(embedding) > 0
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(list_inner_product(CAST(q.x AS DOUBLE[]), CAST(c.x AS DOUBLE[])) AS BIGINT) AS score
    FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM scored
)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 20
"""
