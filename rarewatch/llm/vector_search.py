"""Exact top-k search by inner product, with segment statistics that rule out most vectors.

Split into segments of L components, two vectors q and v have an inner product of at most the sum
over segments of L * (mean q * mean v + deviation q * deviation v). That is the lower bound on their
distance, written for the inner product. Few long segments are tried first, then more and shorter ones,
and only pairs that could still enter the top k are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarewatch.llm.common import stored
from rarewatch.session import run_folder
from rarewatch.sources.tables import read_table

SEGMENTS = (4, 16)
# Queries sent to all tasks at once, and vectors that a task compares with them at once.
QUERY_BLOCK, VECTOR_BLOCK = 4096, 2048
RESULTS = "query_id long, vec_id long, score long"


def _matrix(rows: list[list[int]], width: int) -> np.ndarray:
    """Rows filled up with zeros, which add nothing to an inner product, to a width that all segment counts divide."""
    out = np.zeros((len(rows), -(-width // SEGMENTS[-1]) * SEGMENTS[-1]))
    for i, row in enumerate(rows):
        row = row[: out.shape[1]]
        out[i, : len(row)] = row
    return out


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, scaled so that the product of two such rows is the bound."""
    parts = vectors.reshape(len(vectors), segments, -1)
    return np.hstack([parts.mean(2), parts.std(2)]) * np.sqrt(parts.shape[2])


def _best(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best rows."""
    order = np.lexsort((vec_id, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def search_block(ids: np.ndarray, queries: np.ndarray, blocks: Iterator[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query positions, vector ids and scores of each query's k best among all blocks of (ids, vectors)."""
    coarse = [_statistics(queries, s) for s in SEGMENTS]
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    least = np.full(len(ids), -np.inf)
    for vec_id, vectors in blocks:
        # Without k results yet, nothing can be ruled out: a few vectors are compared with every query first.
        start = k + 1 if np.isinf(least).any() else 0
        for part in (slice(0, start), slice(start, None)):
            v, own = vectors[part], vec_id[part]
            if not len(v):
                continue
            # A relative margin keeps rounding from ruling out a tie.
            floor = least - 1e-6 * (1 + np.abs(np.where(np.isinf(least), 0, least)))
            q, at = np.nonzero(coarse[0] @ _statistics(v, SEGMENTS[0]).T >= floor[:, None])
            for level, segments in list(enumerate(SEGMENTS))[1:]:
                fine = _statistics(v, segments)
                keep = np.concatenate([np.einsum("ij,ij->i", coarse[level][q[i : i + 100_000]], fine[at[i : i + 100_000]]) >= floor[q[i : i + 100_000]] for i in range(0, len(q), 100_000)] or [np.zeros(0, bool)])
                q, at = q[keep], at[keep]
            other = ids[q] != own[at]
            q, at = q[other], at[other]
            score = np.concatenate([np.einsum("ij,ij->i", queries[q[i : i + 100_000]], v[at[i : i + 100_000]]) for i in range(0, len(q), 100_000)] or [np.zeros(0)])
            close = score >= least[q]
            merged = [np.concatenate(x) for x in zip(found, (q[close], own[at[close]], score[close]))]
            top = _best(merged[0], merged[2], merged[1], k)
            found = tuple(x[top] for x in merged)
            full = np.bincount(found[0], minlength=len(ids)) >= k
            lowest = np.full(len(ids), np.inf)
            np.minimum.at(lowest, found[0], found[2])
            least = np.where(full, lowest, -np.inf)
    return found


def top_k_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's k highest integer inner products: query_id, rank, vec_id and score; ties to the smaller vec_id.

    Both tables hold vec_id and embedding. A component x counts as floor(scale * x). Rows without an id
    or vector, or with a null or non-finite component, take no part; vectors of other lengths count as filled
    up with zeros. A repeated row is a vector of its own; a repeated query is answered once. A query
    never finds rows under its own id.
    """
    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
        ints = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        return table.where(F.col("vec_id").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), ints.alias("v"))

    spark = vectors.sparkSession
    asked = usable(queries).groupBy("vec_id").agg(F.max("v").alias("v"))
    asked = stored(asked, "search-queries")
    rows = usable(vectors)

    def search(ids: np.ndarray, matrix: np.ndarray) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for batch in batches:
                    for at in range(0, batch.num_rows, VECTOR_BLOCK):
                        part = batch.slice(at, VECTOR_BLOCK)
                        yield part.column("vec_id").to_numpy(), _matrix(part.column("v").to_pylist(), matrix.shape[1])

            q, vec_id, score = search_block(ids, matrix, blocks(), k)
            yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(vec_id), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

        return rows.mapInArrow(find, RESULTS)

    path = run_folder(spark, "search-results")
    spark.createDataFrame([], RESULTS).write.parquet(path)
    # The driver holds one block of queries at a time; its results are written before the next one is read.
    asked_rows = asked.toLocalIterator()
    while block := list(islice(asked_rows, QUERY_BLOCK)):
        width = max(len(r.v) for r in block)
        search(np.array([r.vec_id for r in block]), _matrix([r.v for r in block], width)).write.mode("append").parquet(path)
    found = spark.read.schema(RESULTS).parquet(path)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest stored vectors of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
