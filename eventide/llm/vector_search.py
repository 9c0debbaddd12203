"""Exact top-k search by inner product, with score histograms.

A query's k-th best score is located first: every candidate is scored and counted
into a histogram of the query, the histograms are summed over all tasks, and the
bin that holds the k-th score is divided further until it is a single value. Then
everything is scored once more and only scores from that value on are ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

#: Queries that are searched together; they go to every task.
QUERIES = 8192
BINS = 512


def quantized(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """floor(256 x) of each component, exact in floating point, and which vectors have only finite ones.

    Vectors are padded with zeros to the longest.
    """
    vectors = vectors.cast(pa.list_(pa.float64()))
    length = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(vectors), 0)).astype(np.int64)
    flat = np.asarray(vectors.flatten().fill_null(np.nan))
    row = np.repeat(np.arange(len(length)), length)
    usable = length > 0
    usable[row[~np.isfinite(flat)]] = False
    table = np.zeros((len(length), int(length.max(initial=0))))
    table[row, np.arange(len(flat)) - np.repeat(np.cumsum(length) - length, length)] = np.where(np.isfinite(flat), flat, 0)
    return np.floor(256 * table), usable


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows of a and b."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width
    if most < 2**53:
        return (a @ b.T).astype(np.int64)  # exact in floating point
    if most < 2**62:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return np.clip(_integers(a) @ _integers(b).T, -2**63, 2**63 - 1).astype(np.int64)


def _integers(table: np.ndarray) -> np.ndarray:
    """As Python's integers, of any size."""
    return np.array([int(x) for x in table.ravel().tolist()], object).reshape(table.shape)


def _scored(batches: Iterator[pa.RecordBatch], queries: tuple) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scores (queries x candidates) piece by piece, which of them count, and the candidates' ids."""
    query_ids, table = queries
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            vectors, usable = quantized(part.column("vector"))
            ids = np.asarray(part.column("id"))[usable]
            if len(ids):
                yield products(table, vectors[usable]), query_ids[:, None] != ids[None], ids


def _histogram(held, low: np.ndarray, width: int) -> Callable:
    """Counts of scores in BINS bins of `width` from `low` on, for each query; bin BINS has all scores above."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(held.value[0])
        counts = np.zeros(n * (BINS + 1), np.int64)
        for scores, valid, _ in _scored(batches, held.value):
            above = scores >= low[:, None]
            query, candidate = np.nonzero(valid & above)
            place = np.minimum((scores[query, candidate] - low[query]) // width, BINS).astype(np.int64)
            counts += np.bincount(query * (BINS + 1) + place, minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found // (BINS + 1)), pa.array(found % (BINS + 1)),
                                          pa.array(counts[found])], ["query", "bin", "n"])
    return run


def _best(held, least: np.ndarray, k: int) -> Callable:
    """Each task's k best candidates with at least the k-th score."""
    def top(query, score, ids):
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[kept], score[kept], ids[kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        for scores, valid, ids in _scored(batches, held.value):
            query, candidate = np.nonzero(valid & (scores >= least[:, None]))
            best = top(*map(np.concatenate, zip(best, (query, scores[query, candidate], ids[candidate]))))
        yield pa.RecordBatch.from_arrays([pa.array(held.value[0][best[0]]), pa.array(best[2]), pa.array(best[1])],
                                         ["query_id", "vec_id", "score"])
    return run


def top_k(vectors: DataFrame, queries: Column, k: int = 5, id_column: str = "vec_id",
          vector_column: str = "embedding", block: int = QUERIES) -> DataFrame:
    """For each row that `queries` selects its k best other rows: query_id, rank, vec_id, score.

    Components x count as floor(256 x); scores are their integer inner products,
    ties go to the smaller id. Vectors that are null, empty or hold a null or
    non-finite component take no part, nor do rows without an id. Rows with one id
    are one query, and never candidates of it. Scores beyond 64 bits count as the
    largest or smallest 64-bit integer. Other columns are ignored.
    """
    rows = vectors.filter(F.col(f"`{id_column}`").isNotNull() & F.col(f"`{vector_column}`").isNotNull())
    pair = [F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").alias("vector")]
    candidates, asked = rows.select(*pair), rows.filter(queries).select(*pair).dropDuplicates(["id"])
    blocks = max(1, -(-asked.count() // block))
    found = None
    for number in range(blocks):
        part = asked if blocks == 1 else asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number)
        best = _search(candidates, part.toArrow().combine_chunks(), k)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(candidates: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """Candidates from each query's k-th score on."""
    spark = candidates.sparkSession
    column = asked.column("vector")
    table, usable = quantized(column.combine_chunks() if column.num_chunks else pa.array([], column.type))
    table, ids = table[usable], np.asarray(asked.column("id"), dtype=np.int64)[usable]
    held = spark.sparkContext.broadcast((ids, table))
    largest = candidates.agg(F.max(F.array_max(F.transform("vector", lambda x: F.when(
        F.abs(x) < float("inf"), F.abs(x)))))).first()[0] or 0
    bound = min(int(np.abs(table).sum(1).max(initial=0)) * (256 * int(largest) + 257) + 1, 2**63)
    low = np.full(len(ids), -bound, np.int64 if bound < 2**61 else object)
    width = -(-(2 * bound + 1) // BINS)
    while len(ids):
        counts = candidates.mapInArrow(_histogram(held, low, width), "query long, bin long, n long")
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        kth = (counts.groupBy("query", "bin").agg(F.sum("n").alias("n")).withColumn("above", F.sum("n").over(down))
               .filter(F.col("above") >= k).groupBy("query").agg(F.max("bin").alias("bin")).toArrow())
        # Queries with fewer than k candidates keep their lowest bin.
        low[np.asarray(kth.column("query"))] += np.asarray(kth.column("bin")).astype(low.dtype) * width
        if width == 1:
            break
        width = -(-width // BINS)
    return candidates.mapInArrow(_best(held, low, k), "query_id long, vec_id long, score long")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
