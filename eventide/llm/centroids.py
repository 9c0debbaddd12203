"""Exact k-means whose vectors and centroids are split by dimension.

Vectors are cut into blocks of columns. A task holds one block of many vectors and
meets only its slice of the centroids: it computes exact partial distances, which
are added up over the blocks to find each vector's nearest centroid. The choice
goes back to the blocks, and each updates its own slice. Neither a vector nor a
centroid has to fit one task, and the blocks are shuffled only once, whatever the
number of rounds.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.storage import save
from eventide.sources.tables import read_table

#: Dimensions in a block, vectors whose slices travel together, and such groups in a task.
WIDTH, GROUP, GROUPS = 32, 4096, 64


class Clusters(NamedTuple):
    """`assigned` has id, cluster and distance (squared) of each vector; `centroids` are lists of integers."""

    assigned: DataFrame
    centroids: list[list[int]]


def whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale x) of vectors of one length, exactly: beyond 64-bit range as Python integers."""
    flat = np.asarray(vectors.flatten().cast(pa.float64()))
    if scale * np.abs(flat).max(initial=0) < 2**62:
        flat = np.floor(scale * flat).astype(np.int64)
    else:
        flat = np.array([scale * int(x) if abs(x) > 2**53 else math.floor(scale * x) for x in flat.tolist()], object)
    return flat.reshape(len(vectors), -1)


def usable(vector: Column, dimensions: int) -> Column:
    """Vectors of this length without null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def _pack(scale: int, width: int, group: int, kind: type):
    """Groups of vectors, a row for each block of columns; block -1 has the ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, group):
                part = batch.slice(at, group)
                table = whole_numbers(part.column("vector"), scale).astype(kind)
                held = [part.column("id").to_pylist(), *(table[:, x:x + width] for x in range(0, table.shape[1], width))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(held)), pa.array(range(-1, len(held) - 1), pa.int32()),
                     pa.array(map(pickle.dumps, held), pa.binary())], ["group", "block", "data"])
                number += 1
    return run


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            distance = [int(x) if x < 2**63 else None for x in pickle.loads(row["distance"]).tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(pickle.loads(row["data"])), pa.array(pickle.loads(row["cluster"]), pa.int32()),
                 pa.array(distance, pa.int64())], ["id", "cluster", "distance"])


class _Blocks:
    """Blocks of columns of all vectors; a task holds parts of one block."""

    def __init__(self, packed: DataFrame, dimensions: int, width: int, kind: type):
        self.context, self.width, self.kind = packed.sparkSession.sparkContext, width, kind
        self.count = -(-dimensions // width)
        tasks = max(-(-packed.filter("block = 0").count() // GROUPS), -(-self.context.defaultParallelism // self.count))
        spread = lambda group: (group * 0x9E3779B97F4A7C15 % 2**64 >> 33) % tasks
        self.parts, self.by_group = self.count * tasks, spread
        self.by_block = lambda key: key[1] * tasks + spread(key[0])
        self.data = packed.filter("block >= 0").rdd.map(lambda r: ((r.group, r.block), bytes(r.data))).partitionBy(
            self.parts, self.by_block)

    def send(self, centroids: np.ndarray) -> list[Broadcast]:
        """The centroids' slices, each by itself: a task fetches only the one it needs."""
        return [self.context.broadcast(centroids[:, x:x + self.width]) for x in range(0, centroids.shape[1], self.width)]

    def nearest(self, slices: list[Broadcast]) -> RDD:
        """(group, (cluster, distance) of its vectors)."""
        kind = self.kind

        def partial(item):
            (group, block), data = item
            table, centroids = pickle.loads(data).astype(kind), slices[block].value.astype(kind)
            return group, np.stack([((table - c) ** 2).sum(1) for c in centroids], 1)
        return self.data.map(partial).reduceByKey(np.add, self.parts, self.by_group).mapValues(
            lambda d: (d.argmin(1), d.min(1)))

    def moved(self, slices: list[Broadcast]) -> np.ndarray:
        """The centroids after one round."""
        count, kind = self.count, self.kind
        chosen = self.nearest(slices).flatMap(
            lambda item: [((item[0], block), item[1][0]) for block in range(count)]).partitionBy(self.parts, self.by_block)

        def sums(item):
            (_, block), (cluster, data) = item[0], sorted(item[1], key=lambda x: isinstance(x, bytes))
            table = pickle.loads(data).astype(kind)
            n = np.bincount(cluster, minlength=len(slices[block].value))
            return block, (np.stack([table[cluster == c].sum(0).astype(object) for c in range(len(n))]), n)

        def move(item):
            block, (total, n) = item
            means = total // np.maximum(n, 1).astype(object)[:, None]
            return block, np.where(n[:, None] > 0, means, slices[block].value)
        # The blocks already lie where the choices are dealt to, so only these are shuffled.
        found = (chosen.union(self.data).groupByKey(self.parts, self.by_block).map(sums)
                 .reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), count).map(move).collectAsMap())
        return np.concatenate([found[block] for block in range(count)], 1)


def lloyd(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024, dimensions: int = 64,
          id_column: str = "vec_id", vector_column: str = "embedding", width: int = WIDTH, group: int = GROUP) -> Clusters:
    """`rounds` rounds of k-means over floor(`scale` x) of each component x, in exact integers.

    Centroids start as the k vectors with the smallest SHA-256 of "seed:id". A
    vector belongs to the nearest centroid, ties going to the smaller number; a
    centroid moves to floor(sum / count) of its vectors, or stays if it has none.
    Vectors that are null, of another length or hold a null or non-finite
    component take no part, nor do rows without an id; repeated rows count each.
    With fewer than k vectors there are as many centroids as vectors. Distances
    beyond 64 bits are null. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").alias("vector")).filter(
        F.col("id").isNotNull() & usable(F.col("vector"), dimensions))
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "vector").limit(k).toArrow()
    schema = f"id {kept.schema['id'].dataType.simpleString()}, cluster int, distance long"
    if not first.num_rows:
        return Clusters(spark.createDataFrame([], schema), [])
    centroids = whole_numbers(first.column("vector").combine_chunks(), scale).astype(object)
    k = len(centroids)
    largest = kept.agg(F.max(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))))).first()[0]
    # Distances, and sums over a group, that may pass 64 bits are left to Python's integers.
    longest = (int(largest) + 1) * scale
    kind = np.int64 if max(4 * longest**2 * dimensions, longest * group) < 2**63 else object
    stored = np.int32 if longest < 2**31 else kind
    packed = save(kept.mapInArrow(_pack(scale, width, group, stored), "group long, block int, data binary"), "vector-blocks")
    blocks = _Blocks(packed, dimensions, width, kind)
    for _ in range(rounds):
        centroids = blocks.moved(blocks.send(centroids))
    found = blocks.nearest(blocks.send(centroids)).map(
        lambda item: (item[0], *(bytearray(pickle.dumps(x)) for x in item[1])))
    nearest = spark.createDataFrame(found, "group long, cluster binary, distance binary")
    assigned = packed.filter("block = -1").join(nearest, "group").select("data", "cluster", "distance")
    return Clusters(save(assigned.mapInArrow(_unpack, schema), "clusters"), centroids.tolist())


def embedding_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the 64-dimensional embeddings: each vector's cluster and distance, and how tight the clusters are."""
    assigned, centroids = lloyd(read_table(spark, root, "embeddings"))
    digests = spark.createDataFrame([(number, ",".join(map(str, c))) for number, c in enumerate(centroids)],
                                    "cluster int, components string")
    tight = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia")  # one row for each cluster
    facts = tight.join(digests, "cluster").select("cluster", "cluster_inertia", total,
                                                  F.sha2("components", 256).alias("centroid_sha256"))
    return assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
