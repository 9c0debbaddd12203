"""A vector index on disk that follows the changes of a keyed table.

Vectors lie in cells around fixed centers. Each batch of changes is stored under
its id: new vectors in their cells, and a mark in the cell that a changed or
deleted vector has left. A search so reads the cells it probes and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.vectors import fit_cells, nearest_cells, search_cells, unit_vectors
from eventide.sources.sinks import BATCH_COL, list_dirs, write_upsert_table

_ROW = "id bigint, version timestamp, vec array<double>, cell int"


class VectorIndex:
    """Search by cosine similarity over the latest vector of each id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def create(self, sample: DataFrame, nlist: int | None = None) -> VectorIndex:
        """Place the cells by vectors (id, vec) like those to come. The index is empty then."""
        centers = fit_cells(unit_vectors(sample), nlist)
        self.spark.createDataFrame(list(enumerate(centers)), "cell int, center array<double>").coalesce(1).write.parquet(
            f"{self.path}/centers")
        return self

    def centers(self) -> list[list[float]]:
        return [r.center for r in self.spark.read.parquet(f"{self.path}/centers").orderBy("cell").collect()]

    def _entries(self) -> DataFrame:
        if not list_dirs(self.spark, f"{self.path}/entries"):
            return self.spark.createDataFrame([], f"{_ROW}, {BATCH_COL} bigint")
        return self.spark.read.schema(f"{_ROW}, {BATCH_COL} bigint").parquet(f"{self.path}/entries")

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Take in changes (id, version, vec); a null vec deletes the id.

        Of several changes of an id the one with the largest version counts, and
        changes older than what the index holds are ignored, so batches may
        bring them late. A batch that is applied again replaces itself. Rows
        without an id or a version are ignored.
        """
        cell = nearest_cells(self.centers(), 1)
        last = (changes.where("id is not null and version is not null")
                .groupBy("id").agg(F.max(F.struct("version", "vec")).alias("c")).select("id", "c.*"))
        new = unit_vectors(last).withColumn("cell", cell("vec")[0])
        # A moved vector leaves two rows of one version: the one with a vector tells where it is.
        held = (self._entries().where(F.col(BATCH_COL) < batch_id).groupBy("id")
                .agg(F.max(F.struct("version", BATCH_COL, F.col("vec").isNotNull().alias("live"), "cell")).alias("h")))
        both = new.join(held, "id", "left").where("h is null or version >= h.version")
        # Deletions of unknown ids are kept too: an older vector may still arrive.
        entry = F.struct("vec", F.coalesce("cell", "h.cell", F.lit(-1)).alias("cell"))
        left = F.when(F.col("h.live") & (F.col("cell") != F.col("h.cell")),
                      F.struct(F.lit(None).cast("array<double>").alias("vec"), F.col("h.cell").alias("cell")))
        entries = both.select("id", "version", F.explode(F.array_compact(F.array(entry, left))).alias("e"))
        write_upsert_table(entries.select("id", "version", "e.*").sortWithinPartitions("cell"), f"{self.path}/entries",
                           ["id"], batch_id)

    def live(self) -> DataFrame:
        """The vectors held (id, vec, cell), of unit length."""
        last = F.max(F.struct("version", BATCH_COL, F.col("vec").isNotNull().alias("live"), "vec")).alias("e")
        return self._entries().groupBy("cell", "id").agg(last).where("e.live").select("id", "e.vec", "cell")

    def search(self, queries: DataFrame, k: int, nprobe: int = 8, exclude_self: bool = False) -> DataFrame:
        """The k most similar ids for each query (id, vec), from its `nprobe` nearest cells."""
        near = nearest_cells(self.centers(), nprobe)
        probes = unit_vectors(queries.where("vec is not null")).select("id", "vec", F.explode(near("vec")).alias("cell"))
        return search_cells(probes, self.live().join(probes.select("cell").distinct(), "cell", "left_semi"), k, exclude_self)
