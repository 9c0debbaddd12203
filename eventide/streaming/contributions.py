"""Aggregates kept current from a stream of changed rows.

Each key's latest image is held in state. When a change replaces it, the old image
is taken back and the new one added, as rows with a sign. Sums follow from the
signs alone. For minima and maxima the live number of each value is kept, so that
when the largest value goes, the next one takes its place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import pack_row, unpack_row
from eventide.streaming.keyed import Context, KeyedFunction, keyed_process


class ReplacedImages(KeyedFunction):
    """Emits the image that a change takes back and the one that it adds.

    Changes at or before the position of the last one are replays or stale, and change nothing.
    """

    order = ["position"]
    states = {"last": ("value", T.StructType([T.StructField("position", T.LongType()), T.StructField("image", T.StringType())]))}

    def process(self, key: tuple, row: dict, ctx: Context) -> Iterable[dict]:
        last = ctx.value("last")
        position, image = last.get() if last.exists() else (None, None)
        if position is not None and row["position"] <= position:
            return []
        new = row["image"] if isinstance(row["image"], str) else None
        last.update((int(row["position"]), new))
        return [{"image": i, "sign": s} for i, s in ((image, -1), (new, 1)) if i is not None and image != new]


def contributions(changes: DataFrame, key: str, position: str, image: Column) -> DataFrame:
    """Signed images of a change stream: the columns of the struct `image` (null deletes) and sign, +1 or -1."""
    packed = changes.select(F.col(key), F.col(position).alias("position"), image.alias("image"))
    schema = packed.schema["image"].dataType
    signed = keyed_process(packed.withColumn("image", pack_row(F.col("image"))), key, ReplacedImages,
                           "image string, sign int", time_mode="None")
    return signed.select(unpack_row("image", schema).alias("image"), "sign").select("image.*", "sign")


def live_counts(signed: DataFrame, columns: list[str]) -> DataFrame:
    """How many live rows have these values (n), from their signed contributions."""
    return signed.groupBy(*columns).agg(F.sum("sign").alias("n")).where(F.col("n") > 0)
