"""Stream enrichment against dimensions that change while the stream runs, and
stream deduplication with bounded state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def dedup_stream(stream: DataFrame, id_col: str, ts: str, ttl: str = "2 days") -> DataFrame:
    """Let each id through once; its state expires `ttl` after the id's event time
    falls behind the watermark, so state is bounded by the ids of one ttl."""
    return stream.withWatermark(ts, ttl).dropDuplicatesWithinWatermark([id_col])


def enrich_each_batch(stream: DataFrame, load_dimension: Callable[[], DataFrame],
                      enrich: Callable[[DataFrame, DataFrame], DataFrame],
                      sink: Callable[[DataFrame, int], None]):
    """foreachBatch body that reloads the dimension for every micro-batch, so a new
    rule version or profile is used from the next batch on, without a restart."""

    def body(batch: DataFrame, batch_id: int) -> None:
        sink(enrich(batch, load_dimension()), batch_id)

    return stream.writeStream.foreachBatch(body)
