"""Connected components of a link table, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import save


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every linked id but the components' smallest ids.

    `links` has columns a and b; component is the smallest id reachable. Each
    step re-hangs neighbours below their smallest common neighbour (alternating
    large and small stars) until nothing moves; the number of steps grows with
    the logarithm of the component size. Every step is a written table.
    """
    stars = save(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("s"))
                 .select("s.*").filter("a <> b").distinct())
        stars = save(small, "links")
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")),
                           F.bit_xor(F.xxhash64("b", "a"))).first())
