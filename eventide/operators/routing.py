"""Side outputs and dead-letter routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_rows(df: DataFrame, tags: dict[str, Column]) -> DataFrame:
    """One row per (row, tag) whose condition holds; a null condition does not hold.

    A row may reach several outputs; one pass computes every tag.
    """
    arr = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(t)) for t, c in tags.items()]))
    return df.withColumn("tag", F.explode(arr))


def split(df: DataFrame, tags: dict[str, Column]) -> dict[str, DataFrame]:
    """Named outputs, one filtered DataFrame per tag (a row can reach several)."""
    return {t: df.where(F.coalesce(c, F.lit(False))) for t, c in tags.items()}


def validate(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(good, bad): bad rows keep their payload and the first failing check as `reason`.

    `checks` are (reason, failing-condition) pairs in priority order.
    """
    reason = None
    for name, failing in checks:
        cond = F.coalesce(failing, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    d = df.withColumn("reason", reason)
    return d.where(F.col("reason").isNull()).drop("reason"), d.where(F.col("reason").isNotNull())


def distribute(df: DataFrame, how: str, n: int | None = None, keys: list[str] | None = None) -> DataFrame:
    """Repartitioning strategies: hash (by keys), rebalance (round robin), rescale
    (merge partitions without a shuffle), shuffle (random), global (one partition,
    for small results only) and broadcast (mark a small side for broadcast joins)."""
    if how == "hash":
        return df.repartition(n, *keys) if n else df.repartition(*keys)
    if how == "rebalance":
        return df.repartition(n) if n else df.repartition(df.rdd.getNumPartitions())
    if how == "rescale":
        return df.coalesce(n)
    if how == "shuffle":
        return df.repartition(n or df.rdd.getNumPartitions(), F.rand())
    if how == "global":
        return df.coalesce(1)
    if how == "broadcast":
        return F.broadcast(df)
    raise ValueError(f"unknown distribution {how}")


def word_table_udtf():
    """A table function (Python UDTF) yielding (position, word) rows for a text,
    used laterally: words are maximal runs of non-white-space characters."""
    from pyspark.sql.functions import udtf

    @udtf(returnType="position: int, word: string")
    class Words:
        def eval(self, text: str | None):
            if text is None:
                return
            for i, w in enumerate(text.split(), start=1):
                yield i, w

    return Words
