"""Changelogs: decoding change envelopes, materializing, retract aggregation,
table-to-changelog and merge engines.

Spark has no row kinds, so a change is data: `kind` (+I, -U, +U, -D) or `op`
plus a sequence column that orders changes per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import lsn_position

IMAGE_FIELDS = ["id", "customer_id", "amount", "status", "created_at", "coupon"]


def with_position(cdc: DataFrame) -> DataFrame:
    """Drop exact replays; add id (after.id, before.id for deletes) and the log position."""
    d = cdc.dropDuplicates()
    return d.withColumns({
        "id": F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id")),
        "position": lsn_position(F.col("source.lsn")),
    })


def decode_changes(cdc: DataFrame, fields: list[str] = IMAGE_FIELDS) -> DataFrame:
    """One row per row kind: r/c -> +I(after), u -> -U(before) and +U(after), d -> -D(before)."""
    d = with_position(cdc)
    before = F.struct(F.lit("-U").alias("kind"), F.col("before").alias("img"))
    after = F.struct(F.lit("+U").alias("kind"), F.col("after").alias("img"))
    kinds = (F.when(F.col("op").isin("r", "c"), F.array(F.struct(F.lit("+I").alias("kind"),
                                                                 F.col("after").alias("img"))))
              .when(F.col("op") == "u", F.array(before, after))
              .when(F.col("op") == "d", F.array(F.struct(F.lit("-D").alias("kind"), F.col("before").alias("img")))))
    e = d.select("position", F.col("source.table").alias("source_table"), F.explode(kinds).alias("k"))
    return e.select("position", "k.kind", *[F.col(f"k.img.{f}").alias(f) for f in fields], "source_table")


def materialize(changes: DataFrame, keys: list[str], seq: str, op: str = "op", deletes: tuple = ("d",),
                value: Column | None = None) -> DataFrame:
    """Current state of a keyed changelog: the latest change per key, minus deletes.

    One aggregate per key (max_by over the sequence), no sort of the log.
    `value` is the struct to keep (default: every column).
    """
    v = value if value is not None else F.struct(*[c for c in changes.columns])
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(F.col(op).alias("_op"), v.alias("_v")), F.col(seq))
                                        .alias("_l"))
    return latest.where(~F.col("_l._op").isin(*deletes)).select(*keys, "_l._v.*")


def retract_aggregate(changes: DataFrame, keys: list[str], measures: dict[str, Column], sign: Column) -> DataFrame:
    """Aggregate over a changelog where retractions undo earlier contributions.

    Every change row contributes `sign` (+1 or -1) times its measures; count is
    the sum of signs. Keys whose count ends at 0 are dropped. Sums and counts
    are invertible, so this is order-free and partially aggregated map-side.
    """
    return (changes.groupBy(*keys)
                   .agg(F.sum(sign).alias("_n"), *[F.sum(sign * m).alias(n) for n, m in measures.items()])
                   .where(F.col("_n") != 0))


def to_changelog(df: DataFrame, key: str, order: list[str], fields: list[str], upsert: bool = False) -> DataFrame:
    """Turn a sequence of full snapshots per key into +I, then -U/+U per real change.

    Rows equal to their predecessor emit nothing. upsert=True omits -U rows.
    Adds seq (1-based per key, in emission order) and op.
    """
    w = Window.partitionBy(key).orderBy(*order)
    cur = F.struct(*fields)
    prev = F.lag(cur).over(w)
    d = df.withColumns({"_cur": cur, "_prev": prev, "_rn": F.row_number().over(w)})
    changed = ~F.col("_cur").eqNullSafe(F.col("_prev"))
    ins = F.array(F.struct(F.lit("+I").alias("op"), F.col("_cur").alias("img")))
    if upsert:
        upd = F.array(F.struct(F.lit("+U").alias("op"), F.col("_cur").alias("img")))
    else:
        upd = F.array(F.struct(F.lit("-U").alias("op"), F.col("_prev").alias("img")),
                      F.struct(F.lit("+U").alias("op"), F.col("_cur").alias("img")))
    em = F.when(F.col("_rn") == 1, ins).when(changed, upd)
    e = d.where(em.isNotNull()).select(key, *order, "_rn", F.posexplode(em).alias("_i", "_e"))
    ws = Window.partitionBy(key).orderBy("_rn", "_i")
    return e.select(key, F.row_number().over(ws).cast("int").alias("seq"), F.col("_e.op").alias("op"),
                    *[F.col(f"_e.img.{f}").alias(f) for f in fields])


def merge_deduplicate(df: DataFrame, key: str, order: str, tie: list[Column] | None = None) -> DataFrame:
    """Deduplicate merge engine: the whole latest row per key (`tie` orders rows of equal time)."""
    cols = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(F.col(order), *(tie or []))).alias("_r")).select(
        key, "_r.*")


def merge_first_row(df: DataFrame, key: str, order: str, tie: list[Column] | None = None) -> DataFrame:
    """First-row merge engine: the earliest row per key is kept (`tie` orders rows of equal time)."""
    cols = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min_by(F.struct(*cols), F.struct(F.col(order), *(tie or []))).alias("_r")).select(
        key, "_r.*")


def merge_partial_update(df: DataFrame, key: str, order: str, fields: list[str]) -> DataFrame:
    """Partial-update merge engine: each field's latest non-null value."""
    return df.groupBy(key).agg(F.max(order).alias(order),
                               *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col(order))).alias(f) for f in fields])
