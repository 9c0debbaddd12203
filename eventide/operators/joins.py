"""Joins over time: temporal (as-of), interval, window and changelog joins.

No join here broadcasts a side by hint: adaptive execution measures each side
at run time and picks a broadcast only below spark.sql.autoBroadcastJoinThreshold,
keeping a sort-merge join beyond it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Spans of time into which a temporal join is cut at most.
MOST_SPANS = 4096


def version_intervals(versions: DataFrame, keys: list[str], version_time: str) -> DataFrame:
    """Turn a version history into validity intervals [valid_from, valid_to).

    Exact duplicate versions count once; the last version of a key stays valid
    (valid_to null). The window runs per dimension key, whose version count is
    small even when fact keys are hot.
    """
    w = Window.partitionBy(*keys).orderBy(version_time)
    return (versions.dropDuplicates()
                    .withColumn("_valid_from", F.col(version_time))
                    .withColumn("_valid_to", F.lead(version_time).over(w)))


def as_of_join(facts: DataFrame, versions: DataFrame, keys: list[str] | dict[str, str], fact_time: str,
               version_time: str, columns: list[str], how: str = "left", prefix: str = "") -> DataFrame:
    """Temporal join: each fact gets the version with the largest version time <= fact time.

    `keys` maps fact columns to version columns (or lists shared names).
    Selected version columns are added under `prefix + name`; a fact with no
    version gets nulls (how="left") or is dropped (how="inner"). Versions are
    pre-shaped into validity intervals, so the join is an equi-join with a range
    predicate and yields at most one version per fact. Where keys have many
    versions, time is cut into as many spans as a key has versions on average, and
    the join runs on key and span: a fact meets a few versions only, and a hot
    key's facts are spread over tasks. An interval is copied to the spans it
    touches, which at most doubles the versions.
    """
    kmap = dict(keys) if isinstance(keys, dict) else {k: k for k in keys}
    vkeys = list(kmap.values())
    sel = versions.select(*vkeys, version_time, *[c for c in columns if c not in vkeys and c != version_time])
    iv = version_intervals(sel, vkeys, version_time)
    ren = {k: f"_vk{i}" for i, k in enumerate(vkeys)}
    span, last = _time_spans(sel, vkeys, version_time)
    until = F.when(F.col("_valid_to").isNull(), F.lit(last)).otherwise(span(F.col("_valid_to")))
    touched = F.sequence(span(F.col("_valid_from")), until)
    iv = iv.select(*[F.col(k).alias(ren[k]) for k in vkeys], "_valid_from", "_valid_to",
                   *[F.col(c).alias(f"_v_{c}") for c in columns], *[F.explode(touched).alias("_span")] * (last > 0))
    cond = [facts[fk] == iv[ren[vk]] for fk, vk in kmap.items()]
    if last > 0:
        cond.append(span(facts[fact_time]) == iv["_span"])
    cond += [facts[fact_time] >= iv["_valid_from"],
             iv["_valid_to"].isNull() | (facts[fact_time] < iv["_valid_to"])]
    out = facts.join(iv, cond, how)
    return out.select(*facts.columns, *[F.col(f"_v_{c}").alias(prefix + c) for c in columns])


def _time_spans(versions: DataFrame, keys: list[str], version_time: str) -> tuple[Callable[[Column], Column], int]:
    """The span (from 0) of a time, and the last span. The first and the last one have open ends."""
    first, end, n, different = versions.agg(
        F.min(F.unix_micros(version_time)), F.max(F.unix_micros(version_time)), F.count(version_time),
        F.approx_count_distinct(F.struct(*keys))).first()
    last = min(n // max(different, 1), MOST_SPANS) - 1
    if last < 1:
        return lambda t: F.lit(0), 0
    width = (end - first) // (last + 1) + 1
    return lambda t: F.least(F.greatest(F.floor((F.unix_micros(t) - first) / width), F.lit(0)), F.lit(last)), last


def field_history(rows: DataFrame, key: str, ts: str, fields: list[str]) -> DataFrame:
    """Fold partial updates (null = unchanged) into full snapshots per key and time.

    One row per distinct (key, ts) holding every field's latest non-null value
    at that time: the input of an as-of join against a partially updated profile.
    """
    w = Window.partitionBy(key).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    # Rows at the same instant fold together: of several values there the largest counts.
    same = rows.groupBy(key, ts).agg(*[F.max(f).alias(f) for f in fields])
    return same.select(key, ts, *[F.last(f, ignorenulls=True).over(w).alias(f) for f in fields])


def interval_join(left: DataFrame, right: DataFrame, keys: list[str] | dict[str, str], left_time: str,
                  right_time: str, lower_us: int, upper_us: int, how: str = "inner",
                  extra: Column | None = None, lower_open: bool = False, upper_open: bool = False) -> DataFrame:
    """Rows whose right time lies in [left time + lower, left time + upper].

    Both sides also join on a time bucket as wide as the interval: a left row
    falls in one bucket and a right row is copied to the (at most two) buckets
    its matches can lie in. Hot keys are thereby split across time, and each
    match is found exactly once. Works for inner, left and left_anti joins.
    `extra` is an additional join predicate over the two sides.
    """
    kmap = dict(keys) if isinstance(keys, dict) else {k: k for k in keys}
    width = max(upper_us - lower_us, 1)
    lt = F.unix_micros(left[left_time])
    l2 = left.withColumn("_lb", F.floor(lt / F.lit(width)).cast("bigint"))
    rt = F.unix_micros(right[right_time])
    first = F.floor((rt - F.lit(upper_us)) / F.lit(width)).cast("bigint")
    last = F.floor((rt - F.lit(lower_us)) / F.lit(width)).cast("bigint")
    r2 = right.withColumn("_rb", F.explode(F.sequence(first, last)))
    lo = F.unix_micros(l2[left_time]) + F.lit(lower_us)
    hi = F.unix_micros(l2[left_time]) + F.lit(upper_us)
    r_us = F.unix_micros(r2[right_time])
    cond = [l2[lk] == r2[rk] for lk, rk in kmap.items()] + [l2["_lb"] == r2["_rb"]]
    cond += [(r_us > lo) if lower_open else (r_us >= lo),
             (r_us < hi) if upper_open else (r_us <= hi)]
    if extra is not None:
        cond.append(extra)
    out = l2.join(r2, cond, how)
    return out.drop("_lb", "_rb")
