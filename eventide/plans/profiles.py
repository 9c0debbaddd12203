"""Jobs over user profile updates (accounts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.changelog import merge_deduplicate, merge_first_row, merge_partial_update, to_changelog
from eventide.operators.joins import field_history
from eventide.sources.tables import read_table

FIELDS = ["name", "email", "home_country", "segment"]


def profile_partial_update_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current profile per user: each column its latest non-null value."""
    a = read_table(spark, root, "accounts")
    return merge_partial_update(a, "user_id", "updated_at", FIELDS).select("user_id", "updated_at", *FIELDS)


def profile_dedup_and_first_row_merge(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate (latest whole row) and first-row merge engines side by side."""
    a = read_table(spark, root, "accounts")
    # Rows with the same updated_at are ordered by their values, nulls as empty text.
    tie = [F.coalesce(F.col(c), F.lit("")) for c in ["email", "segment", "name", "home_country"]]
    last = merge_deduplicate(a, "user_id", "updated_at", tie).select(
        "user_id", F.col("segment").alias("last_segment"), F.col("email").alias("last_email"))
    first = merge_first_row(a, "user_id", "updated_at", tie).select(
        "user_id", F.col("segment").alias("first_segment"), F.col("email").alias("first_email"))
    n = a.groupBy("user_id").agg(F.count_distinct(F.struct(*a.columns)).alias("updates"))
    return last.join(first, "user_id").join(n, "user_id").select(
        "user_id", "last_segment", "last_email", "first_segment", "first_email", "updates")


def profile_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Profile updates as a retract changelog of the folded profile."""
    a = read_table(spark, root, "accounts")
    snaps = field_history(a, "user_id", "updated_at", FIELDS)
    return to_changelog(snaps, "user_id", ["updated_at"], FIELDS).select("user_id", "seq", "op", *FIELDS)


def profile_upsert_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Profile updates as an upsert changelog: +I first, then one +U per real change (no -U rows)."""
    a = read_table(spark, root, "accounts")
    snaps = field_history(a, "user_id", "updated_at", FIELDS)
    return to_changelog(snaps, "user_id", ["updated_at"], FIELDS, upsert=True).select("user_id", "seq", "op", *FIELDS)
