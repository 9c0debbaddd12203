"""Jobs over free texts (documents)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

#: Phone numbers; digits and white space of any script count.
PHONE = r"(?U)\+?\d{1,3}[-.\s]?\(?\d{1,4}\)?[-.\s]?\d{1,4}[-.\s]?\d{1,9}"


def phone_numbers_in_text(spark: SparkSession, root: str) -> DataFrame:
    """The first phone number of each text as written, or empty text."""
    return first_phone(read_table(spark, root, "documents").select("doc_id", "text"))


def first_phone(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.regexp_extract("text", PHONE, 0), F.lit("")).alias("phone"))
