"""Decoding and encoding records carried as text (JSON), with a choice of what
happens to records that do not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode_json(df: DataFrame, col: str, schema: str, on_error: str = "null",
                out: str = "record") -> DataFrame | tuple[DataFrame, DataFrame]:
    """Parse `col` into a struct `out` with a declared schema.

    on_error: "null" leaves the struct null for unparsable text; "fail" stops the
    job on the first one; "route" returns (parsed, failed) with the failed rows
    keeping their payload.
    """
    ok = F.coalesce(F.schema_of_variant(F.try_parse_json(F.col(col))).startswith("OBJECT"), F.lit(False))
    parsed = F.when(ok, F.from_json(F.col(col), schema))
    if on_error == "fail":
        parsed = F.when(ok | F.col(col).isNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("unparsable record: "), F.substring(F.col(col), 1, 200))))
        return df.withColumn(out, parsed)
    d = df.withColumn(out, parsed)
    if on_error == "route":
        return d.where(ok | F.col(col).isNull()), d.where(~ok & F.col(col).isNotNull()).withColumn(
            "reason", F.lit("unparsable"))
    return d


def encode_json(df: DataFrame, cols: list[str], out: str = "value") -> DataFrame:
    """Encode columns as one JSON text per row."""
    return df.withColumn(out, F.to_json(F.struct(*cols)))
