"""Column expressions: cleaning, time arithmetic, log positions, geo and JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "norm_lower", "norm_upper", "epoch_us", "seconds_between", "ms_between", "lsn_position",
    "haversine_km", "json_field", "json_is_object", "decimal_sum", "hour_floor", "minute_floor",
    "unicode_words", "pack_row", "unpack_row",
]

MICROS = 1_000_000


def norm_lower(c: str | Column) -> Column:
    """Trim spaces and lower-case (action names, categories, commands)."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def norm_upper(c: str | Column) -> Column:
    """Trim spaces and upper-case (currency codes)."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def epoch_us(c: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in seconds, as double, at microsecond precision."""
    return (epoch_us(later) - epoch_us(earlier)).cast("double") / MICROS


def ms_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in whole milliseconds (floor)."""
    return F.floor((epoch_us(later) - epoch_us(earlier)) / 1000).cast("bigint")


def lsn_position(lsn: str | Column) -> Column:
    """A log position written as HI/LO hexadecimal, as HI * 2^32 + LO."""
    c = F.col(lsn) if isinstance(lsn, str) else lsn
    hi = F.conv(F.split_part(c, F.lit("/"), F.lit(1)), 16, 10).cast("bigint")
    lo = F.conv(F.split_part(c, F.lit("/"), F.lit(2)), 16, 10).cast("bigint")
    return hi * F.lit(4294967296) + lo


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = 6371.0) -> Column:
    """Great-circle distance on a sphere (haversine formula)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


# Follows a text when it is parsed, to tell whether the parser came to the text's end.
_CLOSING = 8_121_953_201


def _whole_json(text: Column) -> Column:
    """The JSON value of a text as a variant; null if anything else follows the value."""
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{_CLOSING}]")))
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == _CLOSING, F.try_variant_get(pair, "$[0]", "variant"))


def json_is_object(text: str | Column) -> Column:
    """True for a valid JSON object, false for other or invalid text, null for null."""
    c = F.col(text) if isinstance(text, str) else text
    v = _whole_json(c)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)))


# JSON scalar types as the variant schema names them, per wanted Spark type.
_VARIANT_TYPES = {"string": ["STRING"], "bigint": ["BIGINT"], "double": ["DOUBLE", "BIGINT", "DECIMAL"],
                  "boolean": ["BOOLEAN"]}


def json_field(text: str | Column, field: str, typ: str = "string") -> Column:
    """A top-level field of a JSON object text, null when absent, of another JSON
    type, or when the text is null, invalid or not an object."""
    c = F.col(text) if isinstance(text, str) else text
    v = _whole_json(c)
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    fv = F.try_variant_get(v, f"$.{field}", "variant")
    kind = F.schema_of_variant(fv)
    ok = F.lit(False)
    for name in _VARIANT_TYPES[typ]:
        ok = ok | kind.startswith(name)
    return F.when(is_obj & ok, F.try_variant_get(v, f"$.{field}", typ))


def decimal_sum(c: str | Column, zero_if_none: bool = False) -> Column:
    """Exact decimal sum as DECIMAL(38,2); optionally 0 instead of null."""
    s = F.sum(F.col(c) if isinstance(c, str) else c).cast("decimal(38,2)")
    return F.coalesce(s, F.lit(0).cast("decimal(38,2)")) if zero_if_none else s


def hour_floor(c: str | Column) -> Column:
    return F.date_trunc("hour", F.col(c) if isinstance(c, str) else c)


def minute_floor(c: str | Column) -> Column:
    return F.date_trunc("minute", F.col(c) if isinstance(c, str) else c)


def unicode_words(text: str | Column) -> Column:
    """Words of a text: maximal runs of characters that are not Unicode white space."""
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(c, r"^\p{IsWhite_Space}+", "")
    parts = F.split(trimmed, r"\p{IsWhite_Space}+")
    return F.filter(parts, lambda w: F.length(w) > 0)


# JSON keeps six digits of a second only if told so.
_ROW_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def pack_row(row: Column) -> Column:
    """A struct as text, for keyed state that holds rows of any shape; null stays null."""
    return F.to_json(row, _ROW_JSON)


def unpack_row(text: str | Column, schema) -> Column:
    """The struct that `pack_row` was given."""
    return F.from_json(F.col(text) if isinstance(text, str) else text, schema, _ROW_JSON)
