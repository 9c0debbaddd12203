"""Schema evolution between an existing table and incoming rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


class SchemaChangeError(ValueError):
    pass


def evolve(existing: DataFrame, incoming: DataFrame, behavior: str = "evolve",
           defaults: dict | None = None, renames: dict[str, str] | None = None) -> DataFrame:
    """Combine rows of an older and a newer schema.

    behavior: "evolve" adds new columns (older rows get the default, null unless
    given) and widens types; "try" evolves where it can and drops columns whose
    types cannot be reconciled; "ignore" keeps the existing schema and drops new
    columns; "fail" raises on any difference.
    """
    if renames:
        incoming = incoming.withColumnsRenamed(renames)
    old = {f.name: f.dataType for f in existing.schema.fields}
    new = {f.name: f.dataType for f in incoming.schema.fields}
    added = [c for c in new if c not in old]
    dropped = [c for c in old if c not in new]
    changed = [c for c in new if c in old and new[c] != old[c]]
    if behavior == "fail" and (added or dropped or changed):
        raise SchemaChangeError(f"schema changed: added={added} dropped={dropped} changed={changed}")
    if behavior == "ignore":
        incoming = incoming.select(*[F.col(c) if c in new else F.lit(None).cast(old[c]).alias(c) for c in old])
        return existing.unionByName(incoming.select(*old.keys()))
    defaults = defaults or {}
    for c in added:
        existing = existing.withColumn(c, F.lit(defaults.get(c)).cast(new[c]))
    for c in changed:
        widened = isinstance(old[c], NumericType) and isinstance(new[c], NumericType)
        if behavior == "try" and not widened:  # the union takes the wider of two numeric types
            existing, incoming = existing.drop(c), incoming.drop(c)
    return existing.unionByName(incoming, allowMissingColumns=True)
