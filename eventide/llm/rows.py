"""Per-document computations that leave the document's own columns untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.llm.words import pieces


def annotate(docs: DataFrame, text_column: str, compute: Callable[[pa.Array], dict[str, pa.Array]],
             fields: str, keep: list[str] | None = None) -> DataFrame:
    """Columns `row` (the columns `keep` of `docs`, by default all, as a struct) and
    `fields` as `compute` returns them for the texts.

    No column of `docs` can clash with `fields`, and no row is shuffled.
    """
    keep = docs.columns if keep is None else keep
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                         *[F.col(f"`{text_column}`").alias("text")] * (text_column not in keep))
    added = StructType.fromDDL(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(_with_text(batches, text_column), "text"):
            found = compute(piece.column("text"))
            yield pa.RecordBatch.from_arrays([piece.column("row"), *(found[n] for n in added.names)],
                                             ["row", *added.names])
    return packed.mapInArrow(run, StructType([packed.schema["row"], *added.fields]))


def _with_text(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = batch.column("row")
        text = batch.column("text") if "text" in batch.schema.names else row.field(column)
        yield pa.RecordBatch.from_arrays([row, text], ["row", "text"])


def with_text(annotated: DataFrame, docs: DataFrame, text_column: str, text: Column) -> DataFrame:
    """The columns of `docs` with another text; a column n_chars follows the text where it changed."""
    old = F.col("row")[text_column]
    values = {c: F.col("row")[c] for c in docs.columns} | {text_column: text}
    if "n_chars" in values:
        kind = docs.schema["n_chars"].dataType
        values["n_chars"] = F.when(text.eqNullSafe(old), F.col("row")["n_chars"]).otherwise(
            F.char_length(text).cast(kind))
    return annotated.select(*[v.alias(c) for c, v in values.items()])
