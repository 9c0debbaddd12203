"""A running stream takes a new field in, leaves it out or stops, as asked."""

from __future__ import annotations

import pytest

from eventide.session import run_dir
from eventide.sources.evolving_table import EvolvingTable
from eventide.streaming.runner import run_available

# Made-up records: a field appears in the third file, a nested one and a decimal in the fourth.
FILES = ['{"a": 1}', '{"a": 2, "b": null}', '{"a": 3, "b": "x"}', '{"b": "y", "c": {"d": [1.5]}, "e": 12.25}']


def stream(spark, base: str, upto: int = len(FILES)):
    for i, text in enumerate(FILES[:upto]):
        spark.createDataFrame([(i, text)], "id long, record string").coalesce(1).write.mode("append").parquet(f"{base}/in")
    return spark.readStream.schema("id long, record string").option("maxFilesPerTrigger", 1).parquet(f"{base}/in")


def test_column_appears_without_a_restart(spark):
    base = run_dir(spark, "test_evolving")
    table = EvolvingTable(spark, f"{base}/table", "a BIGINT")
    run_available(stream(spark, base), f"{base}/checkpoint", table.sink("record"))
    rows = table.read("id BIGINT").orderBy("id").collect()
    assert [(r.id, r.a, r.b) for r in rows] == [(0, 1, None), (1, 2, None), (2, 3, "x"), (3, None, "y")]
    assert float(rows[3].c.d[0]) == 1.5 and float(rows[3].e) == 12.25 and rows[0].c is None
    table.write(spark.createDataFrame([(3, FILES[3])], "id long, record string"), "record", 3)  # a batch written again
    assert table.read("id BIGINT").count() == 4


def test_new_fields_are_left_out_or_stop_the_stream(spark):
    base = run_dir(spark, "test_not_evolving")
    source = stream(spark, base, 3)
    table = EvolvingTable(spark, f"{base}/ignoring", "a BIGINT", "ignore")
    run_available(source, f"{base}/checkpoint-1", table.sink("record"))
    assert table.read("id BIGINT").columns == ["id", "a"] and table.read("id BIGINT").count() == 3
    table = EvolvingTable(spark, f"{base}/failing", "a BIGINT", "fail")
    with pytest.raises(Exception, match="new fields"):
        run_available(source, f"{base}/checkpoint-2", table.sink("record"))
    assert table.read("id BIGINT").count() == 2
