"""Reading the shop's tables, in batch or as a file stream with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas of the raw inputs, so streams never infer types.
SCHEMAS: dict[str, str] = {
    "user_actions": ("action_id BIGINT, user_id BIGINT, product_id BIGINT, action STRING, amount DECIMAL(10,2), "
                     "event_time TIMESTAMP, arrival_time TIMESTAMP, source STRING, device STRING, ip STRING, "
                     "props STRING"),
    "shop_orders": ("order_id BIGINT, user_id BIGINT, product_id BIGINT, quantity INT, amount DECIMAL(10,2), "
                    "currency STRING, ship_country STRING, event_time TIMESTAMP, arrival_time TIMESTAMP"),
    "order_commands": ("request_id STRING, order_id BIGINT, command STRING, user_id BIGINT, amount DECIMAL(10,2), "
                       "payment_id STRING, reason STRING, issued_at TIMESTAMP"),
    "product_versions": ("product_id BIGINT, version_time TIMESTAMP, name STRING, category STRING, "
                         "price DECIMAL(10,2), active BOOLEAN, description STRING, embedding ARRAY<FLOAT>"),
    "accounts": ("user_id BIGINT, updated_at TIMESTAMP, name STRING, email STRING, home_country STRING, "
                 "segment STRING"),
    "card_payments": ("txn_id BIGINT, card_id BIGINT, user_id BIGINT, merchant_id BIGINT, amount DECIMAL(12,2), "
                      "currency STRING, lat DOUBLE, lon DOUBLE, event_time TIMESTAMP"),
    "ticks": "symbol STRING, rowtime TIMESTAMP, price DOUBLE, volume BIGINT",
    "trace_lines": "line STRING",
    "delivered_ids": "id BIGINT, committed_at TIMESTAMP",
    "fx_rates": "currency STRING, rate DECIMAL(10,4), update_time TIMESTAMP",
    "alert_rules": ("rule_id BIGINT, version_time TIMESTAMP, metric STRING, comparator STRING, "
                    "threshold DECIMAL(12,2), country STRING, enabled BOOLEAN, severity STRING"),
}
_IMAGE = ("STRUCT<id: BIGINT, customer_id: BIGINT, amount: DECIMAL(10,2), status: STRING, "
          "created_at: TIMESTAMP, coupon: STRING>")
SCHEMAS["order_cdc"] = (f"before {_IMAGE}, after {_IMAGE}, "
                        "source STRUCT<db: STRING, `table`: STRING, ts_ms: BIGINT, lsn: STRING>, op STRING, "
                        "ts_ms BIGINT")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def ensure_utc(spark: SparkSession) -> None:
    """All event times are UTC instants and days and hours are UTC days and hours:
    the session time zone must be UTC before plans are built."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table; column pruning and filters reach the Parquet reader."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))


def read_files(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | T.StructType | None = None,
               streaming: bool = False, max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Scan files once, or watch the folder for new files as a stream.

    Streams always use a declared schema; batch reads use it when given.
    """
    if streaming:
        if schema is None:
            raise ValueError("a file stream needs a declared schema")
        r = spark.readStream.schema(schema).format(fmt)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        r = spark.read.format(fmt)
        if schema is not None:
            r = r.schema(schema)
    for k, v in options.items():
        r = r.option(k, v)
    return r.load(path)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table, one file or a folder of files, read as a file stream with its declared schema."""
    ensure_utc(spark)
    path = table_path(root, name)
    # A stream takes a single file only as the match of a pattern.
    return read_files(spark, f"{path[:-1]}[{path[-1]}]", "parquet", SCHEMAS[name], streaming=True,
                      max_files_per_trigger=max_files_per_trigger)


def declared_table(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                   computed: dict | None = None, metadata: bool = False,
                   watermark: tuple[str, str] | None = None, streaming: bool = False) -> DataFrame:
    """A table declared by schema: source columns, computed columns (name -> Column),
    source metadata (file path and modification time) and an optional watermark
    (column, delay). Primary keys are not enforced; pass them to the operators."""
    df = read_files(spark, path, fmt, schema, streaming=streaming)
    if metadata:
        df = df.withColumns({"_file": F.col("_metadata.file_path"),
                             "_file_modified": F.col("_metadata.file_modification_time")})
    if computed:
        df = df.withColumns(computed)
    if watermark:
        df = df.withWatermark(*watermark)
    return df
