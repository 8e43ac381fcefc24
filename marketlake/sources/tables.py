"""Declared schemas of the landed tables and a reader that applies them.

Every table is read with its declared schema, so no job depends on inference and
Parquet column pruning and filter pushdown apply from the first operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ticks": _schema(("trade_id", _L), ("pair", _S), ("ts", _TS), ("price", _D), ("qty", _D),
                     ("side", _S), ("recv_at", _TS)),
    "klines": _schema(("pair", _S), ("open_time", _TS), ("open", _D), ("high", _D), ("low", _D),
                      ("close", _D), ("volume", _D), ("fetched_at", _TS)),
    "payloads": _schema(("payload_id", _L), ("source", _S), ("fetched_at", _TS),
                        ("http_status", T.IntegerType()), ("body", _S)),
    "funding": _schema(("pair", _S), ("ts", _TS), ("funding_rate", _D)),
    "open_interest": _schema(("pair", _S), ("ts", _TS), ("open_interest", _D)),
    "messages": _schema(("msg_id", _L), ("pair", _S), ("ts", _TS), ("author_id", _L), ("score", _D),
                        ("weight", _D), ("text", _S), ("seen_at", _TS)),
    "pair_chain": _schema(("pair", _S), ("chain", _S), ("listed_at", _TS)),
    "bot_orders": _schema(("order_id", _L), ("pair", _S), ("side", _S), ("order_type", _S),
                          ("placed_at", _TS), ("qty", _D), ("limit_price", _D)),
    "order_fills": _schema(("fill_id", _L), ("order_id", _L), ("filled_at", _TS), ("fill_qty", _D),
                           ("fill_price", _D), ("fee", _D)),
    "quotes": _schema(("pair", _S), ("ts", _TS), ("bid", _D), ("ask", _D), ("bid_qty", _D),
                      ("ask_qty", _D)),
    "fx_rates": _schema(("currency", _S), ("ts", _TS), ("usd_rate", _D)),
    "events": _schema(("event_id", _L), ("ts", T.TimestampNTZType()), ("user_id", _L),
                      ("event_type", _S), ("value", _D), ("props", _S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from `root` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if name == "events":
        # The events clock is stored without a zone and means UTC wall time.
        local = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("ts"))
        df = df.withColumn("ts", local.cast("timestamp"))
    return df


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one landed table as a stream with its declared schema.

    The file stream source lists a folder or a glob; a table landed as one file is
    named by a glob that matches exactly that file. New files landing beside it under
    the same name pattern are not picked up; land a stream's input in a folder."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_folder(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a landing folder of one table's files as a stream with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
