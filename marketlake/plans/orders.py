"""Order audit jobs over the bot's orders, their fills, quotes and FX rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import orders as od
from marketlake.operators.klines import merge_klines
from marketlake.session import run_dir
from marketlake.sources import store
from marketlake.sources.tables import read_table


def _per_order(spark: SparkSession, root: str) -> DataFrame:
    return od.order_fills(read_table(spark, root, "bot_orders"), read_table(spark, root, "order_fills"))


def unfilled_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with no fill within the 10-minute unfilled timeout."""
    return od.unfilled(_per_order(spark, root))


def order_fill_summary(spark: SparkSession, root: str) -> DataFrame:
    """How each order filled: count, quantity, ratio, average price, fees, first fill."""
    return od.fill_summary(_per_order(spark, root))


def value_orders(spark: SparkSession, root: str) -> DataFrame:
    """USD value of each order at placement from the book side it takes and the FX rate."""
    return od.value_orders(read_table(spark, root, "bot_orders"), read_table(spark, root, "quotes"),
                           read_table(spark, root, "fx_rates"))


def fill_slippage(spark: SparkSession, root: str) -> DataFrame:
    """Each fill against the mid quote prevailing when its order was placed, in bps."""
    return od.fill_slippage(read_table(spark, root, "bot_orders"), read_table(spark, root, "order_fills"),
                            read_table(spark, root, "quotes"))


def order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Daily audit per pair, written partitioned by day and read back."""
    out = run_dir(spark, "order_audit")
    audit = od.order_audit(_per_order(spark, root), value_orders(spark, root))
    store.write_table(audit, f"{out}/audit", ["day"], mode="overwrite")
    df = spark.read.parquet(f"{out}/audit")
    return df.select("pair", "day", "orders", "unfilled", "usd_value", "unvalued", "filled_qty_ratio", "fees")


def orders_in_outages(spark: SparkSession, root: str) -> DataFrame:
    """Orders that were open while their pair had no quotes for more than 2 hours: the bot traded blind."""
    return od.orders_in_outages(read_table(spark, root, "bot_orders"), read_table(spark, root, "order_fills"),
                                read_table(spark, root, "quotes"))


def bot_profit_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily position, cash and profit of the bot per pair, in the quote currency and in USD."""
    return od.daily_ledger(read_table(spark, root, "bot_orders"), read_table(spark, root, "order_fills"),
                           merge_klines(read_table(spark, root, "klines")), read_table(spark, root, "fx_rates"))
