"""Streaming jobs over message logs, run to completion on the files present
(``availableNow``) and returning the table they maintain.  Each run gets its own warehouse,
checkpoint and scratch folders under the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import run_dir
from tessera.sources.io import read_stream, read_table
from tessera.streaming import delivery as streams
from tessera.streaming import late_orders, promotions


def stream_delivery_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw log into the warehouse; returns the order table it holds afterwards."""
    base = run_dir(spark, "delivery-stream")
    query = streams.start_order_load(read_stream(spark, root, "delivery_events"), f"{base}/warehouse",
                                     f"{base}/checkpoint", f"{base}/scratch")
    query.awaitTermination()
    return streams.read_order_table(spark, f"{base}/warehouse")


def stream_currency_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Stream the first version of every order, then report daily value per currency in roubles."""
    base = run_dir(spark, "currency-stream")
    query = streams.start_first_orders(read_stream(spark, root, "delivery_events"), f"{base}/store",
                                       f"{base}/checkpoint")
    query.awaitTermination()
    return streams.currency_metrics(streams.daily_orders(spark, f"{base}/store"), read_table(spark, root, "fx_rates"))


def stream_promotions(spark: SparkSession, root: str) -> DataFrame:
    """Stream running promotions to the clients who follow their restaurant; returns the deliveries."""
    base = run_dir(spark, "promotion-stream")
    query = promotions.start_promotions(read_stream(spark, root, "promo_messages"), f"{base}/deliveries", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(promotions.DELIVERY).parquet(f"{base}/deliveries")


def stream_late_orders(spark: SparkSession, root: str) -> DataFrame:
    """Match the streams of orders and deliveries; returns the orders delivered late or never."""
    base = run_dir(spark, "late-orders")
    late_orders.start_matching(read_stream(spark, root, "delivery_events"), f"{base}/matched", f"{base}/checkpoint").awaitTermination()
    return late_orders.read_late_orders(spark, f"{base}/matched")
