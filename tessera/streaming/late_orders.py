"""Orders delivered late or never, from the streams of orders and of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans import delivery
from tessera.sources.versions import merge_by_key, read_current

RANGE_IDS = 1_000_000


def matched_messages(events: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """One row per order: its first version, its earliest delivery and the latest time that any message names.

    Orders and deliveries meet under the order's id, whichever comes first.  On a stream this is the state that
    Spark keeps: a short row for each order, which a message that was sent earlier still corrects.  Messages
    that arrive more than ``max_delay_days`` after they were sent are dropped.  Messages of other services only
    tell how late it is; they share the row without an order_id.
    """
    valid, _ = delivery.split_valid(events)
    on_time = valid.where(F.col("received_ts") <= F.col("sent_ts") + F.make_interval(days=F.lit(max_delay_days)))
    order = F.from_json("payload", "date string, restaurant struct<id: bigint>, status string")
    brought = F.from_json("payload", "order_id bigint, delivery_ts string")
    kind, at = F.col("object_type"), lambda text: F.to_timestamp_ntz(text, F.lit(delivery.TS_FORMAT))
    rows = on_time.select(
        F.when(kind == "order", F.col("object_id")).when(kind == "delivery", brought["order_id"]).alias("order_id"), "sent_ts",
        F.when(kind == "order", F.struct("sent_ts", "received_ts", order["status"].alias("status"), at(order["date"]).alias("order_ts"),
                                         order["restaurant"]["id"].alias("restaurant_id"))).alias("version"),
        F.when(kind == "delivery", at(brought["delivery_ts"])).alias("delivery_ts"))
    return rows.groupBy("order_id").agg(F.min("version").alias("first"), F.min("delivery_ts").alias("delivery_ts"), F.max("sent_ts").alias("last_sent"))


def start_matching(events: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Keep the matched orders of a streaming log in the table at ``store``; each batch replaces the rows that it changed."""
    def upsert(batch: DataFrame, _: int) -> None:
        batch = batch.persist()  # each further reading would update the state again
        rows = batch.withColumn("id_range", F.floor(F.col("order_id") / RANGE_IDS))
        others = rows.where("order_id is null").withColumn("order_id", F.lit(-1).cast("long"))  # a key of its own
        merge_by_key(batch.sparkSession, rows.where("order_id is not null").unionByName(others), store, ["order_id"], [], keep="replace", partition_by="id_range")
        batch.unpersist()
    return (matched_messages(events).writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def late_orders(matched: DataFrame, minutes: int = 60) -> DataFrame:
    """Orders delivered more than ``minutes`` after their time, or not yet although more have passed."""
    now, due = matched.agg(F.max("last_sent")).scalar(), F.col("first.order_ts") + F.make_interval(mins=F.lit(minutes))
    ordered = matched.where(F.col("first.order_ts").isNotNull() & ~F.coalesce(F.col("first.status") == delivery.CANCELLED, F.lit(False)))
    return ordered.withColumn("now", now).where(F.coalesce("delivery_ts", "now") > due).select(
        "order_id", "first.restaurant_id", "first.order_ts", "delivery_ts")


def read_late_orders(spark: SparkSession, store: str) -> DataFrame:
    """The late orders among those stored so far."""
    return late_orders(read_current(spark, store))
