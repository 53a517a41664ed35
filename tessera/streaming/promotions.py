"""Delivery of restaurants' promotions to the clients who follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PROMOTION = ["restaurant_id", "campaign_id", "content", "starts_ts", "ends_ts"]

#: Schema of the deliveries, needed to read them when nothing was delivered yet.
DELIVERY = ("restaurant_id bigint, campaign_id bigint, content string, starts_ts timestamp_ntz, ends_ts timestamp_ntz, "
            "client_id bigint")


def start_promotions(messages: DataFrame, out: str, checkpoint: str, repeats_within: str = "60 days") -> StreamingQuery:
    """Write one row to ``out`` for every promotion and client who followed its restaurant when it arrived.

    Promotions and subscriptions are matched as two streams, so whoever subscribes while the stream runs gets the next
    promotion.  Only announcements that arrive while their campaign runs are delivered.  A repeated
    announcement is delivered once, a new wording again; repeats are recognised for ``repeats_within`` after
    the first.  The state holds subscriptions, once each, and the announcements of that time, never deliveries.
    """
    timed = messages.withColumn("received_ts", F.col("received_ts").cast("timestamp")).withWatermark("received_ts", repeats_within)
    active = timed.where((F.col("message_type") == "promotion") & (F.col("received_ts") >= F.col("starts_ts")) & (F.col("received_ts") < F.col("ends_ts")))
    fresh = active.dropDuplicatesWithinWatermark(PROMOTION).select(*PROMOTION, "received_ts")
    followers = (timed.where((F.col("message_type") == "subscription") & F.col("client_id").isNotNull())
                 .select(F.col("restaurant_id").alias("followed"), "client_id", F.col("received_ts").alias("since")).dropDuplicates(["followed", "client_id"]))
    delivered = fresh.join(followers, (F.col("restaurant_id") == F.col("followed")) & (F.col("since") <= F.col("received_ts")))
    return (delivered.select(*PROMOTION, "client_id").writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
