"""Structured Streaming loads of the delivery message log.

Both jobs read the log with ``readStream`` and upsert each micro-batch with ``foreachBatch``.
Every write is a merge by key (``max``/``min`` of a struct, or a replacement of recomputed
rows), so a micro-batch replayed after a failure or a restart from the checkpoint changes
nothing: no message is lost or counted twice, and the stored tables equal the batch answer
whatever the batch boundaries are.  What a batch is about to write is staged in a folder named after
the stream and the batch, which a replay finds again.

Tables are partitioned by ranges of their key.  Unlike a date, an object's range never changes, and since
ids are given out in order, a batch touches few of them.  Two tables lead back from what changed to the
orders that show it: from a restaurant to its orders and from an order to its deliveries.  So a batch opens
only the ranges of the objects that it changes, however much is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans import delivery
from tessera.sources.io import is_written
from tessera.sources.versions import append_rows, merge_by_key, parts_of, read_current

MONEY_SUM = "decimal(18,2)"
RANGE_IDS = 1_000_000


def _stored(path: str, ids: DataFrame, key: str) -> DataFrame | None:
    """Stored rows whose ``key`` is in the one column of ``ids``; only the ranges of these ids are opened."""
    spark, wanted = ids.sparkSession, ids.toDF(key).distinct()
    rows = read_current(spark, path, parts_of(_with_range(wanted, key), "id_range"))
    return None if rows is None else rows.join(wanted, key, "left_semi")


def _batch_folder(batch: DataFrame, batch_id: int, scratch: str) -> str:
    """The same folder whenever the same batch of the same stream runs."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{scratch}/{stream}-{batch_id}"


def _with_range(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("id_range", F.floor(F.col(key) / RANGE_IDS))


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# --- the order table -------------------------------------------------------------------------

def upsert_order_batch(batch: DataFrame, batch_id: int, warehouse: str, scratch: str) -> None:
    """Apply one micro-batch of raw messages to the warehouse.

    Invalid messages go to ``quarantine/batch_id=<n>`` (overwritten on replay).  The batch's
    current object versions are merged into the stored object tables; then the order-table
    rows of every affected order -- its own message, a delivery pointing at it now or before,
    or a new version of its restaurant -- are recomputed from the stored tables and replace
    the stored rows.  Several tables are written from the same rows, which are kept until the batch ends.
    """
    spark, kept = batch.sparkSession, []

    def keep(rows: DataFrame) -> DataFrame:
        kept.append(rows.persist())
        return rows
    batch = keep(batch)
    run = _batch_folder(batch, batch_id, scratch)
    valid, bad = delivery.split_valid(batch)
    bad.write.mode("overwrite").parquet(f"{warehouse}/quarantine/batch_id={batch_id}")

    orders = keep(_with_range(delivery.current_orders(valid).drop("versions"), "order_id"))
    deliveries = keep(_with_range(delivery.current_deliveries(valid), "delivery_id"))
    restaurants = keep(_with_range(delivery.current_restaurants(valid), "restaurant_id"))
    couriers = keep(_with_range(delivery.current_couriers(valid), "courier_id"))

    if not is_written(spark, f"{run}/affected"):  # a replay must not look at tables that it has changed already
        changed = orders.select("order_id").unionByName(deliveries.select("order_id"))
        moved = _stored(f"{warehouse}/deliveries", deliveries.select("delivery_id"), "delivery_id")  # perhaps away from another order
        served = _stored(f"{warehouse}/orders_of_restaurants", restaurants.select("restaurant_id"), "restaurant_id")
        for others in (moved, served):
            changed = changed if others is None else changed.unionByName(others.select("order_id"))
        changed.where(F.col("order_id").isNotNull()).distinct().write.mode("overwrite").parquet(f"{run}/affected")
    changed = spark.read.parquet(f"{run}/affected")

    order_by = ["sent_ts", "received_ts"]
    merge_by_key(spark, orders, f"{warehouse}/orders", ["order_id"], order_by, partition_by="id_range")
    merge_by_key(spark, deliveries, f"{warehouse}/deliveries", ["delivery_id"], order_by, partition_by="id_range")
    merge_by_key(spark, restaurants, f"{warehouse}/restaurants", ["restaurant_id"], ["sent_ts"], partition_by="id_range")
    merge_by_key(spark, couriers, f"{warehouse}/couriers", ["courier_id"], ["sent_ts"], partition_by="id_range")
    for name, of, rows in (("orders_of_restaurants", "restaurant_id", orders), ("deliveries_of_orders", "order_id", deliveries)):
        pairs = rows.select(of, "order_id" if of == "restaurant_id" else "delivery_id").where(F.col(of).isNotNull())
        append_rows(_with_range(pairs, of), f"{warehouse}/{name}", "id_range")

    orders_t = keep(_stored(f"{warehouse}/orders", changed, "order_id").drop("items"))
    brought = keep(_stored(f"{warehouse}/deliveries_of_orders", changed, "order_id").select("delivery_id"))
    deliveries_t = _stored(f"{warehouse}/deliveries", brought, "delivery_id").join(changed, "order_id", "left_semi")
    restaurants_t = _stored(f"{warehouse}/restaurants", orders_t.select("restaurant_id"), "restaurant_id")
    rows = keep(_with_range(delivery.order_table(orders_t, deliveries_t, restaurants_t), "order_id"))
    merge_by_key(spark, rows, f"{warehouse}/order_table", ["order_id"], [], keep="replace", partition_by="id_range")
    for rows in reversed(kept):
        rows.unpersist()


def start_order_load(events: DataFrame, warehouse: str, checkpoint: str, scratch: str,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming load of ``events`` (a streaming DataFrame of the raw log)."""
    return _start(events, lambda batch, batch_id: upsert_order_batch(batch, batch_id, warehouse, scratch),
                  checkpoint, available_now, processing_time)


def read_order_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored order table with its declared columns."""
    return read_current(spark, f"{warehouse}/order_table").select(*delivery.ORDER_COLUMNS)


# --- daily value per currency --------------------------------------------------------------

def upsert_first_orders(batch: DataFrame, batch_id: int, store: str, max_delay_days: int = 7) -> None:
    """Keep the first version of every order: valid order messages that arrived at most
    ``max_delay_days`` after they were sent (later ones are dropped), reduced to the earliest
    ``sent_ts`` per order (copies: the earliest arrival) and merged with ``min``.

    What the batch changes in the daily sums is kept beside them, by batch: the values of its orders, less
    those of the versions that they replace.  A replayed batch finds its changes and keeps them."""
    spark = batch.sparkSession
    valid, _ = delivery.split_valid(batch.where(F.col("object_type") == "order"))
    on_time = valid.where(F.col("received_ts") <= F.col("sent_ts") + F.make_interval(days=F.lit(max_delay_days)))
    first = on_time.groupBy("object_id").agg(F.min(F.struct("sent_ts", "received_ts", "payload")).alias("_v"))
    p = F.from_json(F.col("_v.payload"), delivery.PAYLOAD_SCHEMAS["order"])
    rows = first.select(F.col("object_id").alias("order_id"), F.col("_v.sent_ts").alias("sent_ts"),
                        F.col("_v.received_ts").alias("received_ts"),
                        F.to_date(F.to_timestamp_ntz(p["date"], F.lit(delivery.TS_FORMAT))).alias("order_date"),
                        p["currency"].alias("currency"), p["cost"].alias("cost"))
    changes = f"{store}/daily_changes/batch_id={batch_id}"
    if not is_written(spark, changes):
        before = _stored(f"{store}/first_orders", rows.select("order_id"), "order_id")
        before = rows.limit(0) if before is None else before.drop("id_range")
        after = rows.unionByName(before).groupBy("order_id").agg(F.min(F.struct(*[c for c in rows.columns if c != "order_id"])).alias("v")).select("order_id", "v.*")
        signed = after.withColumn("sign", F.lit(1)).unionByName(before.withColumn("sign", F.lit(-1)))
        (signed.groupBy("order_date", "currency").agg(F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("cost")).cast(MONEY_SUM).alias("amount"),
                                                      F.sum(F.col("sign") * F.col("cost").isNotNull().cast("int")).alias("priced"))
         .write.mode("overwrite").parquet(changes))
    merge_by_key(spark, _with_range(rows, "order_id"), f"{store}/first_orders", ["order_id"], ["sent_ts", "received_ts"], keep="min", partition_by="id_range")


def daily_orders(spark: SparkSession, store: str) -> DataFrame:
    """Orders and their summed cost by day and currency: the sum of what each batch changed, without reading orders."""
    changes = spark.read.schema(f"order_date date, currency string, orders bigint, amount {MONEY_SUM}, priced bigint").parquet(f"{store}/daily_changes")
    total = changes.groupBy("order_date", "currency").agg(F.sum("orders").alias("orders"), F.sum("amount").cast(MONEY_SUM).alias("amount"), F.sum("priced").alias("priced"))
    return total.where("orders > 0").select("order_date", "currency", "orders", F.when(F.col("priced") > 0, F.col("amount")).alias("amount"))


def start_first_orders(events: DataFrame, store: str, checkpoint: str, max_delay_days: int = 7,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that maintains the first version of every order in ``store``."""
    return _start(events, lambda b, i: upsert_first_orders(b, i, store, max_delay_days),
                  checkpoint, available_now, processing_time)


def rate_intervals(fx: DataFrame) -> DataFrame:
    """Each currency's rate with the day it takes effect and the day the next rate does
    (null for the latest): ``currency, valid_from, valid_to, rub_rate``."""
    rates = (fx.where(F.col("currency").isNotNull() & F.col("rate_date").isNotNull())
             .groupBy("currency", "rate_date").agg(F.max("rub_rate").alias("rub_rate")))
    nxt = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    return rates.select("currency", F.col("rate_date").alias("valid_from"), nxt.alias("valid_to"), "rub_rate")


def currency_metrics(daily: DataFrame, fx: DataFrame) -> DataFrame:
    """Daily order count and value per currency, and the value in roubles at the latest rate on
    or before the order day (null without one)."""
    rates = rate_intervals(fx)
    cond = ((daily["currency"] == rates["currency"]) & (daily["order_date"] >= rates["valid_from"])
            & (rates["valid_to"].isNull() | (daily["order_date"] < rates["valid_to"])))
    out = daily.join(rates, cond, "left")
    return out.select("order_date", daily["currency"], "orders", "amount",
                      (F.col("amount").cast("double") * F.col("rub_rate")).alias("amount_rub"))
