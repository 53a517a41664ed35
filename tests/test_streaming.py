"""Streaming loads: several micro-batches, a restart from the checkpoint and an idle rerun
must leave exactly the batch answer."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tessera.jobs import streams as stream_jobs
from tessera.plans.sql import reference_sql
from tessera.sources.io import read_stream, read_table
from tessera.streaming import delivery as streams
from tessera.streaming import late_orders
from tests.conftest import assert_frames_match, duckdb_frame


def _chunks(root: str, parts: int = 4):
    table = pq.read_table(f"{root}/delivery_events.parquet").sort_by("received_ts")
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_currency_metrics_survive_restart(spark, sf001, tmp_path):
    src, base = tmp_path / "src", str(tmp_path / "fx")
    src.mkdir()
    chunks = _chunks(sf001, parts=3)

    def run():
        stream = read_stream(spark, str(src), "delivery_events", max_files_per_trigger=1)
        streams.start_first_orders(stream, f"{base}/first", f"{base}/cp").awaitTermination()

    pq.write_table(chunks[0], src / "delivery_events-0.parquet")
    run()
    for i in (1, 2):
        pq.write_table(chunks[i], src / f"delivery_events-{i}.parquet")
    run()
    run()
    got = streams.currency_metrics(streams.daily_orders(spark, f"{base}/first"), read_table(spark, sf001, "fx_rates"))
    assert_frames_match(got.toPandas(), duckdb_frame(sf001, reference_sql("stream_currency_metrics")))


def _message(kind: str, number: int, minute: int, payload: dict) -> dict:
    """A made-up message, received a minute after it was sent."""
    sent = dt.datetime(2022, 3, 1) + dt.timedelta(minutes=minute)
    return {"object_id": number, "object_type": kind, "sent_ts": sent, "payload": json.dumps(payload), "received_ts": sent + dt.timedelta(minutes=1)}


def _order(number: int, minute: int, date: str) -> dict:
    return _message("order", number, minute, {
        "id": number, "date": date, "restaurant": {"id": 1}, "user": {"id": 5}, "currency": "RUB", "cost": 100.0, "payment": 100.0,
        "bonus_payment": 0.0, "bonus_grant": 0.0, "status": "CLOSED", "items": []})


def _delivery(number: int, minute: int, order: int, courier: int) -> dict:
    return _message("delivery", number, minute, {
        "delivery_id": number, "order_id": order, "courier_id": courier, "address": "x", "delivery_ts": "2022-03-01 12:00:00", "rate": 5, "sum": 100.0, "tip_sum": 1.0})


@pytest.mark.parametrize("name", ["stream_delivery_load", "stream_currency_metrics", "stream_late_orders"])
def test_tables_stored_as_folders(spark, sf0001, tmp_path, name):
    """A table of several files, whose names say nothing about it, gives what one file gives."""
    for table in ("delivery_events", "fx_rates"):
        (tmp_path / f"{table}.parquet").mkdir()
        rows = pq.read_table(f"{sf0001}/{table}.parquet")
        for i, part in enumerate((rows.slice(0, len(rows) // 2), rows.slice(len(rows) // 2))):
            pq.write_table(part, tmp_path / f"{table}.parquet" / f"part-{i}.parquet")
    job = getattr(stream_jobs, name)
    _same_rows(job(spark, str(tmp_path)), job(spark, sf0001))


def test_matching_updates_its_state_once_a_batch(spark, sf0001, tmp_path, monkeypatch):
    merge, kept = late_orders.merge_by_key, []

    def watched(session, rows, *args, **options):
        kept.append("InMemoryRelation" in rows._jdf.queryExecution().withCachedData().toString())
        return merge(session, rows, *args, **options)

    monkeypatch.setattr(late_orders, "merge_by_key", watched)
    late_orders.start_matching(read_stream(spark, sf0001, "delivery_events"), f"{tmp_path}/matched", f"{tmp_path}/checkpoint").awaitTermination()
    assert kept and all(kept)
