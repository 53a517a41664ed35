"""Text files keep every awkward text, and a stream of promotions delivers each one once."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.plans.sql import reference_sql
from tessera.sources.intake import TextSource, load_text_files, read_text_table
from tessera.sources.io import read_stream
from tessera.streaming import promotions
from tests.conftest import assert_frames_match, duckdb_frame


def test_awkward_texts_survive(spark, tmp_path):
    # Made-up users: quotes, separators, line breaks, outer spaces, NA, empty text and nulls.
    (tmp_path / "users.csv").write_text(
        "user_id,age,churn_date,city,first_name,last_name,reg_date,tariff\n"
        '1,30,,"a ""b"", c","two\nlines"," spaced ",2018-01-02,NA\n'
        '2,,2018-05-06,"",,"\r",2018-01-03,"x\r\ny"\n', encoding="utf-8", newline="")
    source = TextSource("users", (str(tmp_path / "missing.csv"), str(tmp_path / "users.csv")))
    rows = {r["user_id"]: tuple(r)[1:] for r in read_text_table(spark, source).collect()}
    assert rows == {1: (30, None, 'a "b", c', "two\nlines", " spaced ", dt.date(2018, 1, 2), "NA"),
                    2: (None, dt.date(2018, 5, 6), "", None, "\r", dt.date(2018, 1, 3), "x\r\ny")}
    report = load_text_files(spark, [source], str(tmp_path / "out")).collect()
    assert [tuple(r) for r in report] == [("users", 2, 3, 8 + 9 + 8 + 2 + 0 + 1 + 4)]


def test_rows_of_another_type_fail(spark, tmp_path):
    (tmp_path / "messages.csv").write_text("id,message_date,user_id\n1_1,yesterday,7\n", encoding="utf-8")
    with pytest.raises(Exception, match="MALFORMED|CANNOT_PARSE|FAILED_READ_FILE"):
        read_text_table(spark, TextSource("messages", (str(tmp_path / "messages.csv"),))).collect()


def test_promotions_over_several_batches(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/promo_messages.parquet").sort_by("received_ts")
    src = tmp_path / "src"
    src.mkdir()
    size = table.num_rows // 4 + 1
    promos = table.num_rows - 40
    for i, (start, stop) in enumerate([(0, size), (size, promos), (promos, promos + 20), (promos + 20, table.num_rows)]):
        part = table.slice(start, stop - start)
        pq.write_table(pa.concat_tables([part, part.slice(0, 5)]), src / f"promo_messages-{i}.parquet")
        stream = read_stream(spark, str(src), "promo_messages", max_files_per_trigger=1)
        promotions.start_promotions(stream, f"{tmp_path}/out", f"{tmp_path}/cp").awaitTermination()
    got = spark.read.parquet(f"{tmp_path}/out").select(*promotions.PROMOTION, "client_id")
    expected = duckdb_frame(sf001, reference_sql("stream_promotions"))[[*promotions.PROMOTION, "client_id"]]
    assert_frames_match(got.toPandas(), expected)


def test_new_followers_get_the_next_promotion(spark, sf001, tmp_path):
    # Made-up messages: client 1 follows before the first campaign, client 2 between the two.
    at, schema = lambda h: dt.datetime(2022, 5, 1, h), pq.read_schema(f"{sf001}/promo_messages.parquet")
    blank = dict.fromkeys(schema.names)
    follow = lambda i, h, client: blank | {"message_id": i, "message_type": "subscription", "restaurant_id": 9, "received_ts": at(h), "client_id": client}
    promo = lambda i, h: blank | {"message_id": i, "message_type": "promotion", "restaurant_id": 9, "received_ts": at(h), "campaign_id": i, "content": f"c{i}",
                                  "starts_ts": at(0), "ends_ts": at(23)}
    (tmp_path / "src").mkdir()
    for i, batch in enumerate([[follow(1, 1, 1)], [promo(2, 2)], [follow(3, 3, 2), follow(4, 3, 1)], [promo(5, 4), promo(6, 4) | {"ends_ts": at(3)}]]):
        pq.write_table(pa.Table.from_pylist(batch, schema=schema), tmp_path / f"src/promo_messages-{i}.parquet")
        promotions.start_promotions(read_stream(spark, str(tmp_path / "src"), "promo_messages"), f"{tmp_path}/out", f"{tmp_path}/cp").awaitTermination()
    got = spark.read.schema(promotions.DELIVERY).parquet(f"{tmp_path}/out").select("campaign_id", "client_id").collect()
    assert sorted(map(tuple, got)) == [(2, 1), (5, 1), (5, 2)]
