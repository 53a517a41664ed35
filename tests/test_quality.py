"""Generic quality rules against pandas brute force."""

from __future__ import annotations

from tessera.operators.quality import allowed, foreign_key, in_range, not_null, quality_checks, unique


def test_quality_checks_match_brute_force(spark, odd):
    calls = spark.read.parquet(f"{odd}/calls.parquet")
    users = spark.read.parquet(f"{odd}/users.parquet")
    checks = [not_null("duration"), in_range("duration", 0, 60), unique("id"),
              foreign_key("user_id", users, "user_id"), allowed("call_date", [], name="no_dates_allowed")]
    got = [(r["rule"], r["violations"], r["rows"]) for r in quality_checks(calls, checks).collect()]
    c, u = calls.toPandas(), users.toPandas()
    d = c["duration"]
    expected = [
        ("duration_not_null", int(d.isna().sum())),
        ("duration_in_range", int(((d < 0) | (d > 60)).sum())),
        ("id_unique", int(len(c) - c["id"].nunique(dropna=False))),
        ("user_id_foreign_key", int((c["user_id"].notna() & ~c["user_id"].isin(set(u["user_id"].dropna()))).sum())),
        ("no_dates_allowed", int(c["call_date"].notna().sum())),
    ]
    assert got == [(name, n, len(c)) for name, n in expected]


def test_quality_checks_on_an_empty_table(spark):
    empty = spark.createDataFrame([], "id bigint, v double")
    got = quality_checks(empty, [not_null("v"), unique("id")]).collect()
    assert [(r["rule"], r["violations"], r["rows"]) for r in got] == [("v_not_null", 0, 0), ("id_unique", 0, 0)]
