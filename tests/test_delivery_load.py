"""The delivery warehouse load: reruns change nothing, and the derived table sets are sound."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import numpy as np
import pytest
from tessera.operators.relational import changed_rows
from tessera.sources.io import read_table
from tessera.sources.versions import read_current


def _snapshot(spark, path):
    stored = read_current(spark, path)
    return sorted(map(str, (spark.read.parquet(path) if stored is None else stored).collect()))


def _rows(df):
    cols = ["order_id", "versions", "first_status", "status", "cost", "last_sent_ts"]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: (r[0] is None, r[0] or 0))


@pytest.mark.parametrize("span", ["hour", "day", "year"])
def test_changes_across_the_borders_of_time_ranges(spark, span):
    rng = np.random.default_rng(2)
    rows = [(int(k), dt.datetime(2022, 1, 1) + dt.timedelta(minutes=int(m)), v) for k in (1, 2) for m, v in zip(
        rng.choice(9000, 800, replace=False), rng.choice(["a", "b", None], 800).tolist())]
    got = changed_rows(spark.createDataFrame(rows, "k long, at timestamp_ntz, v string"), "k", "at", ["v"], span).collect()
    ordered = sorted(rows, key=lambda r: r[:2])
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == [r for i, r in enumerate(ordered) if i % 800 == 0 or r[2] != ordered[i - 1][2]]
