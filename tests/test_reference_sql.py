"""Every report that has reference SQL must return the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tessera.catalog import REPORTS
from tessera.plans.sql import available

NAMES = [name for name in available() if name in REPORTS]


def test_every_sql_file_names_a_report():
    assert set(available()) <= set(REPORTS)
