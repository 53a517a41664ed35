"""Text files with awkward fields, and a source that lies in its second location."""

from __future__ import annotations

import pytest

from tessera.sources.io import read_csv, read_first_available, read_tsv, run_sql


def test_csv_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,"said ""no"", left"\n2,NA\n3,\n', encoding="utf-8")
    (tmp_path / "a.tsv").write_text("id\tnote\n1\tone, two\n", encoding="utf-8")
    rows = read_csv(spark, str(tmp_path / "a.csv"), schema="id long, note string").collect()
    assert [tuple(r) for r in rows] == [(1, 'said "no", left'), (2, "NA"), (3, None)]
    assert read_tsv(spark, str(tmp_path / "a.tsv")).first()["note"] == "one, two"


def test_first_available_location(spark, tmp_path):
    (tmp_path / "b.csv").write_text("id\n5\n", encoding="utf-8")
    found = read_first_available(spark, [str(tmp_path / "missing.csv"), str(tmp_path / "b.csv")], fmt="csv", header=True)
    assert run_sql(spark, "SELECT sum(id) AS total FROM found_rows", {"found_rows": found}).first()["total"] == 5
    with pytest.raises(FileNotFoundError):
        read_first_available(spark, [str(tmp_path / "missing.csv")], fmt="csv")
