"""The command line lists the reports and writes one report's result."""

from __future__ import annotations

from tessera.__main__ import main
from tessera.catalog import REPORTS


def test_list_names_every_report(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == sorted(REPORTS)
    assert all(line.split(":", 1)[1].strip() for line in lines)


def test_run_writes_the_report(spark, sf0001, tmp_path):
    out = str(tmp_path / "funnel")
    main(["run", "funnel", sf0001, "--out", out])
    written = spark.read.parquet(out)
    assert written.count() == 4
    assert written.columns == ["step", "event_type", "users", "rate_prev", "rate_first"]
    assert not spark.sparkContext._jsc.sc().isStopped()  # the caller's session stays usable
