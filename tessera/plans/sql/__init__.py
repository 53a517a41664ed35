"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``<report>.sql`` file computes the report of the same name straight from the raw tables,
registered as views under their table names.  A file may reuse another report as a
subquery by writing ``@other_report@``.  The test suite runs these with DuckDB and compares
them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_REF = re.compile(r"@([a-z_0-9]+)@")


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of a report, with ``@other@`` references expanded."""
    text = (_DIR / f"{name}.sql").read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _REF.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", body).strip().rstrip(";")
