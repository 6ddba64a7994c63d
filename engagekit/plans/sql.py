"""DuckDB SQL that states, independently of Spark, what a report returns.

Each `<name>.sql` file beside the jobs computes one report directly from
the raw tables (registered as views under their own names).  The tests
run it on small tables and compare it with the Spark job, row for row.
A statement may build on another one, whose name it gives in braces.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda other: load_sql(other[1]), text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
