"""Reference SQL that states what some queries return.

Each ``sql/<query>.sql`` file is plain SQL over the input tables registered
as views under their own names. ``{{name}}`` stands for the query of another
file, as a subquery. The test suite runs the SQL on DuckDB and compares the
result with the Spark job of the same name.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    text = resources.files("grovewatch.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: f"(\n{reference_sql(m[1])}\n)", text)


def all_reference_sql() -> dict[str, str]:
    names = sorted(p.name for p in resources.files("grovewatch.plans").joinpath("sql").iterdir())
    return {n[: -len(".sql")]: reference_sql(n[: -len(".sql")]) for n in names if n.endswith(".sql")}
