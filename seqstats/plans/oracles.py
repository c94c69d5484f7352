"""Reference SQL for the queries whose result plain SQL can state exactly.

Each ``sql/<query>.sql`` file is DuckDB SQL over the raw tables registered as views
under their own names. It is written independently of the Spark operators (for
example, co-occurrence windows come from ``lead()`` and a range self-join) and serves
as a test oracle. A query's name in braces stands for that query's SQL.
"""

from __future__ import annotations

import re
from importlib import resources


def oracle_names() -> list[str]:
    folder = resources.files("seqstats.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def oracle_sql(name: str) -> str:
    text = resources.files("seqstats.plans").joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda other: oracle_sql(other[1]), text)


def all_oracle_sql() -> dict[str, str]:
    return {name: oracle_sql(name) for name in oracle_names()}
