"""DuckDB statements that state what some queries return.

Each ``sql/<query>.sql`` file is a plain statement over the landed tables
registered as views under their names; tests compare the Spark query with
it row for row.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for f in resources.files("hourlyframe.plans.sql").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
