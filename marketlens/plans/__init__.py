"""The reports, each a function of input DataFrames returning a lazy DataFrame.

Where a report's result can be stated in SQL, the SQL lives beside the code
that computes it as ``<report>.sql`` (here, in ``marketlens.sources`` for the
ingest jobs, or in ``marketlens.streaming`` for the streaming jobs): an
independent statement of the same result, written for DuckDB over the raw
tables, used to test the Spark plan.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ["marketlens.plans", "marketlens.sources", "marketlens.streaming"]


def _sql_files() -> dict[str, object]:
    found = {}
    for package in SQL_PACKAGES:
        for p in resources.files(package).iterdir():
            if p.name.endswith(".sql"):
                found[p.name[:-4]] = p
    return found


def reference_sql(name: str) -> str:
    """The SQL statement of a report's result, if there is one."""
    return _sql_files()[name].read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(_sql_files())
