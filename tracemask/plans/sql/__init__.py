"""Reference SQL (DuckDB dialect) stating what each job returns, one file per
query, used by the tests to check the Spark jobs on small tables."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL for the query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
