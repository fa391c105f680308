"""Reference statements of query results in DuckDB SQL.

Each ``<query>.sql`` file holds the final ``SELECT`` of one query over the raw
line tables (registered as views under their table names). ``common.sql``
holds the shared typing steps. These statements are an independent second
implementation of the rules, used to test the Spark queries; they are not used
to compute anything in production.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(query: str) -> str:
    """The complete DuckDB statement for one query."""
    return f"WITH {_read('common')}\n{_read(query)}"


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    names = [p.name.removesuffix(".sql") for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "common")
