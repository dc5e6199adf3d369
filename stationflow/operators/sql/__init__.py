"""DuckDB SQL that states what a query returns, one file per query, used to
check the Spark jobs on the same Parquet tables."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
