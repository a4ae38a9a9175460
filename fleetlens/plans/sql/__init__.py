"""Expected-result SQL (DuckDB dialect) stating what several queries return, used to check them.

Each file is named after the query it states and reads the stored tables registered as
views under their table names.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
