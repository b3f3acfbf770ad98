"""Independent SQL statements (DuckDB dialect) stating what some reports return.

Each file is named for the report it computes and reads the input tables as
views under their own names.  The tests compare the Spark reports with them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
