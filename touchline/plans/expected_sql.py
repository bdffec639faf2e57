"""Expected results in DuckDB SQL, one ``.sql`` file per job beside the job's code.

Each file states what its job returns as a plain SQL query over the raw tables (registered
as views under their table names). The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
