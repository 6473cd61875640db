"""Reference SQL for the batch jobs, kept beside them as ``sql/<job>.sql``.

Each file states in plain SQL (DuckDB dialect, over views named like the
tables) what one job returns. The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("rivulet.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return (resources.files("rivulet.plans") / "sql" / f"{name}.sql").read_text()
