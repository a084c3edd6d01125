"""Reference SQL, one file per job, stating in DuckDB's dialect what the job
returns over the same tables (registered as views under their names).

The statements are written for clarity, not speed; tests run them on small
tables and compare their rows with the Spark jobs' results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(
        p.name.removesuffix(".sql")
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
