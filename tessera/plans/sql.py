"""Reference SQL kept beside the jobs: DuckDB text over views named like the tables."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored as ``tessera/plans/<name>.sql``."""
    return resources.files("tessera.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files("tessera.plans").iterdir() if p.name.endswith(".sql"))
