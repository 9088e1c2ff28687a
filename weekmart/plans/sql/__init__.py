"""Reference SQL of the warehouse queries, for DuckDB over the three landed tables.

Each ``NAME.sql`` states what the query ``NAME`` returns, written independently
of the Spark plan (the versioned fact is rebuilt by brute force, one snapshot
per run). ``staged.sql`` holds the shared staging and current-row CTEs and
``versions.sql`` those of the versioned fact. Tests
run these texts with DuckDB, the tables registered as views under their names,
and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


SHARED = ("staged", "versions")


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in SHARED)


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name``: shared CTEs, then its own text."""
    shared = ",\n".join(_text(part).rstrip().rstrip(",") for part in SHARED)
    body = _text(name).strip()
    if body.startswith(","):
        return f"WITH {shared}{body}"
    return f"WITH {shared}\n{body}"
