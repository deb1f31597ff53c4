"""Reference SQL definitions for the jobs.

Each job has a ``<job>.sql`` file next to its module that defines its result under the default
settings in simple, unoptimized DuckDB SQL. These queries are the specification that the jobs are
tested against. Shared CTEs are defined in ``shared_terms.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(job: Callable) -> str:
    """Return the job's self-contained reference query over views named after the input tables."""
    package = job.__module__.rpartition(".")[0]
    return with_shared_ctes(
        (files(package) / f"{job.__name__}.sql").read_text(encoding="utf-8")
    )


def with_shared_ctes(query: str) -> str:
    """Wrap a query so that it can reference the shared CTEs."""
    ctes = (files("lotwatch") / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{ctes}\nSELECT * FROM (\n{query}\n)"
