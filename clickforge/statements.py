"""Reference DuckDB queries for jobs with exact results. Tests compare job output against them.

Each query is named after its job and stored in the ``sql`` directory of the job's package. All
queries can use the common table expressions (CTEs) in ``plans/sql/_common.sql``.
"""

from importlib import resources
from importlib.resources.abc import Traversable

_PACKAGES = ("clickforge.plans", "clickforge.streaming")
_COMMON = "_common"


def _find_sql_files() -> dict[str, Traversable]:
    sql_dirs = (resources.files(package) / "sql" for package in _PACKAGES)
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(set(_find_sql_files()) - {_COMMON})


def with_common_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query``."""
    return f"{_find_sql_files()[_COMMON].read_text()}SELECT * FROM (\n{query})"


def load_statement(job_name: str) -> str:
    """Load the full SQL for ``job_name``. The query expects views named after the input tables."""
    return with_common_ctes(_find_sql_files()[job_name].read_text())
