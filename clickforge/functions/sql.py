"""SQL string helpers. Wide projections are built as SQL, which costs one JVM call per column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote an identifier. Generated names may contain data values such as ``-1`` or ``0.5``."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_safe_join_condition(left: str, right: str, columns: Sequence[str]) -> Column:
    """Build a null-safe equi-join condition on ``columns`` between two table aliases."""
    return F.expr(
        " AND ".join(
            f"{left}.{quoted(name)} <=> {right}.{quoted(name)}" for name in columns
        )
    )
