"""Grouping keys: single columns and multi-column feature crosses."""

import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from clickforge.functions.sql import quoted, string_literal

# String format of a cross: members joined by the separator, with a placeholder for nulls.
SEPARATOR = "_"
NULL_PLACEHOLDER = "nan"


@dataclass(frozen=True)
class Key:
    """A grouping key.

    A single-column key excludes rows in which that column is null. A cross key combines the
    ``members`` columns and treats null as a regular value.

    Keys with the same ``cube`` are rolled up from one aggregate over all their columns and joined
    back once. This is faster when those columns have far fewer distinct combinations than the table
    has rows, and it never changes the result. A key without a cube is aggregated separately.
    """

    name: str
    members: tuple[str, ...] = ()
    cube: str | None = None
    separator: str = SEPARATOR

    @property
    def columns(self) -> tuple[str, ...]:
        """The key's source columns."""
        return self.members or (self.name,)

    @property
    def text_sql(self) -> str:
        """The SQL expression for the key's value as a string."""
        if not self.members:
            return f"CAST({quoted(self.name)} AS STRING)"
        members = map(quoted, self.members)
        parts = (
            f"coalesce(CAST({name} AS STRING), '{NULL_PLACEHOLDER}')"
            for name in members
        )
        return f"concat_ws({string_literal(self.separator)}, {', '.join(parts)})"


Keys = Sequence[Key | str]


def as_keys(keys: Iterable[Key | str]) -> tuple[Key, ...]:
    """Convert any column names in ``keys`` to single-column keys."""
    return tuple(Key(key) if isinstance(key, str) else key for key in keys)


def assign_cube(cube: str, keys: Iterable[Key | str]) -> tuple[Key, ...]:
    """Return copies of ``keys`` assigned to ``cube``."""
    return tuple(replace(key, cube=cube) for key in as_keys(keys))


def group_keys_by_cube(keys: Keys) -> list[tuple[Key, ...]]:
    """Group ``keys`` by cube for shared aggregation. A key without a cube forms its own group."""
    groups: dict[object, list[Key]] = {}
    for key in as_keys(keys):
        groups.setdefault(key.cube or key, []).append(key)
    return [tuple(group) for group in groups.values()]


def get_key_columns(keys: Keys) -> list[str]:
    """Return the distinct source columns of ``keys``."""
    return list(dict.fromkeys(name for key in as_keys(keys) for name in key.columns))


def feature_names(keys: Keys, templates: Iterable[str]) -> list[str]:
    """Expand each name template, such as ``{key}_count``, for each key."""
    templates = list(templates)
    return [
        template.replace("{key}", key.name)
        for key in as_keys(keys)
        for template in templates
    ]


def cross_key(
    *members: str, name: str | None = None, separator: str = SEPARATOR
) -> Key:
    """Build a cross key from ``members``, named after them unless ``name`` is given."""
    return Key(name or "_".join(members), members, separator=separator)


def cross_combinations(columns: Sequence[str], size: int = 2) -> tuple[Key, ...]:
    """Build a cross key for each combination of ``size`` columns."""
    return tuple(
        cross_key(*members) for members in itertools.combinations(columns, size)
    )


def cross_pairs(
    first_columns: Sequence[str],
    second_columns: Sequence[str],
    repeat_first: bool = False,
) -> tuple[Key, ...]:
    """Build a cross key for each pair of different columns from the two lists.

    With ``repeat_first``, a cross keeps its name but uses its first column twice, which is what
    models trained on the legacy feature layout expect.
    """
    return tuple(
        cross_key(first, first if repeat_first else second, name=f"{first}_{second}")
        for first, second in itertools.product(first_columns, second_columns)
        if first != second
    )
