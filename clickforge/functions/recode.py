"""Encode categorical values and numeric ranges as integer codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(value: Column, codes: Mapping[object, int], default: int) -> Column:
    """Map ``value`` to its code by exact match. Null and unmapped values get ``default``."""
    lookup = F.map_from_arrays(F.lit(list(codes)), F.lit(list(codes.values())))
    return F.coalesce(F.try_element_at(lookup, value), F.lit(default))


def range_flag(value: Column, low: int, high: int) -> Column:
    """Return 1 if ``value`` is in the inclusive range, 0 if it is not, and null if it is null."""
    return value.between(low, high).cast("int")


def cyclic_range_code(
    value: Column, ranges: Sequence[tuple[int, int]], cycle: int, first_code: int = 0
) -> Column:
    """Return the code of the inclusive range that contains ``value``, or null if none does.

    Values run from 0 to ``cycle - 1``, like hours, and a range may wrap around the end.
    """
    codes: list[int | None] = [None] * cycle
    for code, (low, high) in enumerate(ranges, first_code):
        for offset in range((high - low) % cycle + 1):
            codes[(low + offset) % cycle] = code
    return F.get(F.lit(codes), value)
