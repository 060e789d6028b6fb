"""Array column expressions that remain efficient on very long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_STRIDES = [1 << power for power in range(31)]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of `values`. `combine` must be associative and have 0 as its identity.

    Uses stride doubling (Hillis and Steele, 1986), which is O(n log n). Appending to an array in a fold is O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        shifted = F.concat(
            F.array_repeat(F.lit(0), stride), F.slice(acc, 1, F.size(acc) - stride)
        )
        return F.when(
            stride < F.size(acc), F.zip_with(shifted, acc, combine)
        ).otherwise(acc)

    return F.aggregate(F.lit(SCAN_STRIDES), values.cast("array<bigint>"), scan_step)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it for every array element."""
    return F.transform(F.array(value), func)[0]
