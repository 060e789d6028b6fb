"""Numeric column expressions shared across operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratings range from 1 to 5 stars; 4 or more counts as a like.
MIN_STARS, MAX_STARS, LIKED_STARS = 1, 5, 4

# Scores are compared at this precision so that floating-point summation order does not affect rankings.
SCORE_DECIMALS = 9


def is_valid_rating(rating_col: str) -> Column:
    """Check that a rating is between 1 and 5 stars. Never true for null or NaN."""
    return F.col(rating_col).between(MIN_STARS, MAX_STARS)


def is_liked(rating_col: str) -> Column:
    """Return 1 for ratings of at least `LIKED_STARS` and 0 for lower ratings."""
    return (F.col(rating_col) >= LIKED_STARS).cast("int")


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used for ranking."""
    return F.round(score, SCORE_DECIMALS)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def count_distinct_with_null(
    column: Column | str, where: Column | None = None
) -> Column:
    """Return the exact distinct count, treating null as a value."""
    wrapped = F.struct(column)
    return F.count_distinct(wrapped if where is None else F.when(where, wrapped))


def long_array(values: Iterable[int]) -> Column:
    """Build an array<bigint> literal from one SQL expression, avoiding a JVM call per element."""
    return F.expr(f"array({', '.join(f'{int(value)}L' for value in values)})").cast(
        "array<bigint>"
    )


def double_array(values: Iterable[float]) -> Column:
    """Build an array<double> literal of finite values from one SQL expression, avoiding a JVM call per element."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})").cast(
        "array<double>"
    )
