"""Deterministic 70/10/20 train, validation and test splits."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import is_liked
from shelfrank.runtime import create_local_table, materialize

SPLITS = ("train", "val", "test")
SEED = 42
TEST_SHARE = Fraction(1, 5)
VAL_SHARE = Fraction(1, 10)


@dataclass(frozen=True)
class _SplitBoundary:
    """The upper boundary of one split within one class, in digest order."""

    label: int
    split: str
    rank: int  # number of rows in the class that must fall at or below the boundary
    share: (
        Fraction  # expected position of the boundary, as a fraction of the digest range
    )
    rows_below_share: int
    class_rows: int


def stratified_split(
    reviews: DataFrame,
    seed: int = SEED,
    test_share: Fraction = TEST_SHARE,
    val_share: Fraction = VAL_SHARE,
) -> DataFrame:
    """Add `is_positive` and a `split` column with exact sizes per class. The result is cheap to read repeatedly.

    Within a class, rows are assigned to test, val and then train in order of a seeded MD5 digest of `row_no`.
    This needs no full sort or shuffle. Digests are uniformly distributed, so each boundary lies within about
    sqrt(n) rows of a known digest. Only those rows are ranked, and every row is then assigned by comparing it
    with the boundary rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("row_no").cast("string")))
    hashed_df = materialize(
        reviews.withColumns({"is_positive": is_liked("overall"), "digest": digest})
    )

    boundaries = _plan_boundaries(hashed_df, test_share, val_share)
    margin_factor = 1
    while len(
        boundary_rows := _find_boundary_rows(hashed_df, boundaries, margin_factor)
    ) < len(boundaries):
        margin_factor *= 2

    split = F.lit("train")
    for boundary, last_row in reversed(list(zip(boundaries, boundary_rows))):
        tie_break = (F.col("digest") == last_row.digest) & (
            F.col("row_no") <= last_row.row_no
        )
        in_split = (F.col("is_positive") == boundary.label) & (
            (F.col("digest") < last_row.digest) | tie_break
        )
        split = F.when(in_split, boundary.split).otherwise(split)
    return hashed_df.withColumn("split", split).drop("digest")


def hash_split(
    reviews: DataFrame,
    seed: int = SEED,
    test_share: Fraction = TEST_SHARE,
    val_share: Fraction = VAL_SHARE,
) -> DataFrame:
    """Add `is_positive` and a `split` based only on a hash of `row_no`, so new data never reassigns a review."""
    unit_hash = F.pmod(F.xxhash64(F.lit(seed), "row_no"), F.lit(1 << 30)) / (1 << 30)
    split = F.when(unit_hash < float(test_share), "test").when(
        unit_hash < float(test_share + val_share), "val"
    )
    return reviews.withColumns(
        {"is_positive": is_liked("overall"), "split": split.otherwise("train")}
    )


def filter_splits(splits_df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return splits_df.filter(F.col("split").isin(*split_names))


def split_report(splits_df: DataFrame) -> DataFrame:
    """Return the size, share and positive rate of all three splits, including empty ones."""
    stats_df = splits_df.groupBy("split").agg(
        F.count("*").alias("size"), F.avg("is_positive").alias("rate")
    )
    observed_stats = {row.split: (row.size, row.rate) for row in stats_df.collect()}
    split_stats = {name: observed_stats.get(name, (0, None)) for name in SPLITS}
    total = sum(size for size, _ in split_stats.values())
    return create_local_table(
        splits_df.sparkSession,
        [
            (name, size, size / total if total else None, rate)
            for name, (size, rate) in split_stats.items()
        ],
        "split string, num_reviews bigint, share double, positive_rate double",
    )


def _plan_boundaries(
    hashed_df: DataFrame, test_share: Fraction, val_share: Fraction
) -> list[_SplitBoundary]:
    cumulative_shares = {"test": test_share, "val": test_share + val_share}
    class_counts_df = hashed_df.groupBy("is_positive").agg(
        F.count("*").alias("size"),
        *[
            F.count_if(F.col("digest") < _digest_quantile(share)).alias(name)
            for name, share in cumulative_shares.items()
        ],
    )
    boundaries = []
    for row in sorted(class_counts_df.collect()):
        test_size = _round_half_up(row.size * test_share)
        val_size = _round_half_up((row.size - test_size) * val_share / (1 - test_share))
        for name, rank in (("test", test_size), ("val", test_size + val_size)):
            if rank:
                boundaries.append(
                    _SplitBoundary(
                        row.is_positive,
                        name,
                        rank,
                        cumulative_shares[name],
                        row[name],
                        row.size,
                    )
                )
    return boundaries


def _find_boundary_rows(
    hashed_df: DataFrame, boundaries: list[_SplitBoundary], margin_factor: int
) -> list[Row]:
    """Find the row at each boundary's rank by ranking only the rows near the boundary's expected digest."""
    if not boundaries:
        return []

    def tag_candidate(index: int, boundary: _SplitBoundary) -> Column:
        margin = margin_factor * Fraction(
            2 * abs(boundary.rank - boundary.rows_below_share) + 64, boundary.class_rows
        )
        in_range = F.col("digest").between(
            _digest_quantile(boundary.share - margin),
            _digest_quantile(boundary.share + margin),
        )
        return F.when(
            (F.col("is_positive") == boundary.label) & in_range,
            F.struct(
                F.lit(index).alias("cut"),
                (F.col("digest") < _digest_quantile(boundary.share)).alias("below"),
                F.lit(boundary.rank - boundary.rows_below_share).alias("wanted"),
            ),
        )

    candidates_df = hashed_df.select(
        "digest",
        "row_no",
        F.inline(
            F.array(
                *[
                    tag_candidate(index, boundary)
                    for index, boundary in enumerate(boundaries)
                ]
            )
        ),
    ).filter(F.col("cut").isNotNull())
    rank_window = Window.partitionBy("cut").orderBy("digest", "row_no")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = candidates_df.withColumn(
        "steps",
        F.row_number().over(rank_window) - F.count_if("below").over(full_window),
    )
    return sorted(
        ranked_df.filter("steps = wanted").select("cut", "digest", "row_no").collect()
    )


def _digest_quantile(share: Fraction) -> str:
    """Return the string below which the given fraction of all hexadecimal digests sort."""
    return "g" if share >= 1 else f"{math.floor(max(share, 0) * 16**32):032x}"


def _round_half_up(value: Fraction) -> int:
    return math.floor(value + Fraction(1, 2))
