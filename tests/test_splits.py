import hashlib
from fractions import Fraction

import pytest

from shelfrank.operators.splits import stratified_split


def digest(row_no: int, seed: int = 42) -> str:
    return hashlib.md5(f"{seed}:{row_no}".encode()).hexdigest()


def reference_split(
    rows, seed=42, test_share=Fraction(1, 5), val_share=Fraction(1, 10)
) -> dict[int, str]:
    splits = {}
    for is_positive in (False, True):
        ordered = sorted(
            (n for n, rating in rows if (rating >= 4) == is_positive),
            key=lambda n: digest(n, seed),
        )
        num_test = int(len(ordered) * test_share + Fraction(1, 2))
        num_val = int(
            (len(ordered) - num_test) * val_share / (1 - test_share) + Fraction(1, 2)
        )
        splits |= dict(
            zip(
                ordered,
                ["test"] * num_test + ["val"] * num_val + ["train"] * len(ordered),
            )
        )
    return splits


def run_spark_split(spark, rows, **options) -> dict[int, str]:
    reviews = spark.createDataFrame(rows, "row_no long, overall double")
    return dict(
        stratified_split(reviews, **options).select("row_no", "split").collect()
    )


@pytest.mark.parametrize(("liked", "disliked"), [(1, 0), (2, 3), (5, 15), (20_000, 7)])
def test_split_handles_small_and_imbalanced_classes(spark, liked, disliked):
    rows = list(enumerate([4.0] * liked + [3.5] * disliked))
    assert run_spark_split(spark, rows) == reference_split(rows)


def test_seed_and_split_fractions_are_configurable(spark):
    rows = [(row_no, 1.0 + row_no % 5) for row_no in range(3000)]
    options = {"seed": 7, "test_share": Fraction(1, 3), "val_share": Fraction(1, 4)}
    assert run_spark_split(spark, rows, **options) == reference_split(rows, **options)


def test_split_handles_skewed_hash_distribution(spark):
    rows = [(row_no, 5.0) for row_no in range(20_000) if digest(row_no) > "d"]
    assert run_spark_split(spark, rows) == reference_split(rows)
