"""Skew-resistant ranking and running totals that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import long_array
from shelfrank.runtime import materialize

# monotonically_increasing_id() stores the row offset within a partition in this many low bits.
ROW_OFFSET_BITS = 33


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank` column.

    Spark also applies this filter pattern before the shuffle (for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a hot group shuffles only `k` rows per input task.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k)


def sample_by_hash(
    df: DataFrame, key_cols: Sequence[str], sample_size: int, num_rows: int
) -> DataFrame:
    """Return a deterministic sample of at most `sample_size` of the `num_rows` rows by hashing `key_cols`.

    Rows are pre-filtered because a limit alone would collect `sample_size` rows from every partition.
    """
    hash_bucket = F.pmod(F.xxhash64(F.lit("draw"), *key_cols), F.lit(max(num_rows, 1)))
    return (
        df.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, *key_cols)
        .limit(sample_size)
    )


def partition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Partition the rows into balanced, ascending ranges of `order_by` and add the partition id as `slice`.

    Range boundaries are sampled, so the result is materialized to give retried tasks the same partitions.
    """
    partitioned = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 0-based row number by `order_by`, using a parallel sort and per-partition offsets."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, ROW_OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return sorted_df.withColumn(
        output_col,
        long_array(offsets)[partition_id] + F.col(output_col) % (1 << ROW_OFFSET_BITS),
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    slice_by: Column | None = None,
) -> DataFrame:
    """For each amount, add its running total within the group as `<name>` and the group total as `<name>_total`.

    Groups are split into slices that are summed in parallel and then offset by the totals of the preceding slices.
    Pass `slice_by` if the slices increase with `order_by` and are known to be small and few; otherwise their
    boundaries are sampled. `order_by` must be unique within a group, and `group_cols` must not be null.
    """
    if slice_by is None:
        sliced = partition_by_range(df, [*group_cols, *order_by])
    else:
        sliced = df.withColumn("slice", slice_by)
    slice_keys = [*group_cols, "slice"]

    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *slice_keys,
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"{name}_offset"
                )
                for name in amounts
            ],
            *[F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts],
        )
    )

    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.sum(amount).over(running_window) + F.col(f"{name}_offset")
        for name, amount in amounts.items()
    }
    return (
        sliced.join(offsets, slice_keys)
        .withColumns(sums)
        .drop("slice", *[f"{name}_offset" for name in sums])
    )
