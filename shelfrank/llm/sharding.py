"""Deterministic shuffling into shards, using a Feistel permutation of row numbers (Black and Rogaway, 2002).

For a given shard count, shard and slot depend only on the row number, row count and seed, and the mapping is
invertible. A training job can therefore locate any row, or reshuffle for another epoch, without a lookup table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import named
from shelfrank.operators.ordering import with_row_number

# Each double round mixes the right digit into the left one, and then the left into the right.
FEISTEL_DOUBLE_ROUNDS = 3
# Nearly all cycle walks finish within this many steps, so only the remainder incur the worst-case iteration count.
SHORT_CYCLE_WALK_STEPS = 4


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed bijection on the integers from 0 to `size` - 1.

    The Feistel network permutes the (row, column) digits of the smallest nearly square grid with at least `size`
    cells. Out-of-range outputs are fed back into the network until they fall within range (cycle walking).
    """

    size: int
    seed: int = 0

    @property
    def columns(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    @property
    def rows(self) -> int:
        return max(-(-self.size // self.columns), 1)

    def forward(self, number: Column) -> Column:
        """Map a number to its permuted position."""

        def double_round(digits: Column, round_index: Column) -> Column:
            row = F.pmod(
                digits["row"]
                + self._mask(2 * round_index, digits["column"], self.rows),
                F.lit(self.rows),
            )
            column = F.pmod(
                digits["column"] + self._mask(2 * round_index + 1, row, self.columns),
                F.lit(self.columns),
            )
            return F.struct(row.alias("row"), column.alias("column"))

        return self._walk(number, range(FEISTEL_DOUBLE_ROUNDS), double_round)

    def backward(self, position: Column) -> Column:
        """Map a permuted position back to its original number."""

        def double_round(digits: Column, round_index: Column) -> Column:
            mask = self._mask(2 * round_index + 1, digits["row"], self.columns)
            column = F.pmod(digits["column"] - mask, F.lit(self.columns))
            row = F.pmod(
                digits["row"] - self._mask(2 * round_index, column, self.rows),
                F.lit(self.rows),
            )
            return F.struct(row.alias("row"), column.alias("column"))

        return self._walk(position, range(FEISTEL_DOUBLE_ROUNDS)[::-1], double_round)

    def _mask(self, round_index: Column, digit: Column, modulus: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("bigint"), round_index, digit),
            F.lit(modulus),
        )

    def _walk(
        self,
        start: Column,
        rounds: Sequence[int],
        double_round: Callable[[Column, Column], Column],
    ) -> Column:
        def apply_network(value: Column) -> Column:
            digits = F.struct(
                _integer_divide(value, self.columns).alias("row"),
                (value % self.columns).alias("column"),
            )
            round_indices = F.array(*map(F.lit, rounds))
            return F.aggregate(
                round_indices,
                digits,
                double_round,
                lambda acc: acc["row"] * self.columns + acc["column"],
            )

        def walk_once(value: Column, _: Column) -> Column:
            return F.when(value < self.size, value).otherwise(apply_network(value))

        def walk_up_to(value: Column, max_steps: Column) -> Column:
            return F.when(value < self.size, value).otherwise(
                F.aggregate(F.array_repeat(F.lit(0), max_steps), value, walk_once)
            )

        # A cycle walk never revisits a cell, so its length is bounded by the number of unused grid cells.
        max_walk_steps = self.rows * self.columns - self.size
        return F.aggregate(
            F.array(F.lit(SHORT_CYCLE_WALK_STEPS), F.lit(max_walk_steps)),
            apply_network(start.cast("bigint")),
            walk_up_to,
        )


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot` columns, replacing any existing ones. No rows are dropped.

    Shard row counts differ by at most one, and each shard's slots are contiguous from 0. Rows are numbered by
    `order_by`, nulls first, with ties broken by a hash of the whole row, so the result does not depend on the input's
    physical layout. Duplicate rows each get their own slot. An empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    df = df.drop("shard", "slot")
    numbered_df = with_row_number(df, [*order_by, _row_hash(df)], "slot")
    permuted_df = numbered_df.withColumn(
        "slot", FeistelPermutation(numbered_df.count(), seed).forward(F.col("slot"))
    )
    shard = (F.col("slot") % num_shards).cast("int")
    slot = _integer_divide(F.col("slot"), num_shards)
    return permuted_df.select(
        *map(named, df.columns), shard.alias("shard"), slot.alias("slot")
    )


def row_number_at(
    shard: Column, slot: Column, num_shards: int, num_rows: int, seed: int = 0
) -> Column:
    """Return the zero-based row number for a shard and slot, under the ordering passed to `assign_shards`."""
    return FeistelPermutation(num_rows, seed).backward(slot * num_shards + shard)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new `path`. Reading a shard's files in name order yields slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps, so columns containing them are cast to string first."""
    return F.xxhash64(
        *[
            named(name).cast("string") if "map<" in dtype else named(name)
            for name, dtype in df.dtypes
        ]
    )
