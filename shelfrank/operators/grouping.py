"""Grouped Arrow operations for tile processing and for array sums that Spark could only compute element by element."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Number of input batches whose partial aggregates a task merges before the shuffle.
BATCHES_PER_MERGE = 16
# Small results are buffered into batches of this many rows before being sent back to the JVM.
OUTPUT_BATCH_ROWS = 10_000

BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def aggregate_batches(
    df: DataFrame,
    keys: Sequence[str],
    partial_fn: BatchFunction,
    merge_fn: BatchFunction,
    schema: StructType | str,
) -> DataFrame:
    """Aggregate to one row per key, using a map-side combine before the shuffle and a streaming merge after it.

    `partial_fn` turns input rows into partial aggregates matching `schema`. `merge_fn` reduces those to one row
    per key, in order of first occurrence. A hot key takes only one row per merged batch, and no task holds
    a whole group in memory.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = map(partial_fn, batches)
        while chunk := list(islice(partials, BATCHES_PER_MERGE)):
            yield merge_fn(pa.concat_batches(chunk)) if len(chunk) > 1 else chunk[0]

    def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            merged = merge_fn(pa.concat_batches([*carryover, batch])).cast(batch.schema)
            carryover = [merged[-1:]]
            yield merged[:-1]
        yield from carryover

    return (
        df.mapInArrow(combine, schema)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(merge_sorted, schema)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    group_fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `group_fn` to each group of rows sharing the integer `keys`. Callers must keep group sizes bounded.

    Unlike `applyInArrow`, this transfers many small groups to and from Python in a single batch.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:end]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, num_rows = [], 0
        for _, group_slices in groupby(split_by_key(batches), itemgetter(0)):
            for result in group_fn(
                pa.concat_batches([rows for _, rows in group_slices])
            ):
                results.append(result)
                num_rows += len(result)
                if num_rows + len(results) >= OUTPUT_BATCH_ROWS:
                    yield pa.concat_batches(results)
                    results, num_rows = [], 0
        if results:
            yield pa.concat_batches(results)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
