"""Run thousands of sequential gradient steps of the matrix factorisation model in a few passes over the examples.

Each step depends on the weights from the previous steps, and one Spark job per step would take hours. Instead, this
module uses fixed-point iteration: it computes many steps in parallel from an estimate of those weights (initially the
starting weights), then takes a cumulative sum of the updates to refine the estimate. After n passes the first n steps
are exact. Because updates are tiny and depend mostly on gradient signs, the estimate converges in a few passes to the
result of running the steps sequentially.

Longer step sequences need more passes, so steps are partitioned into spans with a bounded number of examples, which
are processed in order. Each span writes a weight directly to the partition of the next span that uses it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.arrays import (
    scatter_add_rows,
    from_matrix,
    pack_arrays,
    to_matrix,
    unpack_matrix,
)
from shelfrank.models.model import WEIGHT_WRITE_OPTIONS
from shelfrank.models.online import (
    LEARNING_RATE,
    WEIGHTS_SCHEMA,
    compute_weight_update,
    gradient_step,
    compute_pair_gradients,
    get_weight_keys,
)
from shelfrank.models.updates import weighted_means
from shelfrank.operators.ordering import with_running_totals
from shelfrank.operators.skew import lookup
from shelfrank.runtime import Snapshot, cores, unique_temp_path, materialize
from shelfrank.sources.files import write_table

KEYS = ["kind", "key"]
STEP_KEYS = ["kind", "key", "step"]
# `state` packs a weight's vector before a step, followed by its example count. `move` is the delta added to it.
UPDATES_SCHEMA = "kind string, key bigint, step bigint, state binary, move binary"
ESTIMATE_SCHEMA = "kind string, key bigint, step bigint, state binary, changed boolean"
# Sentinel that sorts after all real steps and spans, so its input weights are the final ones.
LAST_STEP = LAST_SPAN = 2**63 - 1
# Convergence tolerance: estimates this close differ only due to floating-point summation order.
TOLERANCE = 1e-13
# Approximate number of pairs per span, and per bucket of steps that a task processes at once.
SPAN_PAIRS, BUCKET_PAIRS = 65_536, 4096
# A step with more pairs than this gets its own span and is distributed across all tasks.
LARGE_STEP_PAIRS = 32_768


def ordered_steps(
    weights: DataFrame, pairs: DataFrame, width: int, rate: float = LEARNING_RATE
) -> DataFrame:
    """Return all `weights` after one gradient step per `step` of the aggregated examples, in ascending order.

    Both tables are read repeatedly. Pairs with an unknown id are ignored.
    """
    spark = weights.sparkSession
    known_pairs = materialize(_filter_known_ids(pairs, weights))
    if known_pairs.count() <= min(SPAN_PAIRS, LARGE_STEP_PAIRS):
        return _train_span(weights, known_pairs, width, rate).rows

    temp_dir = unique_temp_path(spark, "ordered-steps")
    span_pairs = write_table(
        _assign_spans(known_pairs).hint("rebalance", "span"),
        f"{temp_dir}/pairs",
        partition_by="span",
    )
    span_keys = (
        get_weight_keys(span_pairs, "span")
        .distinct()
        .union(weights.select(F.lit(-1), *KEYS))
    )
    next_spans = span_keys.withColumn(
        "due",
        F.lead("span", 1, LAST_SPAN).over(Window.partitionBy(*KEYS).orderBy("span")),
    )
    next_spans = write_table(
        next_spans.hint("rebalance", "span"), f"{temp_dir}/visits", partition_by="span"
    )

    def write_to_next_span(span_weights: DataFrame, span: int) -> None:
        routed = span_weights.join(
            next_spans.filter(F.col("span") == span).drop("span"), KEYS
        ).hint("rebalance", "due")
        routed.write.options(**WEIGHT_WRITE_OPTIONS).parquet(
            f"{temp_dir}/weights", mode="append", partitionBy="due"
        )

    def read_span_weights(span: int) -> DataFrame:
        return spark.read.schema(WEIGHTS_SCHEMA).parquet(
            f"{temp_dir}/weights/due={span}"
        )

    write_to_next_span(weights, -1)
    for (span,) in sorted(span_pairs.select("span").distinct().collect()):
        updated = _train_span(
            read_span_weights(span),
            span_pairs.filter(F.col("span") == span).drop("span"),
            width,
            rate,
        )
        write_to_next_span(updated.rows, span)
        updated.release()
    return read_span_weights(LAST_SPAN)


def _filter_known_ids(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    known_pairs = pairs
    for kind in ("user", "item"):
        ids = weights.filter(F.col("kind") == kind).select(
            F.col("key").alias(f"{kind}_id")
        )
        known_pairs = lookup(
            known_pairs,
            ids,
            ids.columns,
            spread_by=["step", "user_id", "item_id"],
            keys_like=pairs,
        )
    return known_pairs


def _assign_spans(pairs: DataFrame) -> DataFrame:
    """Add a `span` id that increases in step order, every `SPAN_PAIRS` pairs and before and after each large step."""
    step_size = F.col("count")
    is_large = (step_size > LARGE_STEP_PAIRS).cast("int")
    totals = with_running_totals(
        pairs.groupBy("step").count(),
        [],
        ["step"],
        {"so_far": step_size, "large": is_large},
    )
    span = (
        F.floor((F.col("so_far") - step_size) / SPAN_PAIRS)
        + 2 * F.col("large")
        - is_large
    )
    return lookup(
        pairs,
        totals.select("step", span.alias("span")),
        ["step"],
        spread_by=["user_id", "item_id"],
    )


def _train_span(
    weights: DataFrame, pairs: DataFrame, width: int, rate: float
) -> Snapshot:
    """Return a snapshot of `weights` after applying the steps of one span."""
    num_pairs, num_steps = pairs.agg(F.count("*"), F.count_distinct("step")).first()
    if num_steps <= 1:
        return Snapshot(gradient_step(weights, pairs, width, rate))

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array, counts: pa.Array) -> pa.Array:
        return pack_arrays(np.column_stack([to_matrix(vectors, width), counts]))

    @F.arrow_udf("array<double>")
    def unpack(states: pa.Array) -> pa.Array:
        return from_matrix(unpack_matrix(states, width + 1))

    num_buckets = math.ceil(num_pairs / BUCKET_PAIRS)
    zeros = F.lit(np.zeros(width + 1).tobytes())
    num_partitions = min(num_buckets, cores(weights.sparkSession))
    initial = weights.repartition(num_partitions).select(
        *KEYS, F.lit(None).cast("bigint"), zeros, pack("vector", "num_examples")
    )
    initial = Snapshot(initial.toDF(*STEP_KEYS, "state", "move"))
    boundary_rows = initial.rows.withColumn(
        "step", F.explode(F.array("step", F.lit(LAST_STEP)))
    )
    zero_updates = (
        get_weight_keys(pairs, "step").distinct().select(*STEP_KEYS, zeros, zeros)
    )

    estimate = Snapshot(
        _accumulate_updates(boundary_rows.union(zero_updates), width, num_partitions)
    )
    for _ in range(num_steps):
        previous = estimate
        updates = _compute_updates(
            pairs, estimate.rows, width, rate, num_buckets, num_partitions
        )
        estimate = Snapshot(
            _accumulate_updates(boundary_rows.union(updates), width, num_partitions)
        )
        previous.release()
        if not estimate.rows.filter("changed").count():
            break
    final_states = estimate.rows.filter(F.col("step") == LAST_STEP).select(
        *KEYS, unpack("state").alias("state")
    )
    state_columns = {
        "num_examples": F.col("state")[width].cast("bigint"),
        "vector": F.slice("state", 1, width),
    }
    updated = Snapshot(
        weights.drop(*state_columns)
        .join(final_states, KEYS)
        .withColumns(state_columns)
        .select(weights.columns)
    )
    initial.release()
    estimate.release()
    return updated


def _compute_updates(
    pairs: DataFrame,
    estimate: DataFrame,
    width: int,
    rate: float,
    num_buckets: int,
    num_partitions: int,
) -> DataFrame:
    """Compute `UPDATES_SCHEMA` rows from the estimated weights, cogrouping a step's pairs and weights in one bucket."""

    def compute_bucket_updates(examples: pa.Table, estimates: pa.Table) -> pa.Table:
        examples = examples.sort_by(
            [("user_id", "ascending"), ("item_id", "ascending")]
        )
        estimates = estimates.sort_by([(name, "ascending") for name in STEP_KEYS])
        states = unpack_matrix(estimates["state"], width + 1)
        row_indices = {}
        for kind, keys in (
            ("user", examples["user_id"]),
            ("item", examples["item_id"]),
            ("global", [0]),
        ):
            ranks = _dense_ranks(
                _dense_ranks(keys) * len(examples) + _dense_ranks(examples["step"])
            )
            row_indices[kind] = pc.index(estimates["kind"], kind).as_py() + ranks
        for kind in ("user", "item"):
            examples = examples.append_column(
                f"{kind}_vector", from_matrix(states[row_indices[kind], :-1])
            )
        updates = np.zeros_like(states)
        for kind, (_, gradients) in compute_pair_gradients(
            examples, width, states[row_indices["global"], 0]
        ).items():
            scatter_add_rows(updates, row_indices[kind], gradients)
        updates[:, :-1] = compute_weight_update(weighted_means(updates), rate)
        return estimates.select([*STEP_KEYS, "state"]).append_column(
            "move", pack_arrays(updates)
        )

    bucket = F.pmod(F.xxhash64(F.col("step").cast("bigint")), F.lit(num_buckets)).cast(
        "int"
    )
    left, right = (
        df.withColumn("bucket", bucket)
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        for df in (pairs, estimate.filter(F.col("step") != LAST_STEP))
    )
    return left.cogroup(right).applyInArrow(compute_bucket_updates, UPDATES_SCHEMA)


def _dense_ranks(values: ArrayLike) -> np.ndarray:
    """Return the zero-based dense rank of each value, in ascending order."""
    return np.unique(values, return_inverse=True)[1]


def _accumulate_updates(
    updates: DataFrame, width: int, num_partitions: int
) -> DataFrame:
    """Cumulatively sum each weight's updates into `ESTIMATE_SCHEMA` rows, starting from its row with a null step.

    Hot keys are streamed in batches, with one row per step.
    """

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = np.zeros(width + 1)
        for batch in batches:
            is_step = batch["step"].is_valid().to_numpy(zero_copy_only=False)
            running_totals = np.vstack([carry, unpack_matrix(batch["move"], width + 1)])
            for start, end in pairwise(
                [0, *(np.flatnonzero(~is_step) + 1).tolist(), len(running_totals)]
            ):
                running_totals[start:end] = running_totals[start:end].cumsum(axis=0)
            new_states = running_totals[:-1][is_step]
            carry = running_totals[-1]
            steps = batch.drop_columns("move").filter(is_step)
            exceeds_tolerance = (
                np.abs(new_states - unpack_matrix(steps["state"], width + 1))
                > TOLERANCE
            ).any(axis=1)
            changed = pa.array(
                exceeds_tolerance & (steps["step"].to_numpy() != LAST_STEP)
            )
            yield steps.select(STEP_KEYS).append_column(
                "state", pack_arrays(new_states)
            ).append_column("changed", changed)

    return (
        updates.repartition(num_partitions, *KEYS)
        .sortWithinPartitions("key", "kind", "step")
        .mapInArrow(accumulate, ESTIMATE_SCHEMA)
    )
