"""Mix data sources to target weights using a low-discrepancy schedule.

Each source is treated as a stream of words: its documents are reshuffled every epoch, truncated at the source's target
and split into fixed-size blocks. Slot k of the mix is assigned to the source whose part of the unit interval contains
the fractional part of k times the golden ratio, and a source's n-th slot holds its n-th block. Any contiguous range of
slots then matches the target proportions to within a few blocks, which independent sampling would not guarantee.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.numbers import long_array
from shelfrank.llm.frames import broadcast_if_small, create_local_relation
from shelfrank.operators.ordering import with_running_totals
from shelfrank.runtime import materialize

# The mix plan has one row per source and must be small enough to broadcast.
MAX_SOURCES = 100_000
# Points are 62-bit fixed-point fractions, and the step is the fractional part of the golden ratio.
POINT_BITS = 62
GOLDEN_RATIO_STEP = 0x9E3779B97F4A7C15 >> (64 - POINT_BITS)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixPlan:
    """The result of `plan_mix`.

    `pieces` lists the document chunks in each slot: `slot`, `source`, `doc_id`, `epoch`, `offset` (within the block),
    `first_word` (within the document) and `words` (chunk length). `documents` has `doc_id`, `source`, `size`,
    `source_size`, `target`, `taken` (words used across all slots), `key` (document fingerprint) and `n_rows` (number
    of input rows for the document). `seed` is the shuffle seed used for every epoch.
    """

    pieces: DataFrame
    documents: DataFrame
    seed: int


def cyclic_weights(*weights: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that assigns `weights` to the sources in order, cycling through them as needed."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate `budget` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(weights)
    active_indices = [index for index, weight in enumerate(weights) if weight]
    for index in sorted(
        active_indices, key=lambda index: sizes[index] / weights[index]
    ):
        targets[index] = min(
            budget * weights[index] / remaining_weight,
            Fraction(max_epochs * sizes[index]),
        )
        budget = budget - targets[index]
        remaining_weight = remaining_weight - weights[index]
    return targets


def plan_mix(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the total word count of `documents`, using each document at most `max_epochs` times.

    `weights` maps sources to weights, or is a function that builds that mapping from the sources in code point order.
    Null is a separate source and sorts last; sources without a weight are excluded. Each source contributes its target
    rounded to the nearest word, so its last block may be partial. Words are delimited by ASCII whitespace: a null or
    blank text has size 0 and is never selected, and a long text spans multiple blocks. Rows are deduplicated on id,
    source and text, and a null id is treated as a regular id. Other columns are ignored; empty input gives an empty mix.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "The share must not be negative, and epochs and block length must be positive"
        )
    spark = documents.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    keyed_df = documents.select(
        "doc_id",
        "source",
        _document_fingerprint().alias("key"),
        word_count.alias("size"),
    )
    doc_sizes_df = materialize(
        keyed_df.groupBy(keyed_df.columns).agg(F.count("*").alias("n_rows"))
    )

    sources, sizes = _collect_source_sizes(doc_sizes_df)
    source_weights = weights(sources) if callable(weights) else weights
    if any(weight < 0 for weight in source_weights.values()):
        raise ValueError("Weights must not be negative")
    budget = Fraction(share) * sum(sizes)
    targets = compute_capped_targets(
        sizes, [source_weights.get(source, 0) for source in sources], budget, max_epochs
    )
    quotas = [round(target) for target in targets]
    source_plan_df = create_local_relation(
        spark,
        zip(range(len(sources)), sources, sizes, map(float, targets), quotas),
        "source_no int, name string, source_size bigint, target double, quota bigint",
    )
    doc_plan_df = doc_sizes_df.join(
        F.broadcast(source_plan_df), F.col("source").eqNullSafe(F.col("name"))
    )

    slots_df = interleave_sources(spark, [-(-quota // block_words) for quota in quotas])
    chunks_df = _pack_into_blocks(doc_plan_df, block_words, seed).join(
        slots_df.hint("merge"), ["source_no", "block"]
    )
    words_used_df = chunks_df.groupBy("key").agg(F.sum("words").alias("taken"))
    doc_totals_df = doc_plan_df.join(words_used_df, "key", "left").fillna({"taken": 0})
    return MixPlan(
        chunks_df.select(
            "slot", "source", "doc_id", "epoch", "offset", "first_word", "words"
        ),
        doc_totals_df.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "taken",
            "key",
            "n_rows",
        ),
        seed,
    )


def select_mixed_documents(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the mix as whole documents with all their columns, each repeated by its rounded number of uses.

    Only the document at which a source reaches its target is partially used, so each source is off by at most half a
    document. Documents without words are dropped. `documents` must be the DataFrame that `mix` was planned for.

    Only the texts of duplicate rows are shuffled. All documents of a source are used equally often, except those its
    final epoch does not reach, so one cutoff row per source is enough to derive each document's copy count.
    """
    copies = F.round(F.try_divide("taken", "size")).cast("int").alias("copies")
    copy_counts_df = materialize(
        mix.documents.filter(F.col("size") > 0).select(
            "source", "key", "n_rows", copies
        )
    )

    def epoch_sort_key(epoch_number: Column) -> Column:
        return F.struct(_shuffle_key(mix.seed, epoch_number - 1).alias("ticket"), "key")

    cutoff = F.max(F.struct("copies", epoch_sort_key(F.col("copies")).alias("place")))
    cutoffs_df = copy_counts_df.groupBy(F.col("source").alias("name")).agg(
        cutoff.alias("last")
    )
    num_epochs = F.col("last.copies")
    num_copies = num_epochs - (epoch_sort_key(num_epochs) > F.col("last.place")).cast(
        "int"
    )

    keyed_df = documents.filter(F.col("text").rlike(WORD_PATTERN)).select(
        _document_fingerprint().alias("key"), F.struct("*").alias("row")
    )
    duplicate_keys_df = copy_counts_df.filter(F.col("n_rows") > 1).select("key")
    if not duplicate_keys_df.isEmpty():
        duplicate_keys_df = broadcast_if_small(duplicate_keys_df)
        deduplicated_df = keyed_df.join(
            duplicate_keys_df, "key", "left_semi"
        ).dropDuplicates(["key"])
        keyed_df = keyed_df.join(duplicate_keys_df, "key", "left_anti").union(
            deduplicated_df
        )
    with_cutoff_df = keyed_df.join(
        F.broadcast(cutoffs_df), F.col("row.source").eqNullSafe(F.col("name"))
    )
    return with_cutoff_df.select(F.inline(F.array_repeat("row", num_copies)))


def interleave_sources(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Interleave `block_counts[i]` blocks of each source `i`, assigning each 0-based `slot` a `source_no` and `block`.

    The sequence gives some sources a few slots too many and others too few. The trailing surplus slots are reassigned
    to the sources that fall short.
    """
    sampled_df = _sample_sources(spark, block_counts)
    slot_counts = dict(sampled_df.groupBy("source_no").count().collect())
    slot_counts = [slot_counts.get(source, 0) for source in range(len(block_counts))]
    unassigned = [
        (source, block)
        for source, total in enumerate(block_counts)
        for block in range(slot_counts[source], total)
    ]
    surplus_offsets = accumulate(
        (max(count - total, 0) for count, total in zip(slot_counts, block_counts)),
        initial=0,
    )

    source = F.col("source_no")
    rank = F.col("rank") - 1
    excess = rank - long_array(block_counts)[source]
    surplus_index = (long_array(surplus_offsets)[source] + excess).cast("int")
    return with_running_totals(
        sampled_df, ["source_no"], ["slot"], {"rank": F.lit(1)}
    ).select(
        "slot",
        F.when(excess < 0, source)
        .otherwise(long_array(s for s, _ in unassigned)[surplus_index])
        .cast("int")
        .alias("source_no"),
        F.when(excess < 0, rank)
        .otherwise(long_array(block for _, block in unassigned)[surplus_index])
        .alias("block"),
    )


def _document_fingerprint() -> Column:
    """Return a digest that identifies a document even when ids are null or duplicated."""
    return F.unhex(
        F.md5(F.to_json(F.struct("doc_id", "source", F.xxhash64("text").alias("text"))))
    )


def _shuffle_key(seed: int, epoch: Column) -> Column:
    """Return the pseudorandom sort key for a source's documents within one epoch. Callers break ties on `key`."""
    return F.xxhash64(F.lit(seed), epoch, "key")


def _collect_source_sizes(
    doc_sizes_df: DataFrame,
) -> tuple[list[str | None], list[int]]:
    rows = (
        doc_sizes_df.groupBy("source")
        .agg(F.sum("size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"Expected at most {MAX_SOURCES} sources")
    rows.sort(key=lambda row: (row.source is None, row.source))
    return [row[0] for row in rows], [row[1] for row in rows]


def _golden_ratio_point(slot: Column) -> Column:
    """Return `slot` times the golden ratio step, modulo one. Multiplies in high and low halves to avoid overflow."""
    half_bits = POINT_BITS // 2
    step_high, step_low = divmod(GOLDEN_RATIO_STEP, 1 << half_bits)
    slot_high = F.shiftright(slot, half_bits)
    slot_low = slot % (1 << half_bits)
    cross_terms = (slot_high * step_low + slot_low * step_high) % (1 << half_bits)
    return (F.shiftleft(cross_terms, half_bits) + slot_low * step_low) % (
        1 << POINT_BITS
    )


def _sample_sources(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Map each slot's point to a source via the cumulative weights, using the point's leading bits as the join key."""
    total = sum(block_counts)
    shift = POINT_BITS - len(block_counts).bit_length()
    edges = [
        (offset << POINT_BITS) // max(total, 1)
        for offset in accumulate(block_counts, initial=0)
    ]
    intervals = [
        (bucket, source, low, high)
        for source, (low, high) in enumerate(zip(edges, edges[1:]))
        if low < high
        for bucket in range(low >> shift, ((high - 1) >> shift) + 1)
    ]
    intervals_df = create_local_relation(
        spark, intervals, "cell bigint, source_no int, low bigint, high bigint"
    )
    points_df = spark.range(total).select(
        F.col("id").alias("slot"), _golden_ratio_point(F.col("id")).alias("point")
    )
    joined_df = points_df.withColumn("cell", F.shiftright("point", shift)).join(
        F.broadcast(intervals_df), "cell"
    )
    return joined_df.filter(
        F.col("point").between(F.col("low"), F.col("high") - 1)
    ).select("slot", "source_no")


def _pack_into_blocks(doc_plan_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs, truncate at its quota, and split documents at block boundaries."""
    epochs_df = (
        doc_plan_df.filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.expr("int((quota - 1) div source_size)"))),
        )
        .select("source_no", "source", "doc_id", "key", "size", "quota", "epoch")
    )
    sort_keys = ["epoch", _shuffle_key(seed, F.col("epoch")), "key"]
    cumulative_df = with_running_totals(
        epochs_df, ["source_no"], sort_keys, {"end": F.col("size")}
    )
    truncated_df = cumulative_df.withColumns(
        {"start": F.col("end") - F.col("size"), "end": F.least("end", "quota")}
    )

    block_ids = F.expr(
        f"sequence(start div {block_words:d}, (end - 1) div {block_words:d})"
    )
    block_start = F.col("block") * block_words
    chunk_start = F.greatest("start", block_start)
    chunk_end = F.least("end", block_start + block_words)
    chunks_df = truncated_df.filter(F.col("start") < F.col("end")).withColumn(
        "block", F.explode(block_ids)
    )
    return chunks_df.withColumns(
        {
            "offset": chunk_start - block_start,
            "first_word": chunk_start - F.col("start"),
            "words": chunk_end - chunk_start,
        }
    )
