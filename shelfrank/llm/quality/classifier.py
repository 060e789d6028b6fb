"""Train the line model on a bounded sample of labelled documents, and score all documents without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.quality.crf import LineModel, fit_line_model
from shelfrank.llm.quality.lines import FEATURES, LineFeatures, extract_line_features
from shelfrank.llm.words import (
    counts_to_offsets,
    expand_runs,
    rebatch_by_text_size,
    iter_text_slices,
)
from shelfrank.operators.ordering import sample_by_hash
from shelfrank.runtime import materialize

QUALITY_THRESHOLD = 0.5


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether an id is in the holdout set, a deterministic third of the ids reserved for model evaluation."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 6000,
    max_lines: int = 200_000,
) -> LineModel:
    """Fit the line model on documents whose `quality` in `labels` is 1 (good) or 0 (bad).

    Whole documents are sampled by a hash of the id, up to `max_documents` documents and `max_lines` lines in total.
    Labels that are null, conflicting or have no matching document are ignored.
    """
    matched_labels_df = labels.filter(F.col("quality").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    mean_labels_df = matched_labels_df.groupBy("doc_id").agg(
        F.avg("quality").alias("label")
    )
    consistent_labels_df = materialize(mean_labels_df.filter(F.col("label").isin(0, 1)))
    sampled_labels_df = sample_by_hash(
        consistent_labels_df, ["doc_id"], max_documents, consistent_labels_df.count()
    )

    texts_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    examples_df = texts_df.select(
        F.xxhash64("doc_id", "text").alias("ticket"), "label", "text"
    ).dropDuplicates(["ticket"])
    schema = "ticket bigint, label double, sizes array<bigint>, features array<float>"
    features_df = materialize(examples_df.mapInArrow(_featurize_batches, schema))

    line_counts_df = features_df.select(
        "ticket", F.size("sizes").alias("lines")
    ).filter(F.col("lines") <= max_lines)
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(F.col("lines") > 0).orderBy("ticket")
    )
    cumulative_df = (
        line_counts_df.orderBy("ticket")
        .limit(max_documents)
        .select("ticket", cumulative_lines.alias("lines"))
    )
    within_budget_df = F.broadcast(cumulative_df.filter(F.col("lines") <= max_lines))
    sample = (
        features_df.join(within_budget_df, "ticket", "left_semi")
        .toArrow()
        .sort_by("ticket")
    )

    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    sizes = pc.list_flatten(sample["sizes"]).to_numpy()
    counts = pc.list_value_length(sample["sizes"]).to_numpy()
    return fit_line_model(
        LineFeatures(features, sizes, counts), sample["label"].to_numpy()
    )


def score_quality(documents: DataFrame, model: LineModel) -> DataFrame:
    """Add or replace the columns `score` (0 to 1) and `predicted` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the full `text`, so duplicate texts get the same score. A null text is scored as an empty
    string, which is a single blank line. All rows are kept regardless of other columns, and empty input gives no rows.
    """

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [
            model.infer(extract_line_features(texts[row_slice]))[1]
            for row_slice in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    scored_df = documents.withColumn("score", score_texts("text"))
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(documents: DataFrame, model: LineModel) -> DataFrame:
    """Return the rows that `score_quality` predicts to be good, with their original columns."""
    scored_df = score_quality(
        documents.select("text", F.struct("*").alias("row")), model
    )
    return scored_df.filter(F.col("predicted") == 1).select("row.*")


def label_lines(documents: DataFrame, model: LineModel) -> DataFrame:
    """Return one row per line with `doc_id`, 0-based `line_no`, `line`, `probability` of being good and `is_good`."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            line_features = extract_line_features(batch["text"])
            row_indices, line_numbers = expand_runs(line_features.counts)
            lines = pc.split_pattern(batch["text"].fill_null(""), "\n").flatten()
            columns = [
                batch["doc_id"].take(row_indices),
                line_numbers,
                lines,
                model.infer(line_features)[0],
            ]
            yield pa.record_batch(columns, ["doc_id", "line_no", "line", "probability"])

    texts_df = documents.select(F.col("doc_id").cast("bigint"), "text")
    labelled_df = texts_df.mapInArrow(
        label_batches, "doc_id bigint, line_no bigint, line string, probability double"
    )
    return labelled_df.withColumn("is_good", F.col("probability") >= QUALITY_THRESHOLD)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        line_features = extract_line_features(batch["text"])
        offsets = counts_to_offsets(line_features.counts).astype(np.int32)
        sizes = pa.ListArray.from_arrays(offsets, line_features.sizes)
        features = pa.ListArray.from_arrays(
            offsets * len(FEATURES), line_features.features.ravel()
        )
        yield batch.drop_columns("text").append_column("sizes", sizes).append_column(
            "features", features
        )
