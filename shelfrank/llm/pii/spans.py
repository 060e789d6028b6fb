"""Classification and redaction of candidate PII spans."""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.lists import evaluate_once, prefix_scan
from shelfrank.llm.pii import labelers
from shelfrank.llm.pii.candidates import PII_TYPES, find_candidate_spans, text_key
from shelfrank.llm.pii.model import SpanModel, fit_span_model
from shelfrank.runtime import materialize

# A fixed-width encoding allows random access by code point offset, without scanning the text from the start.
FIXED_WIDTH, CODE_POINT_BYTES = "UTF-32", 4


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None
) -> tuple[DataFrame, SpanModel]:
    """Return the PII spans in each row's full `text` and the model, which is fitted on all candidates if not provided.

    Each span has `doc_id`, `text_key`, `kind`, `start` and `end` (0-based code point offsets, end exclusive),
    `probability` and `checked` (whether a validator accepted it). Email addresses, IP addresses, card numbers and
    international phone numbers are decided by their validators alone. The classifier adds spans of the other types,
    which may overlap the validated ones.

    A null or empty text has no spans. A null id is treated as a regular id, and duplicate rows yield one set of spans.
    Other columns are ignored, and empty input gives no spans.
    """
    votes = labelers.labeler_votes()
    span_features = labelers.span_feature_columns() | {
        f"is_{pii_type.name}": (F.col("kind") == pii_type.name).cast("int")
        for pii_type in PII_TYPES
    }
    features_df = materialize(
        find_candidate_spans(documents)
        .withColumns(votes | span_features)
        .drop("value", "before", "after")
    )
    model = model or fit_span_model(features_df, list(votes), list(span_features))
    scored_df = features_df.withColumn("probability", model.probability())
    accepted_df = scored_df.filter(F.coalesce("check", F.col("probability") > 0.5))
    output_cols = ["doc_id", "text_key", "kind", "start", "end", "probability"]
    return (
        accepted_df.select(*output_cols, F.col("check").isNotNull().alias("checked")),
        model,
    )


def spans_by_document(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Add or replace a `spans` array column on every row of `documents`, ordered by PII type and then start offset.

    Each span has `kind`, `start`, `end` and `checked`. Classifier spans contained in a validated span are dropped.
    """
    type_rank = F.array_position(
        F.array(*[F.lit(pii_type.name) for pii_type in PII_TYPES]), F.col("kind")
    )
    max_validated_end = F.expr(
        "max(if(checked, end, 0)) OVER (PARTITION BY doc_id, text_key ORDER BY start RANGE UNBOUNDED PRECEDING)"
    )
    filtered_df = spans.withColumn("covered_until", max_validated_end).filter(
        "checked OR end > covered_until"
    )
    ranked_span = F.struct(
        type_rank.alias("rank"),
        F.struct("kind", "start", "end", "checked").alias("span"),
    )
    span_arrays_df = filtered_df.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(ranked_span))["span"].alias("spans")
    )

    join_key = F.struct("doc_id", "text_key").alias("key")
    keyed_df = documents.select(
        F.struct("doc_id", text_key().alias("text_key")).alias("key"),
        F.struct("*").alias("row"),
    )
    joined_df = keyed_df.join(
        span_arrays_df.select(join_key, "spans").hint("merge"), "key", "left"
    )
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in documents.drop("spans").columns
    ]
    return joined_df.select(
        *passthrough_cols, F.coalesce("spans", F.array()).alias("spans")
    )


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in `documents` with its PII type in brackets. Overlapping spans are merged into one mask."""
    with_spans_df = spans_by_document(
        documents.select("doc_id", "text", F.struct("*").alias("original")), spans
    )
    masked_text = F.when(
        F.size("spans") > 0, _mask_spans(F.col("text"), F.col("spans"))
    ).otherwise(F.col("text"))
    return with_spans_df.select(
        F.col("original").withField("text", masked_text).alias("row")
    ).select("row.*")


def _mask_spans(text: Column, spans: Column) -> Column:
    def to_sort_key(span: Column) -> Column:
        return F.struct(
            *[span[field].alias(field) for field in ("start", "end", "kind")]
        )

    sorted_spans = F.sort_array(F.transform(spans, to_sort_key))
    running_max_end = prefix_scan(
        sorted_spans["end"], lambda left, right: F.greatest(left, right)
    )

    def mask_text(encoded_text: Column) -> Column:
        def mask_segment(span: Column, start: Column) -> Column:
            """Return the text from `start` up to `span`, plus its mask. The trailing null span yields the remainder."""
            length = F.coalesce(span["start"], F.length(text)) - start
            unmasked_bytes = F.substr(
                encoded_text, CODE_POINT_BYTES * start + 1, CODE_POINT_BYTES * length
            )
            # Decoding strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
            decoded = F.decode(
                F.concat(F.lit(codecs.BOM_UTF32_BE), unmasked_bytes), FIXED_WIDTH
            )
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(length >= 0, F.concat_ws("", decoded, label))

        return F.array_join(
            F.zip_with(sorted_spans, F.array_prepend(running_max_end, 0), mask_segment),
            "",
        )

    return evaluate_once(F.encode(text, FIXED_WIDTH), mask_text)
