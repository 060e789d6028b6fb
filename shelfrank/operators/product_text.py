"""Concatenate each product's review bodies and summaries into a single document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import is_non_blank
from shelfrank.operators.cleaning import TEXT_COLUMNS
from shelfrank.operators.ordering import with_running_totals

TEXTS_PER_SEGMENT = 1000


def extract_product_texts(reviews: DataFrame) -> DataFrame:
    """Return one row per non-null `text` of each product; `part` is 0 for a review's body and 1 for its summary."""
    return reviews.select(
        "asin", "row_no", F.posexplode(F.array(*TEXT_COLUMNS)).alias("part", "text")
    ).dropna()


def build_product_documents(
    reviews: DataFrame, segment_pieces: int = TEXTS_PER_SEGMENT
) -> DataFrame:
    """Concatenate all bodies and then all summaries, space-separated, for each product with non-blank text.

    Documents are split into segments to bound row and task size for popular products. Segments are assigned
    using metadata only, and the texts are joined back just for concatenation.
    """
    texts = extract_product_texts(reviews)
    metadata = texts.select(
        "asin",
        "part",
        "row_no",
        is_non_blank(F.col("text")).cast("int").alias("has_ink"),
    )
    amounts = {"place": F.lit(1), "inked": F.col("has_ink")}
    segments = (
        with_running_totals(metadata, ["asin"], ["part", "row_no"], amounts)
        .filter(F.col("inked_total") > 0)
        .select(
            "row_no",
            "part",
            F.floor((F.col("place") - 1) / segment_pieces).cast("int").alias("segment"),
        )
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("part", "row_no", "text")))[
        "text"
    ]
    return (
        texts.join(segments, ["row_no", "part"])
        .repartition("asin", "segment")
        .groupBy("asin", "segment")
        .agg(
            F.count("*").cast("int").alias("num_pieces"),
            F.array_join(sorted_texts, " ").alias("combined_text"),
        )
    )
