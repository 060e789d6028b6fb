"""Column expressions for review text.

Cleaning and word counting run as vectorized Arrow UDFs. Arrow's regex engine runs in linear time on any input and is
several times faster than the JVM's, which matters because text makes up most of the input data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.tokens import WHITESPACE, cleaned_texts, word_counts


def clean_text(text: Column | str) -> Column:
    """Lowercase text and remove URLs, email addresses, HTML tags and special characters. Null becomes empty."""
    return F.arrow_udf(cleaned_texts, "string")(text)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words. Return null for null input."""
    return F.arrow_udf(word_counts, "int")(text)


def is_non_blank(text: Column) -> Column:
    """Check whether a text contains a non-whitespace character. Return false for null input."""
    return F.coalesce(text.rlike(f"[^{WHITESPACE}]"), F.lit(False))


def fingerprint(*text_cols: str) -> Column:
    """Hash text columns with SHA-256 to avoid shuffling the full text. Null and empty strings hash differently."""
    lengths = [
        F.coalesce(F.octet_length(text_col), F.lit(-1)).cast("string")
        for text_col in text_cols
    ]
    return F.unhex(F.sha2(F.concat_ws(":", *lengths, *text_cols), 256))


def named(name: str) -> Column:
    """Reference a column by its literal name, quoting it so that dots and backticks are not interpreted."""
    return F.col(f"`{name.replace('`', '``')}`")
