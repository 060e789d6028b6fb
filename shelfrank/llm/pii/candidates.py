"""PII type definitions and candidate span extraction."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from `value`."""
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"),
    )


def _is_valid_card_number(value: Column) -> Column:
    """Return whether `value` has 16 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = extract_digits(value)
    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)


@dataclass(frozen=True)
class PiiType:
    """A PII type whose candidates are the leftmost, non-overlapping matches of `pattern`.

    Only texts that pass the prefilter named by `hint` are searched. Candidates that pass the `check` validator are
    always treated as PII, regardless of the labeler votes.
    """

    name: str
    pattern: str
    hint: str
    check: Callable[[Column], Column] | None = None


# Quantifiers are possessive, and matches start only at the beginning of a character run or at the end of the previous
# match. This does not change the results, but keeps matching linear and avoids stack overflows on very long runs.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at_sign",
        lambda value: value.isNotNull(),
    ),
    PiiType("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "digit", _is_valid_ipv4),
    PiiType("card", r"[0-9](?:[ -]?[0-9])++", "digit", _is_valid_card_number),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "digit",
        lambda value: F.length(extract_digits(value)).between(8, 15),
    ),
    PiiType(
        "localphone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "digit",
    ),
    PiiType("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "digit"),
    PiiType(
        "account",
        r"\b(?:[0-9]{4}(?:[ -]?[0-9]{4}){3}|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
        "digit",
    ),
    PiiType(
        "secret",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        "digit",
    ),
    PiiType("address", r"(?<![0-9.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}", "digit"),
    PiiType("name", r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++)++", "anything"),
)
VALIDATED_PII_TYPES = tuple(pii_type.name for pii_type in PII_TYPES if pii_type.check)


def text_key() -> Column:
    """Return a hash of `text` that distinguishes different texts with the same id."""
    return F.xxhash64("text")


def find_candidate_spans(documents: DataFrame) -> DataFrame:
    """Return one row per candidate: `doc_id`, `text_key`, `kind`, `start`, `end`, `value`, `before`, `after`, `check`.

    Offsets are 0-based code point positions, and `end` is exclusive. They are computed as running sums of match and
    gap lengths, so only matches are shuffled, never full texts. `before` and `after` hold the surrounding context.
    `check` is the validation result, or null for PII types without a validator.
    """
    text = F.col("text")
    prefilters = {
        "at_sign": text.contains("@"),
        "digit": text.rlike("[0-9]"),
        "anything": text.isNotNull(),
    }
    # Pass the prefilters through a generator expression so that each is evaluated only once per text.
    prefilter_struct = F.struct(
        *[prefilter.alias(name) for name, prefilter in prefilters.items()]
    )
    flagged_df = documents.select("doc_id", text, F.inline(F.array(prefilter_struct)))
    extractions = [
        F.struct(
            F.lit(pii_type.name).alias("kind"),
            F.lit(pii_type.pattern).alias("pattern"),
            F.when(
                F.col(pii_type.hint),
                F.regexp_extract_all(text, F.lit(pii_type.pattern), 0),
            ).alias("values"),
        )
        for pii_type in PII_TYPES
    ]
    extracted_df = flagged_df.select(
        "doc_id", text, F.inline(F.array(*extractions))
    ).filter(F.size("values") > 0)

    def summarize_gap(gap: Column) -> Column:
        head = F.left(gap, F.lit(CONTEXT_CHARS))
        tail = F.right(gap, F.lit(CONTEXT_CHARS))
        return F.struct(
            F.length(gap).alias("length"), head.alias("head"), tail.alias("tail")
        )

    gaps = F.struct(
        text_key().alias("text_key"),
        F.transform(F.split(text, F.col("pattern")), summarize_gap).alias("gaps"),
    )
    with_gaps_df = extracted_df.select(
        "doc_id", "kind", "values", F.inline(F.array(gaps))
    )
    gaps_before, gaps_after = (
        F.slice("gaps", start, F.size("values")) for start in (1, 2)
    )
    values_with_gaps = F.arrays_zip(
        "values", gaps_before.alias("earlier"), gaps_after.alias("later")
    )
    matches_df = with_gaps_df.select(
        "doc_id",
        "text_key",
        "kind",
        F.posexplode(values_with_gaps).alias("number", "match"),
    ).select(
        "doc_id",
        "text_key",
        "kind",
        "number",
        F.col("match.values").alias("value"),
        F.col("match.earlier.length").alias("gap"),
        F.col("match.earlier.tail").alias("before"),
        F.col("match.later.head").alias("after"),
    )

    value = F.col("value")
    match_window = Window.partitionBy("doc_id", "text_key", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length(value)).over(match_window)
    before = F.right(
        F.concat(F.lag(value, 1, "").over(match_window), F.col("before")),
        F.lit(CONTEXT_CHARS),
    )
    is_valid = F.coalesce(
        *[
            F.when(F.col("kind") == pii_type.name, pii_type.check(value))
            for pii_type in PII_TYPES
            if pii_type.check
        ]
    )
    spans_df = matches_df.distinct().withColumns({"end": end, "before": before})
    return spans_df.withColumns(
        {"start": F.col("end") - F.length(value), "check": is_valid}
    ).drop("number", "gap")
