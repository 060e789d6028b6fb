"""Noisy labeling functions that vote on a candidate span: 1 for PII, -1 for non-PII, 0 to abstain.

Regex labelers check the span's format, gazetteer labelers look it up in lists, and context labelers check nearby text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alice Ana Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma Francisco Hans
    Isabel Jacques James Jane Jean Jennifer Jessica John José Juan Julia Karen Klaus Laura Linda Luis Manuel Maria Marie
    Mary Michael Michel Monika Nicolas Patricia Paul Peter Petra Pierre Richard Robert Sabine Sarah Sophie Stefan Susan
    Thomas Ursula William Wolfgang
""".split()
STREET_WORDS = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way".split()
# Capitalized words that typically start a sentence or appear in place and organization names.
NON_NAME_WORDS = """
    And Bank Center City Company Das Der Die El For In Inc Institute La Las Le Les License Los Ltd New North Of Public
    River School South The This United University
""".split()
# Prefixes of API keys, card numbers and bank account numbers, as published by their issuers.
API_KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()
ISSUER_PREFIXES = "34 37 4 51 52 53 54 55 6011 65 AT BE CH DE ES FR GB IT NL".split()
CALLING_CODES = "1 31 33 34 39 41 44 49 52 55 61 81 86 91".split()
TOP_LEVEL_DOMAINS = "com de edu es fr gov io net org uk".split()
ROLE_MAILBOXES = (
    "admin contact info no-reply noreply postmaster sales support webmaster".split()
)


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


COMMON_FORMAT_PATTERNS = {
    "email": r"^[A-Za-z]++[._-]?[A-Za-z0-9]*+@",
    "ip": r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
    "card": r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
    "phone": r"^\+[0-9]{1,3}[ (.-]",
    "localphone": r"^\(?[2-9][0-9]{2}(?:\) ?|[.-])[2-9][0-9]{2}[.-][0-9]{4}$",
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "account": r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
    "secret": r"^(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_]{32,}+$",
}
KNOWN_PII_PATTERNS = {
    "email": rf"\.{_regex_alternation(TOP_LEVEL_DOMAINS)}$",
    "card": rf"^{_regex_alternation(ISSUER_PREFIXES)}.{{12}}",
    "phone": rf"^\+{_regex_alternation(CALLING_CODES)}",
    "account": f"^{_regex_alternation(ISSUER_PREFIXES)}",
    "secret": f"^{_regex_alternation(API_KEY_PREFIXES)}",
    "address": rf" {_regex_alternation(STREET_WORDS)}\b",
    "name": f"(?:^| ){_regex_alternation(GIVEN_NAMES)} ",
}
KNOWN_NON_PII_PATTERNS = {
    "email": f"(?i)^{_regex_alternation(ROLE_MAILBOXES)}@",
    "ip": r"^(?:0|10|127|192\.168|255)\.",
    "localphone": r"^\(?8(?:00|55|66|77|88)",
    "name": f"(?:^| ){_regex_alternation(NON_NAME_WORDS + STREET_WORDS)}(?: |$)",
}
_PHONE_CONTEXT_PATTERN = (
    r"(?i)\b(?:call|cell|fax|mobile|phone|tel|telephone)\b[^\n]{0,15}\z"
)
_PAYMENT_CONTEXT_PATTERN = r"(?i)\b(?:account|card|iban|mastercard|visa)\b[^\n]{0,15}\z"
CONTEXT_PATTERNS = {
    "email": r"(?i)\b(?:contact|e-?mail|mailto|reach|write)\b[^\n]{0,15}\z",
    "ip": r"(?i)\b(?:address|client|host|ip|login)\b[^\n]{0,15}\z",
    "card": _PAYMENT_CONTEXT_PATTERN,
    "phone": _PHONE_CONTEXT_PATTERN,
    "localphone": _PHONE_CONTEXT_PATTERN,
    "ssn": r"(?i)\b(?:social security|ssn)\b[^\n]{0,15}\z",
    "account": _PAYMENT_CONTEXT_PATTERN,
    "secret": r"(?i)(?:bearer|key|password|secret|token)\W{1,6}\z",
    "address": r"(?i)\b(?:address|deliver to|lives? at|ship to)\b[^\n]{0,6}\z",
    "name": r"(?:\b(?:Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.?|(?i:name is|name:|regards,|signed by))\s\z",
}
NEGATIVE_CONTEXT_PATTERN = r"(?i)\b(?:build|checksum|commit|invoice|isbn|md5|order|part|serial|sha[0-9]*|sku|tracking|version)\b[^\n]{0,10}\z"
# Matches a single repeated digit, a repeated word, or obvious placeholder text.
PLACEHOLDER_PATTERN = (
    r"^\W*+([0-9])(?:\W*+\1)++$|^(\p{L}++) \2\b|(?i:xxxx|placeholder|lorem ipsum)"
)


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote as an expression over the output of `find_candidate_spans`."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    is_embedded = before.rlike(r"[\p{L}0-9/_]\z") | after.rlike(r"^[\p{L}0-9/_]")
    return {
        "regex_check": _vote_if(F.col("check"), 1) + _vote_if(~F.col("check"), -1),
        "regex_form": _vote_if(_matches_by_pii_type(value, COMMON_FORMAT_PATTERNS), 1),
        "regex_placeholder": _vote_if(value.rlike(PLACEHOLDER_PATTERN), -1),
        "gazetteer_personal": _vote_if(
            _matches_by_pii_type(value, KNOWN_PII_PATTERNS), 1
        ),
        "gazetteer_impersonal": _vote_if(
            _matches_by_pii_type(value, KNOWN_NON_PII_PATTERNS), -1
        ),
        "context_cue": _vote_if(_matches_by_pii_type(before, CONTEXT_PATTERNS), 1),
        "context_counter_cue": _vote_if(before.rlike(NEGATIVE_CONTEXT_PATTERN), -1),
        "context_embedded": _vote_if(is_embedded, -1),
    }


def span_feature_columns() -> dict[str, Column]:
    """Return binary span features that let the classifier generalize beyond the labeler votes."""
    value = F.col("value")
    features = {
        "is_short": F.length(value) < 8,
        "is_long": F.length(value) > 48,
        "has_space": value.contains(" "),
        "is_introduced": F.col("before").rlike(r"""[:=] ?["']?\z"""),
        "starts_sentence": F.col("before").rlike(r"(?:^|\n|[.!?] )\z"),
    }
    return {name: condition.cast("int") for name, condition in features.items()}


def _vote_if(condition: Column, vote: int) -> Column:
    return F.when(condition, vote).otherwise(0)


def _matches_by_pii_type(text: Column, patterns: Mapping[str, str]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("kind") == pii_type, text.rlike(pattern))
            for pii_type, pattern in patterns.items()
        ]
    )
