"""PII detection with weak supervision (Ratner et al., 2016), using only Spark SQL expressions.

`candidates` extracts candidate spans, `labelers` defines the labeling functions that vote on them, `model` learns from
the votes without ground-truth labels, and `spans` applies the fitted model.
"""

from shelfrank.llm.pii.spans import find_personal_data, redact, spans_by_document

__all__ = ["find_personal_data", "redact", "spans_by_document"]
