"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

`lines` extracts line features, `crf` implements the model, and `classifier` trains and applies it on Spark.
"""

from shelfrank.llm.quality.classifier import (
    drop_low_quality,
    fit_quality_model,
    is_held_out,
    label_lines,
    score_quality,
)
from shelfrank.llm.quality.crf import LineModel

__all__ = [
    "LineModel",
    "drop_low_quality",
    "fit_quality_model",
    "is_held_out",
    "label_lines",
    "score_quality",
]
