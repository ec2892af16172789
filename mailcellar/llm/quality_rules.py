"""Quality filtering with two fixed rules and gradient-boosted trees over document statistics.

The trees are fitted on a bounded sample and shipped in the task closure. Documents are scored without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from mailcellar.llm.boosting import BoostingSettings, Forest, fit_forest, sigmoid
from mailcellar.llm.columns import Kernel, fields, apply_batched_udf, text_or_empty
from mailcellar.llm.examples import Examples
from mailcellar.llm.text_statistics import (
    FEATURES,
    compute_text_counts,
    build_feature_matrix,
)

# Monotonic constraints guard against label noise: a higher value can only raise (1) or only lower (-1) the score.
MONOTONIC_FEATURES = {
    "letter_share": 1,
    "distinct_word_share": 1,
    "symbol_share": -1,
    "capital_share": -1,
    "exclamation_share": -1,
    "top_word_share": -1,
    "doubled_word_share": -1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
}

_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_VERDICT_SCHEMA = (
    "".join(f"{name} bigint, " for name in _REPORTED_COUNTS)
    + "base_failed boolean, kept boolean, score double"
)


@dataclass(frozen=True)
class QualityRules:
    forest: Forest
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    @classmethod
    def fit(
        cls, examples: Examples, settings: BoostingSettings = BoostingSettings()
    ) -> "QualityRules":
        """Fit the trees. If either class is missing, every score is 0.5 and only the fixed rules reject documents."""
        constraints = np.array([MONOTONIC_FEATURES.get(name, 0) for name in FEATURES])
        return cls(
            fit_forest(examples.features, examples.is_good, constraints, settings)
        )


def evaluate_documents(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Evaluate each (``doc_id``, ``text``) row, including duplicates and null ids. Other columns are ignored.

    Returns ``doc_id``; the full-text counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed``, true if there are too few words or too many repeated words; the model's
    ``score`` from 0 to 1; and ``kept``, true if the fixed rules pass and the score is at least ``min_score``. Null or
    empty text fails, and empty input returns no rows.
    """
    return documents.select("doc_id", fields(_verdict_column(rules)))


def filter_passing(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all columns unchanged."""
    return documents.filter(_verdict_column(rules)["kept"])


def _verdict_column(rules: QualityRules) -> Column:
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        counts = compute_text_counts(texts)
        n_words = counts["n_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        scores = sigmoid(rules.forest.margins(build_feature_matrix(counts)))
        columns = {name: counts[name] for name in _REPORTED_COUNTS}
        columns |= {
            "base_failed": base_failed,
            "kept": ~base_failed & (scores >= rules.min_score),
            "score": scores,
        }
        return pa.record_batch(columns).to_struct_array()

    def apply_rules() -> Kernel:
        return evaluate_batch

    return apply_batched_udf(apply_rules, _VERDICT_SCHEMA, text_or_empty("text"))
