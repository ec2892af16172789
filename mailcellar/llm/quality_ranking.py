"""A quality classifier trained on pairwise preferences and thresholded at a corpus-wide quantile.

In the Bradley-Terry model (1952), the probability that one document is preferred to another is the sigmoid of the
difference of their strengths. Strength is linear in the text features, so it is fitted by minimizing the logistic loss
on feature differences. Strengths only rank documents; the quantile sets the acceptance threshold.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, explode, floor, struct

from mailcellar.llm.boosting import sigmoid
from mailcellar.llm.columns import (
    Kernel,
    apply_batched_udf,
    sizes_to_offsets,
    text_or_empty,
)
from mailcellar.llm.examples import (
    MAX_EXAMPLES,
    Examples,
    bounded_sample,
    extract_sample_features,
)
from mailcellar.llm.text_statistics import (
    FEATURES,
    compute_text_counts,
    build_feature_matrix,
)
from mailcellar.sources.scratch import materialize

# Each feature is encoded piecewise linearly with knots at these training quantiles, so its effect can be nonlinear.
_KNOT_QUANTILES = (0.0, 0.02, 0.1, 0.5, 0.9, 0.98, 1.0)
_L2_PENALTY = 1e-5
_RIVALS_PER_EXAMPLE = 2

# Number of histogram bins per pass of the quantile search. Each pass narrows the range to one bin.
_CELLS_PER_PASS = 16_384


@dataclass(frozen=True)
class Ranker:
    """A fitted Bradley-Terry model. All strengths are 0 if there were no training pairs.

    ``bad_share`` is the fraction of bad examples, if the model was trained from labels.
    """

    knots: np.ndarray
    weights: np.ndarray
    bad_share: float | None = None

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return (_ramp_features(features, self.knots) * self.weights).sum(axis=1)


def train_ranker_from_labels(examples: Examples) -> Ranker:
    """Train a ranker by pairing each example with a few of the opposite class, preferring the good one."""
    good_indices = np.flatnonzero(examples.is_good)
    bad_indices = np.flatnonzero(~examples.is_good)
    n_pairs = (
        _RIVALS_PER_EXAMPLE * max(len(good_indices), len(bad_indices))
        if len(good_indices) and len(bad_indices)
        else 0
    )
    loser_indices = np.random.default_rng(0).permutation(
        np.resize(bad_indices, n_pairs)
    )
    ranker = _fit(examples.features, np.resize(good_indices, n_pairs), loser_indices)
    return replace(
        ranker, bad_share=len(bad_indices) / len(examples.is_good) if n_pairs else 0.0
    )


def train_ranker_from_preferences(
    documents: DataFrame, pairs: DataFrame, max_pairs: int = MAX_EXAMPLES
) -> Ranker:
    """Train a ranker on a sample of distinct (``winner_id``, ``loser_id``) pairs, skipping null or unknown ids."""
    id_columns = ["winner_id", "loser_id"]
    sampled_pairs = bounded_sample(
        pairs.select(*id_columns).dropna().distinct(), id_columns, max_pairs
    )
    feature_rows = sorted(
        extract_sample_features(
            documents, sampled_pairs.select(explode(array(*id_columns)).alias("doc_id"))
        ).collect()
    )
    index_by_id = {row.doc_id: index for index, row in enumerate(feature_rows)}
    index_pairs = sorted(
        (index_by_id[a], index_by_id[b])
        for a, b in sampled_pairs.collect()
        if a in index_by_id and b in index_by_id
    )
    features = np.array([row.features for row in feature_rows]).reshape(
        -1, len(FEATURES)
    )
    return _fit(features, *np.array(index_pairs, int).reshape(-1, 2).T)


def classify_documents(
    documents: DataFrame, ranker: Ranker, quantile: float | None = None
) -> DataFrame:
    """Classify each (``doc_id``, ``text``) row, including duplicates and null ids. Other columns are ignored.

    Returns ``doc_id``; ``strength``, computed on the untruncated text; ``score``, the probability that the document is
    preferred to one at the threshold; and ``predicted``, 1 if the score is at least 0.5. The threshold is an exact
    quantile of all strengths, by default the ranker's ``bad_share``. Ties at the threshold are all accepted. Null text
    is scored as empty text, and empty input returns no rows.
    """
    scored = materialize(
        documents.select("doc_id", _predict_strength(ranker).alias("strength"))
    )
    score = 1 / (1 + exp(_find_threshold(scored, ranker, quantile) - col("strength")))
    return scored.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "strength",
    )


def filter_accepted(
    documents: DataFrame, ranker: Ranker, quantile: float | None = None
) -> DataFrame:
    """Return the rows that ``classify_documents`` accepts, unchanged.

    Each row is scored once and materialized, but never shuffled.
    """
    scored = materialize(
        documents.select(
            struct("*").alias("row"), _predict_strength(ranker).alias("strength")
        )
    )
    return scored.filter(
        col("strength") >= _find_threshold(scored, ranker, quantile)
    ).select("row.*")


def _fit(
    features: np.ndarray, winner_indices: np.ndarray, loser_indices: np.ndarray
) -> Ranker:
    """Fit a ranker on preference pairs given as row indices into the feature matrix."""
    knot_samples = features if len(features) else np.zeros((1, len(FEATURES)))
    knots = np.quantile(knot_samples, _KNOT_QUANTILES, axis=0)
    ramps = _ramp_features(features, knots)
    return Ranker(
        knots, _minimize_logistic_loss(ramps[winner_indices] - ramps[loser_indices])
    )


def _predict_strength(ranker: Ranker) -> Column:
    def rank_texts() -> Kernel:
        return lambda texts: ranker.strengths(
            build_feature_matrix(compute_text_counts(texts))
        )

    return apply_batched_udf(rank_texts, "double", text_or_empty("text"))


def _find_threshold(scored: DataFrame, ranker: Ranker, quantile: float | None) -> float:
    """Find the midpoint between the strength at the quantile and the next lower one by histogram refinement."""
    quantile = ranker.bad_share if quantile is None else quantile
    if quantile is None or not 0 <= quantile <= 1:
        raise ValueError("a quantile between 0 and 1 is needed")
    strength = col("strength")
    aggregates = (F.min("strength"), F.max("strength"), count("*"))
    low, high, n_documents = scored.agg(*aggregates).first()
    n_below = math.floor(round(quantile * n_documents, 6))
    next_lower = low
    if n_below == n_documents:
        return (high or 0.0) + 1
    while low < high:
        bin_id = floor((strength - low) / (high - low) * _CELLS_PER_PASS)
        histogram = (
            scored.filter(strength.between(low, high)).groupBy(bin_id).agg(*aggregates)
        )
        _, lows, highs, counts = zip(*sorted(histogram.collect()))
        target_bin = (
            np.searchsorted(sizes_to_offsets(counts), n_below, side="right") - 1
        )
        n_below -= sum(counts[:target_bin])
        low = lows[target_bin]
        high = highs[target_bin]
        next_lower = highs[target_bin - 1] if target_bin else next_lower
    return (next_lower + low) / 2


def _ramp_features(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand each feature into one clipped linear ramp per knot interval, scaled by the feature's full range."""
    ramps = np.clip(features[:, None, :], knots[:-1], knots[1:]) - knots[:-1]
    return (ramps / np.maximum(knots[-1] - knots[0], 1e-12)).reshape(
        len(features), knots[1:].size
    )


def _minimize_logistic_loss(differences: np.ndarray) -> np.ndarray:
    """Minimize the mean of ``-log sigmoid(difference @ weights)`` plus an L2 penalty, using Newton's method."""
    n_pairs = max(len(differences), 1)
    identity = np.eye(differences.shape[1])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum() / n_pairs
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(len(identity))
    while True:
        error_probs = sigmoid(-(differences @ weights))
        gradient = _L2_PENALTY * weights - error_probs @ differences / n_pairs
        hessian = (
            _L2_PENALTY * identity
            + (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / n_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-12:
            return weights
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
