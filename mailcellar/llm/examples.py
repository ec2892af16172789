"""Bounded sampling of labelled documents for training the quality models."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from mailcellar.llm.text_statistics import FEATURES, text_feature_vector
from mailcellar.sources.scratch import materialize

MAX_EXAMPLES = 20_000


class Examples(NamedTuple):
    features: np.ndarray
    is_good: np.ndarray


def is_held_out() -> Column:
    """True for about a third of ``doc_id`` values, whose labels are held out for model evaluation. Never null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def sample_labelled_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Examples:
    """Collect features and labels for up to ``max_examples`` documents with a ``quality`` of 0 or 1 in ``labels_df``.

    Invalid, null and conflicting labels are dropped, as are labels with no matching document. Examples are
    deduplicated by ``doc_id``.
    """
    valid_df = labels_df.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    matched_df = consistent_df.join(
        docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_df = bounded_sample(matched_df, ["doc_id"], max_examples)
    rows = (
        extract_sample_features(docs_df, sample_df)
        .join(sample_df, "doc_id")
        .select("features", "quality")
        .collect()
    )
    matrix = np.array(sorted([*row.features, row.quality] for row in rows)).reshape(
        -1, len(FEATURES) + 1
    )
    return Examples(matrix[:, :-1], matrix[:, -1] == 1)


def bounded_sample(df: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by key hash, independently of partitioning. Keys must be unique."""
    df = materialize(df)
    hash_fraction = xxhash64(*keys) / 2.0**64 + 0.5
    # Pre-filter so the number of rows reaching the final top-k does not grow with the number of tasks.
    candidates_df = df.filter(
        hash_fraction <= (2 * max_rows + 100) / max(df.count(), 1)
    )
    return materialize(candidates_df.orderBy(hash_fraction, *keys).limit(max_rows))


def extract_sample_features(docs_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Return one row of ``features`` per ``doc_id`` in a bounded sample, without shuffling any text."""
    sampled_docs_df = docs_df.select("doc_id", "text").join(
        broadcast(sample_df.select("doc_id")), "doc_id", "left_semi"
    )
    features_df = sampled_docs_df.select(
        "doc_id", text_feature_vector("text").alias("features")
    )
    return features_df.groupBy("doc_id").agg(F.min("features").alias("features"))
