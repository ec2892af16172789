"""Topic clustering across all accounts: spherical k-means over hashed TF-IDF vectors of the subject and body."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    unwrap_udt,
)

from mailcellar.functions.text import SUBJECT_AND_BODY, tokenize_without_gaps
from mailcellar.operators.ranking import top_per_group
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import union_by_name
from mailcellar.schemas import EMAIL_KEY
from mailcellar.sources.scratch import materialize

N_DIMENSIONS = 1 << 15
TOLERANCE = 1e-3

_N_TOP_TERMS = 10
_MAX_INT = 2**31 - 1

# Prevents a zero vector when a document's terms all hash to dimensions that occur in every document.
_MIN_WEIGHT = 1e-9

# Appended to each document's terms to count documents. It cannot clash with real terms, which are never empty.
_DOCUMENT_SENTINEL = ""


class Topics(NamedTuple):
    """``documents`` has each document's ``n_terms`` and ``topic``; ``summary`` has each topic's size and top terms."""

    documents: DataFrame
    summary: DataFrame


def find_topics(
    docs: DataFrame,
    n_topics: int = 12,
    n_dimensions: int = N_DIMENSIONS,
    tolerance: float = TOLERANCE,
    max_iter: int | None = None,
    seed: int = 0,
) -> Topics:
    """Cluster documents into topics. A document gets no topic if all its terms occur in every document (zero IDF).

    Terms are hashed into ``n_dimensions`` buckets, which bounds the centroid size; increase it for a large vocabulary,
    since hash collisions merge terms. Training stops once no centroid moves by more than ``tolerance`` in cosine
    distance, or after ``max_iter`` iterations if set.
    """
    doc_terms = materialize(_count_terms(docs, n_dimensions))
    n_docs = doc_terms.count()
    frequencies = _document_frequencies(doc_terms, n_dimensions)
    n_universal = (
        _count_universal_terms(doc_terms, n_docs) if frequencies.max() == n_docs else 0
    )
    has_weight = col("n_terms") > n_universal

    idf = np.log(max(n_docs, 1) / np.maximum(frequencies, 1)) + _MIN_WEIGHT
    k_means = KMeans(
        k=n_topics,
        tol=tolerance,
        maxIter=max_iter or _MAX_INT,
        seed=seed,
        distanceMeasure="cosine",
    )
    clustered = _cluster(doc_terms.filter(has_weight), idf, k_means)
    assignments = union_by_name(clustered, doc_terms.filter(~has_weight)).select(
        *EMAIL_KEY, "n_terms", "topic"
    )
    return Topics(assignments, _summarize(clustered))


def _count_terms(docs: DataFrame, n_dimensions: int) -> DataFrame:
    """Return each document's distinct ``terms``, their count ``n_terms``, and the hashed term frequency vector ``counts``."""
    tokenized = docs.select(
        *EMAIL_KEY, tokenize_without_gaps(SUBJECT_AND_BODY).alias("terms")
    )
    hashed = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=n_dimensions
    ).transform(tokenized)
    return hashed.withColumn("terms", array_distinct("terms")).withColumn(
        "n_terms", size("terms").cast("bigint")
    )


def _document_frequencies(doc_terms: DataFrame, n_dimensions: int) -> np.ndarray:
    """Return the number of documents that have a term in each hashed dimension."""
    dimensions = doc_terms.select(
        explode(unwrap_udt("counts")["indices"]).alias("dimension")
    )
    counts = dimensions.groupBy("dimension").count().toArrow()
    return np.bincount(
        counts["dimension"].to_numpy(),
        counts["count"].to_numpy(),
        minlength=n_dimensions,
    )


def _count_universal_terms(doc_terms: DataFrame, n_docs: int) -> int:
    frequencies = (
        doc_terms.select(explode("terms").alias("term")).groupBy("term").count()
    )
    return frequencies.filter(col("count") == n_docs).count()


def _cluster(doc_terms: DataFrame, idf: np.ndarray, k_means: KMeans) -> DataFrame:
    if doc_terms.isEmpty():
        return doc_terms.withColumn("topic", lit(0))
    vectors = ElementwiseProduct(
        scalingVec=idf, inputCol="counts", outputCol="features"
    ).transform(doc_terms)
    return k_means.setPredictionCol("topic").fit(vectors).transform(vectors)


def _summarize(clustered: DataFrame) -> DataFrame:
    """Return each topic's size and top terms, ranked by how overrepresented they are relative to the whole corpus."""
    topic_terms = clustered.select(
        "topic", explode(array_append("terms", _DOCUMENT_SENTINEL)).alias("term")
    )
    counts = materialize(
        topic_terms.groupBy("topic", "term").agg(count("*").alias("n_docs"))
    )
    totals = counts.groupBy("term").agg(F.sum("n_docs").alias("df"))
    shares = lookup_join(counts, totals, ["term"]).withColumn(
        "share", expr("n_docs / df")
    )
    sizes = shares.filter(col("term") == _DOCUMENT_SENTINEL).selectExpr(
        "topic", "n_docs AS size", "share AS usual_share"
    )
    term_stats = lookup_join(
        shares.filter(col("term") != _DOCUMENT_SENTINEL), sizes, ["topic"]
    )
    score = expr("n_docs * ln(share / usual_share)")
    top_terms = top_per_group(
        term_stats, ["topic"], [score.desc(), "term"], _N_TOP_TERMS
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    return top_terms.groupBy("topic", "size").agg(sorted_terms.alias("leading_terms"))
