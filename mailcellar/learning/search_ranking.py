"""Learn to rank search results from the emails that users opened.

The score is a weighted sum of a few signals, fitted by ridge regression on whether a candidate was opened. The
normal equations only need sums of pairwise products, which are computed in a single aggregation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    expr,
    greatest,
    lit,
    log1p,
    rint,
    unix_seconds,
)

from mailcellar.functions.scoring import bm25_sql
from mailcellar.functions.text import tokenize_without_gaps
from mailcellar.operators.ranking import top_per_group
from mailcellar.operators.skew import join_many_to_many, lookup_join
from mailcellar.schemas import EMAIL_KEY
from mailcellar.search.corpus import Index
from mailcellar.search.index import TERM_KEY, term_counts, with_ranking_inputs
from mailcellar.sources.scratch import materialize

RANKED_FIELDS = ("subject", "body", "from_name")
SIGNALS = (
    *(f"{field}_score" for field in RANKED_FIELDS),
    "coverage",
    "log_age_days",
    "not_yet_received",
    "undated",
)

# The fit is regularized towards these weights, so it falls back to the default ranking without training examples.
_DEFAULT_WEIGHTS = {"subject_score": 0.01, "body_score": 0.01}


def explode_request_terms(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct query ``term``, with its ``term_no`` and the request's ``n_terms``."""
    tokenized = requests.withColumn(
        "terms", array_distinct(tokenize_without_gaps("query_text"))
    )
    explode_sql = "posexplode(terms) AS (term_no, term)"
    return tokenized.selectExpr(
        "request_id", "account_id", "asked_at", "size(terms) AS n_terms", explode_sql
    )


def retrieve_candidates(
    index: Index, emails: DataFrame, request_terms: DataFrame
) -> DataFrame:
    """Return one row per request and document matching any of its terms, with the ``blob_id`` and ranking signals.

    ``request_terms`` is the output of ``explode_request_terms``.
    """
    postings = index.postings_in(RANKED_FIELDS)
    indexed_terms = lookup_join(
        request_terms, term_counts(postings), ["account_id", "term"]
    )
    term_stats = materialize(with_ranking_inputs(indexed_terms, index.field_stats))

    field_scores = [
        expr(f"sum(if(field = '{name}', {bm25_sql()}, 0)) AS {name}_score")
        for name in RANKED_FIELDS
    ]
    coverage = expr("size(collect_set(term_no)) / n_terms AS coverage")
    pairs = join_many_to_many(postings, term_stats, TERM_KEY, "id").groupBy(
        "request_id", "asked_at", "n_terms", *EMAIL_KEY
    )
    candidates = lookup_join(
        pairs.agg(*field_scores, coverage),
        emails.select(*EMAIL_KEY, "blob_id", "received_at"),
        EMAIL_KEY,
    )
    age_days = (unix_seconds("asked_at") - unix_seconds("received_at")) / 86400
    return candidates.withColumns(
        {
            "log_age_days": log1p(greatest(age_days, lit(0))),
            "not_yet_received": (age_days < 0).eqNullSafe(True).cast("double"),
            "undated": age_days.isNull().cast("double"),
        }
    )


def train_ranking_model(candidates: DataFrame, opened: DataFrame) -> DataFrame:
    """Fit the model and return one row with a weight per signal. ``opened`` has the opened ``blob_id`` per ``request_id``."""
    positives = (
        opened.select("request_id", "blob_id").distinct().withColumn("opened", lit(1.0))
    )
    examples = lookup_join(candidates, positives, ["request_id", "blob_id"], "left")
    products = [
        f"coalesce(sum({left} * {right}), 0)"
        for left in SIGNALS
        for right in (*SIGNALS, "opened")
    ]
    moments = np.array(examples.selectExpr(*products).first()).reshape(len(SIGNALS), -1)
    prior_weights = np.array([_DEFAULT_WEIGHTS.get(signal, 0.0) for signal in SIGNALS])
    weights = np.linalg.solve(
        moments[:, :-1] + np.eye(len(SIGNALS)), moments[:, -1] + prior_weights
    )
    return candidates.sparkSession.createDataFrame(
        pa.table(dict(zip(SIGNALS, weights[:, None])))
    )


def rank_candidates(
    candidates: DataFrame, model: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` candidates per request, with their ``rank`` and ``score``."""
    weights = model.first()
    score = sum(col(signal) * weights[signal] for signal in SIGNALS)
    scored = candidates.withColumn("score", rint(score * 1e9) / 1e9)
    return top_per_group(scored, ["request_id"], [desc("score"), "id"], limit)
