"""Top-k pruning: find a large account's top hits without aggregating every posting of a frequent term.

Implements MaxScore (Turtle and Flood, 1995) as a join filter. A histogram of each term's postings gives an upper
bound on its score contribution, and a threshold that at least k documents reach on one term alone. The lowest-scoring
terms are non-essential as long as their combined bounds cannot reach the threshold. Only documents with an essential
posting can be in the top k, so the postings of all others are dropped at scan time. Hits and scores are unchanged.
"""

import math
from collections import Counter
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    expr,
    floor,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from mailcellar.functions.scoring import bm25_sql, idf_sql
from mailcellar.operators.ranking import top_per_group
from mailcellar.operators.scans import (
    MAX_BROADCAST_KEYS,
    should_prefilter,
    with_prefilter_flag,
)
from mailcellar.schemas import ACCOUNT_KEY, EMAIL_KEY
from mailcellar.search.corpus import Index
from mailcellar.search.index import TERM_KEY
from mailcellar.search.patterns import build_leaf_patterns
from mailcellar.search.query import Boost, Group, Query, Text
from mailcellar.sources.scratch import materialize

# Accounts with fewer documents per requested hit gain little from pruning.
MIN_DOCS_PER_HIT = 4

_STEPS_PER_UNIT = 64
# Ranking compares scores to six decimals, so a document just below a threshold could still tie with one at it.
_MARGIN = 1e-5

Weights = Counter[tuple[str, str]]


def prune_index(index: Index, query: Query, limit: int) -> Index:
    """Return an index that preserves each account's top ``limit`` hits for the query but may omit the others.

    The index is returned unchanged unless it is large and the query is a disjunction of single terms.
    """
    weights = _term_weights(query)
    if not weights or not should_prefilter(index.postings):
        return index
    term_filters = (
        (col("field") == field) & (col("term") == term) for field, term in weights
    )
    matches = index.postings.filter(reduce(or_, term_filters))
    bounds = materialize(
        _with_score_cutoffs(
            _score_bounds(
                matches, _get_large_account_terms(index, weights, limit), limit
            )
        )
    )
    if bounds.isEmpty():
        return index
    candidates = _find_candidates(matches, bounds, limit)
    pruned_accounts = broadcast(
        bounds.selectExpr("account_id", "true AS is_pruned").distinct()
    )

    def filter_postings(postings: DataFrame) -> DataFrame:
        flagged = with_prefilter_flag(postings, candidates, EMAIL_KEY).join(
            pruned_accounts, ACCOUNT_KEY, "left"
        )
        return flagged.filter("maybe_wanted OR is_pruned IS NULL").select(
            postings.columns
        )

    return replace(index, shortlist=filter_postings)


def _term_weights(query: Query, weight: float = 1.0) -> Weights | None:
    """Return weights by (field, term), or ``None`` unless the query is a disjunction of positively weighted terms."""
    match query:
        case Boost() if 0 < weight * query.weight < math.inf:
            return _term_weights(query.query, weight * query.weight)
        case Group() if not query.must and not query.must_not:
            clause_weights = [_term_weights(clause, weight) for clause in query.should]
            return None if None in clause_weights else sum(clause_weights, Counter())
        case Text() if all(
            pattern.is_one_term for pattern in build_leaf_patterns(query)
        ):
            return Counter(
                {
                    (pattern.field, pattern.whole_terms[0]): weight
                    for pattern in build_leaf_patterns(query)
                }
            )
    return None


def _get_large_account_terms(index: Index, weights: Weights, limit: int) -> DataFrame:
    """Pair each query term with the largest accounts, capping the account count so their hits can be broadcast."""
    account_sizes = index.field_stats.filter(
        (col("field") == "body") & (col("n_docs") >= MIN_DOCS_PER_HIT * limit)
    )
    max_accounts = MAX_BROADCAST_KEYS // max(limit, len(weights), 100)
    largest_accounts = (
        account_sizes.orderBy(desc("n_docs"), "account_id")
        .limit(max_accounts)
        .select("account_id")
    )
    terms = array(
        *(struct(*map(lit, (*key, weight))) for key, weight in weights.items())
    )
    field_stats = index.field_stats.join(broadcast(largest_accounts), ACCOUNT_KEY)
    exploded = field_stats.select(
        "*", inline(terms).alias("term_field", "term", "weight")
    ).filter("field = term_field")
    return exploded.selectExpr(
        *TERM_KEY, "weight", "n_docs", "n_tokens / n_docs AS avg_len"
    )


def _score_bounds(postings: DataFrame, terms: DataFrame, limit: int) -> DataFrame:
    """Return each term's score upper bound (``ceiling``) and a ``floor`` that ``limit`` postings reach, or else 0."""
    bucket = floor(expr(bm25_sql(idf=str(_STEPS_PER_UNIT)))).alias("step")
    histogram = (
        postings.join(broadcast(terms), TERM_KEY)
        .groupBy(*terms.columns, bucket)
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*TERM_KEY).orderBy(desc("step"))
    )
    term_stats = (
        histogram.repartition("account_id")
        .withColumn("n_as_good", running_count)
        .groupBy(*terms.columns)
        .agg(
            F.sum("count").alias("df"),
            F.max("step").alias("top_step"),
            F.max(when(col("n_as_good") >= limit, col("step")).otherwise(0)).alias(
                "reached_step"
            ),
        )
    )
    return term_stats.selectExpr(
        *TERM_KEY,
        "avg_len",
        f"weight * {idf_sql()} AS idf",
        f"idf * (top_step + 1) / {_STEPS_PER_UNIT} AS ceiling",
        f"idf * reached_step / {_STEPS_PER_UNIT} AS floor",
    )


def _with_score_cutoffs(bounds: DataFrame) -> DataFrame:
    """Add ``cut``, the score below which a term's postings are non-essential, and ``slack``, their maximum total."""
    account_window = Window.partitionBy("account_id")
    preceding_window = account_window.orderBy("ceiling", "field", "term").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slack = F.max("floor").over(account_window) * (1 - _MARGIN) - _MARGIN
    cutoff = least(
        "ceiling", slack - zeroifnull(F.sum("ceiling").over(preceding_window))
    )
    return bounds.withColumns({"slack": slack, "cut": cutoff}).filter("slack > 0")


def _find_candidates(postings: DataFrame, bounds: DataFrame, limit: int) -> DataFrame:
    """Return documents whose partial score from essential postings, plus ``slack``, could reach the top ``limit``."""
    essential = (
        postings.join(broadcast(bounds), TERM_KEY)
        .withColumn("score", expr(bm25_sql()))
        .filter("score >= cut")
    )
    partial_scores = materialize(
        essential.groupBy(*EMAIL_KEY, "slack").agg(F.sum("score").alias("score"))
    )
    kth_hits = top_per_group(
        partial_scores, ACCOUNT_KEY, [desc("score")], limit
    ).filter(col("rank") == limit)
    joined = partial_scores.join(
        broadcast(kth_hits.selectExpr("account_id", "score AS to_beat")),
        ACCOUNT_KEY,
        "left",
    )
    return joined.filter(
        f"score + slack >= zeroifnull(to_beat) * (1 - {_MARGIN}) - {_MARGIN}"
    ).select(*EMAIL_KEY)
