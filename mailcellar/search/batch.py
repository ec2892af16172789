"""Execute a batch of searches in a single pass over the index.

Candidate postings for all searches are materialized first, then joined to the search spans to score each pattern
in each document. A single aggregation turns those scores into hits, regardless of group nesting depth.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from mailcellar.functions.phrases import (
    count_near_phrases,
    count_phrases,
    shift_positions,
)
from mailcellar.functions.scoring import bm25_sql
from mailcellar.operators.scans import prefilter_by_keys, with_columns_evaluated_once
from mailcellar.operators.skew import join_many_to_many, lookup_join
from mailcellar.search.corpus import Index
from mailcellar.search.index import (
    FIELD_KEY,
    TERM_KEY,
    term_counts,
    with_ranking_inputs,
)
from mailcellar.search.spans import RANGE_PREFIX_LENGTH_SQL, PreparedSearches
from mailcellar.sources.scratch import materialize

_HIT_KEY = ["search_id", "account_id", "id"]
_LOOKUP_KEY = [*FIELD_KEY, "key"]

# Spans are equi-joined to postings. For a range or prefix, the join key is the one- or two-character common prefix of
# its terms. If there is none, it gets one key per leading character covered, with all non-ASCII ones sharing a key.
_START_KEYS = (
    "'0:' || least(ascii(term), 128)",
    "'1:' || left(term, 1)",
    "'2:' || left(term, 2)",
)
_SPAN_KEYS = f"""CASE {RANGE_PREFIX_LENGTH_SQL}
    WHEN 2 THEN array('2:' || left(low, 2))
    WHEN 1 THEN array('1:' || left(low, 1))
    WHEN 0 THEN transform(sequence(least(ascii(low), 128), least(ascii(high), 128)), initial -> '0:' || initial)
    ELSE array(low) END"""


def find_batch_hits(index: Index, searches: PreparedSearches) -> DataFrame:
    """Return all hits for each search, with columns ``search_id``, ``account_id``, ``id`` and ``score``."""
    postings = _prefilter_postings(index.postings, searches)
    spans_with_term = searches.spans.withColumn(
        "term", expr("if(high IS NULL, low, NULL)")
    )
    counts = term_counts(postings.filter("key = term"))
    spans_with_stats = with_ranking_inputs(
        lookup_join(spans_with_term, counts, TERM_KEY, "left"), index.field_stats
    )
    return _evaluate_hits(
        postings,
        materialize(spans_with_stats.select(*searches.spans.columns, "idf", "avg_len")),
        searches.depth,
    )


def find_batch_matches(postings: DataFrame, searches: PreparedSearches) -> DataFrame:
    """Return unscored hits. No corpus statistics are needed, so the postings can come directly from new emails."""
    spans_with_defaults = searches.spans.withColumns(
        {"idf": lit(1.0), "avg_len": lit(1.0)}
    )
    return _evaluate_hits(
        _prefilter_postings(postings, searches), spans_with_defaults, searches.depth
    ).drop("score")


def keyed_postings(postings: DataFrame, searches: PreparedSearches) -> DataFrame:
    """Emit each posting in the searched fields once per join ``key``: its term and each prefix type used by a range."""
    prefix_keys_sql = ", ".join(
        _START_KEYS[prefix_length] for prefix_length in searches.range_starts
    )
    join_key = expr(
        f"explode(array(term, {prefix_keys_sql}))" if prefix_keys_sql else "term"
    )
    return postings.filter(col("field").isin(searches.fields)).withColumn(
        "key", join_key
    )


def _prefilter_postings(postings: DataFrame, searches: PreparedSearches) -> DataFrame:
    """Prefilter postings by their account's search join keys, without a shuffle. A few false positives may remain."""
    return materialize(
        prefilter_by_keys(
            keyed_postings(postings, searches),
            _with_lookup_keys(searches.spans),
            _LOOKUP_KEY,
        )
    )


def _with_lookup_keys(spans: DataFrame) -> DataFrame:
    return spans.withColumn("key", expr(f"explode({_SPAN_KEYS})"))


def _evaluate_hits(postings: DataFrame, spans: DataFrame, depth: int) -> DataFrame:
    joined = join_many_to_many(
        postings, _with_lookup_keys(spans), _LOOKUP_KEY, spread_by="id"
    )
    multi_term_matches = _count_patterns(
        joined.filter(
            "NOT is_one_term AND (high IS NULL OR (term >= low AND term < high))"
        )
    )
    match_exprs = (
        *_HIT_KEY,
        "path",
        f"weight * if(is_ranked, {bm25_sql()}, 1) AS score",
    )
    matches = (
        joined.filter("is_one_term")
        .selectExpr(*match_exprs)
        .union(multi_term_matches.selectExpr(*match_exprs))
    )

    is_top_level = size("path") <= 1
    root_step = get("path", 0)
    nested_aggs = (
        [collect_list(when(~is_top_level, struct("path", "score"))).alias("inner")]
        if depth > 1
        else []
    )
    totals = matches.groupBy(*_HIT_KEY).agg(
        F.sum(when(is_top_level, col("score"))).alias("score"),
        zeroifnull(bit_or(when(is_top_level, root_step["bit"]))).alias("bits"),
        zeroifnull(F.max(root_step["required"])).alias("required"),
        *nested_aggs,
    )
    if nested_aggs:
        totals_with_groups = with_columns_evaluated_once(
            totals, groups=_evaluate_inner_groups(col("inner"))
        )
        totals = totals_with_groups.filter(
            "score IS NOT NULL OR size(groups) > 0"
        ).withColumns(
            {
                "score": zeroifnull("score") + _total_score(col("groups")),
                "bits": col("bits").bitwiseOR(_combine_match_bits(col("groups"), 0)),
            }
        )
    return totals.filter("bits = required").select(*_HIT_KEY, "score")


def _count_patterns(matched_postings: DataFrame) -> DataFrame:
    """Aggregate the postings matching each pattern's spans into ``tf``, the pattern's frequency per document."""
    is_phrase = col("n_offsets") > 1
    pattern_columns = (
        "path",
        "weight",
        "slop",
        "is_ranked",
        "n_offsets",
        "field_len",
        "avg_len",
    )
    grouped = matched_postings.groupBy(
        "id", "search_id", "pattern_no", "account_id", *pattern_columns
    ).agg(
        F.sum("idf").alias("idf"),
        collect_list(when(is_phrase, struct("offset", "positions"))).alias("places"),
    )
    return with_columns_evaluated_once(
        grouped, tf=when(is_phrase, _count_phrase(col("places"))).otherwise(1)
    ).filter("tf > 0")


def _count_phrase(term_positions: Column) -> Column:
    """Count phrase occurrences. A prefix can match several terms at one offset, so their positions are merged."""

    def align_positions(offset: Column) -> Column:
        return shift_positions(
            flatten(
                F.filter(term_positions, lambda entry: entry["offset"] == offset)[
                    "positions"
                ]
            ),
            -offset,
        )

    offsets = sort_array(array_distinct(term_positions["offset"]))
    aligned_positions = transform(offsets, align_positions)
    return (
        when(
            (size(term_positions) < col("n_offsets"))
            | (size(offsets) < col("n_offsets")),
            0,
        )
        .when(col("slop") == 0, count_phrases(aligned_positions))
        .otherwise(count_near_phrases(aligned_positions, col("slop")))
    )


def _evaluate_inner_groups(matches: Column) -> Column:
    """Reduce a document's nested matches bottom-up to one match per outermost nested group that is satisfied."""

    def evaluate_level(pending_matches: Column, level: Column) -> Column:
        def get_group_matches(group_no: Column) -> Column:
            return F.filter(
                pending_matches,
                lambda match: get(match["path"], level)["group_no"] == group_no,
            )

        def collapse_group(group: Column) -> Column:
            return struct(
                F.slice(group[0]["path"], 1, level).alias("path"),
                _total_score(group).alias("score"),
            )

        group_numbers = transform(
            pending_matches, lambda match: get(match["path"], level)["group_no"]
        )
        groups = transform(
            array_distinct(array_compact(group_numbers)), get_group_matches
        )
        matched_groups = F.filter(
            groups,
            lambda group: _combine_match_bits(group, level)
            == group[0]["path"][level]["required"],
        )
        outer_matches = F.filter(
            pending_matches, lambda match: size(match["path"]) <= level
        )
        return concat(outer_matches, transform(matched_groups, collapse_group))

    max_level = array_max(transform(matches, lambda match: size(match["path"]) - 1))
    return aggregate(
        sequence(coalesce(max_level, lit(1)), lit(1)), matches, evaluate_level
    )


def _combine_match_bits(matches: Column, level: Column | int) -> Column:
    return aggregate(
        matches,
        expr("0L"),
        lambda bits, match: bits.bitwiseOR(match["path"][level]["bit"]),
    )


def _total_score(matches: Column) -> Column:
    return aggregate(matches, lit(0.0), lambda total, match: total + match["score"])
