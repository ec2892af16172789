"""Credential detection in documents, using only built-in Spark functions.

Strong patterns are reported wherever they match. Usernames, endpoints and random-looking tokens are usually harmless,
so their patterns are weak: they are reported only if an interval join finds a complementary part nearby, in the same
paragraph or section. A secret complements an identifier or an endpoint, and vice versa.

Each text is reduced to match and gap lengths on the map side. No text or secret is ever shuffled or written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from mailcellar.llm.columns import text_or_empty
from mailcellar.llm.secret_patterns import RULES, SCOPE_BREAK, SECRET, Rule
from mailcellar.operators.scans import with_columns_evaluated_once
from mailcellar.sources.scratch import materialize

SPANS = "array<struct<start: bigint, end: bigint, kind: string, role: string, linked_to: array<string>>>"

_BREAK = Rule("break", "break", SCOPE_BREAK)
_SCOPE = ["row_no", "scope"]


def scan_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, reach: int = 200
) -> DataFrame:
    """Return ``doc_id`` and the credential ``spans`` in each row's full ``text``, including duplicates and null ids.

    A span has a zero-based ``start`` and exclusive ``end`` in code points, its rule's ``kind`` and ``role``, and
    ``linked_to``, the complementary roles found in the same scope within ``reach`` code points. Each rule's matches
    are leftmost and non-overlapping. Strong matches are always kept. A weak match is dropped if it overlaps a strong
    match or an earlier weak match, or has no link. Spans are sorted by start offset, then by rule order.

    Null or empty text has no spans, and empty input returns no rows. Cost is linear in the text length and the number
    of matches. Other columns are ignored.
    """
    if reach < 1 or not rules:
        raise ValueError("a scan needs a rule and a reach of at least 1")
    rules = [*rules, _BREAK]
    # Assign row ids before materializing so that they are stable across retries.
    scanned = materialize(
        _with_matches(documents, rules).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    has_matches = size("matches") > 0
    linked = _with_links(
        materialize(_explode_credential_parts(scanned.filter(has_matches), rules)),
        reach,
    )

    span = struct(
        "start",
        "end",
        _lookup_rule_field(rules, "kind").alias("kind"),
        "role",
        "linked_to",
    ).alias("span")
    reported_span = when(
        ~col("is_weak") | (size("linked_to") > 0), struct("start", "rule_no", span)
    )
    spans_by_row = linked.groupBy("row_no", "doc_id").agg(
        sort_array(collect_list(reported_span))["span"].alias("spans")
    )
    return spans_by_row.drop("row_no").union(
        scanned.filter(~has_matches).select("doc_id", array().cast(SPANS))
    )


def _with_matches(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id`` and ``matches`` per row. Weak non-secret rules are skipped for texts with no secret match."""
    primary_rules = {
        rule_no: rule
        for rule_no, rule in enumerate(rules)
        if rule.role == SECRET or not rule.is_weak
    }
    texts = with_columns_evaluated_once(
        documents.select("doc_id", "text"), content=text_or_empty("text")
    )
    scanned = with_columns_evaluated_once(
        texts,
        **{
            f"found_{rule_no}": _extract_matches(rule)
            for rule_no, rule in primary_rules.items()
        },
    )
    n_secrets = sum(
        (
            size(f"found_{rule_no}")
            for rule_no, rule in primary_rules.items()
            if rule.role == SECRET
        ),
        lit(0),
    )
    secondary_matches = {
        f"found_{rule_no}": when(n_secrets > 0, _extract_matches(rule))
        for rule_no, rule in enumerate(rules)
        if rule_no not in primary_rules
    }
    match_metadata = array(
        *(
            _measure_matches(rule, rule_no, col(f"found_{rule_no}"))
            for rule_no, rule in enumerate(rules)
        )
    )
    return with_columns_evaluated_once(scanned, **secondary_matches).select(
        "doc_id", flatten(array_compact(match_metadata)).alias("matches")
    )


def _extract_matches(rule: Rule) -> Column:
    return regexp_extract_all("content", lit(rule.pattern), 0)


def _measure_matches(rule: Rule, rule_no: int, matches: Column) -> Column:
    """Return the length of each match and of the gap before it, or null if there are no matches.

    Offsets are derived from these lengths because no Spark function returns the positions of all matches.
    """

    def measure_match(segment: Column, match_no: Column) -> Column:
        return struct(
            lit(rule_no).alias("rule_no"),
            match_no.alias("match_no"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            (segment["match"].rlike(rule.check) if rule.check else lit(True)).alias(
                "passes"
            ),
        )

    gaps = F.slice(split("content", rule.pattern), 1, size(matches))
    return when(
        size(matches) > 0,
        transform(arrays_zip(gaps.alias("gap"), matches.alias("match")), measure_match),
    )


def _explode_credential_parts(scanned: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per candidate credential part, with its offsets and ``scope`` index."""
    matches = scanned.select("row_no", "doc_id", inline("matches")).repartition(
        "row_no"
    )
    cumulative_window = (
        Window.partitionBy("row_no", "rule_no")
        .orderBy("match_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(cumulative_window)
    ).withColumns(
        {
            "start": expr("end - length"),
            "role": _lookup_rule_field(rules, "role"),
            "is_weak": _lookup_rule_field(rules, "is_weak"),
        }
    )

    preceding_window = (
        Window.partitionBy("row_no")
        .orderBy("start", "rule_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following_window = preceding_window.orderBy(desc("start"), desc("rule_no"))
    is_break = col("role") == _BREAK.role
    is_part = col("passes") & ~is_break
    is_strong = col("passes") & ~col("is_weak")
    max_previous_end = F.max(when(is_part, col("end"))).over(preceding_window)
    next_strong_start = F.min(when(is_strong, col("start"))).over(following_window)
    has_overlap = (
        (col("start") < max_previous_end) | (col("end") > next_strong_start)
    ).eqNullSafe(True)
    # Keep rejected matches so their document is not lost. They get a null role and are never linked or reported.
    is_valid = is_strong | is_part & ~has_overlap
    return with_offsets.select(
        "row_no",
        "doc_id",
        count_if(is_break).over(preceding_window).alias("scope"),
        "start",
        "end",
        "rule_no",
        when(is_valid, col("role")).alias("role"),
        (~is_strong).alias("is_weak"),
    ).filter(col("rule_no") < len(rules) - 1)


def _with_links(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``linked_to`` using an interval join on bins of width ``reach``.

    Parts with the same role and bin are close enough for their search ranges to merge into one interval. Each part
    therefore joins to at most one row per role and bin, regardless of how many parts its scope contains.
    """

    def explode_bins(margin: int) -> Column:
        return expr(
            f"explode(sequence((start - {margin}) div {reach}, (end + {margin}) div {reach}))"
        )

    intervals = (
        parts.filter("role IS NOT NULL")
        .withColumn("cell", explode_bins(0))
        .groupBy(*_SCOPE, "cell", col("role").alias("partner"))
        .agg(
            (F.min("start") - reach).alias("low"), (F.max("end") + reach).alias("high")
        )
    )
    join_condition = expr(
        f"""part.row_no = near.row_no AND part.scope = near.scope AND part.cell = near.cell
        AND start <= high AND end >= low AND (role = '{SECRET}') <> (partner = '{SECRET}')"""
    )
    joined = (
        parts.withColumn("cell", explode_bins(reach))
        .alias("part")
        .join(intervals.alias("near"), join_condition, "left")
    )
    linked_roles = sort_array(collect_set("partner")).alias("linked_to")
    return joined.groupBy(*(f"part.{name}" for name in parts.columns)).agg(linked_roles)


def _lookup_rule_field(rules: Sequence[Rule], field: str) -> Column:
    return get(lit([getattr(rule, field) for rule in rules]), "rule_no")
