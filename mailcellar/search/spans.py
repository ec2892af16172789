"""Flatten a table of searches into a table of spans that can be joined to an index.

Each row is one span of one pattern. Its ``path`` lists the pattern's enclosing groups, outermost first, so that
groups can be evaluated by aggregation: each matching clause sets its ``bit``, and a group matches if the resulting
bitmask equals its ``required`` mask. An optional clause has no bit, and an exclusion has one that is never
required.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, inline, size

from mailcellar.functions.per_row import apply_scalar_udf
from mailcellar.operators.scans import repartition_expensive_rows
from mailcellar.search.patterns import build_leaf_patterns
from mailcellar.search.query import Boost, Group, Query
from mailcellar.search.syntax import parse
from mailcellar.sources.scratch import materialize

_SPANS_SCHEMA = """array<struct<
    path: array<struct<group_no: int, bit: bigint, required: bigint>>, pattern_no: int, weight: double, field: string,
    slop: int, is_ranked: boolean, is_one_term: boolean, n_offsets: int, offset: int, low: string, high: string>>"""

RANGE_PREFIX_LENGTH_SQL = """CASE
    WHEN high IS NULL THEN NULL
    WHEN left(low, 2) = left(high, 2) THEN 2
    WHEN left(low, 1) = left(high, 1) THEN 1
    ELSE 0 END"""

_MAX_REQUIRED_BITS = 62
_EXCLUSION_BIT = 1 << _MAX_REQUIRED_BITS


class PreparedSearches(NamedTuple):
    """Parsed searches: their spans, maximum nesting depth and queried fields.

    ``range_starts`` lists the distinct common prefix lengths (0 to 2) of the bounds of range and prefix spans.
    """

    spans: DataFrame
    depth: int
    fields: list[str]
    range_starts: list[int]


def prepare_searches(searches: DataFrame) -> PreparedSearches:
    """Parse rows of ``search_id``, ``account_id`` and a valid ``query_text`` into spans, keeping any other columns."""
    span_cols = inline(apply_scalar_udf(_read_spans, _SPANS_SCHEMA, "query_text"))
    spans = materialize(
        repartition_expensive_rows(searches, "search_id")
        .select("*", span_cols)
        .drop("query_text")
    )
    aggregations = (
        F.max(size("path")),
        collect_set("field"),
        collect_set(expr(RANGE_PREFIX_LENGTH_SQL)),
    )
    depth, fields, prefix_lengths = spans.agg(*aggregations).first()
    return PreparedSearches(spans, depth or 0, sorted(fields), sorted(prefix_lengths))


def _read_spans(query_text: str) -> list[tuple]:
    spans = []
    id_counter = count()
    stack = [(parse(query_text), [], 1.0)]
    while stack:
        query, path, weight = stack.pop()
        match query:
            case Boost():
                stack.append((query.query, path, weight * query.weight))
            case Group(must=(), must_not=()) if path or len(query.should) == 1:
                # A pure disjunction needs no path entry: any of its clauses can set the enclosing clause's bit.
                stack += [(clause, path, weight) for clause in query.should]
            case Group():
                stack += [
                    (clause, [*path, step], weight)
                    for clause, step in _steps(query, next(id_counter))
                ]
            case _:
                for pattern, pattern_no in zip(build_leaf_patterns(query), id_counter):
                    attrs = (
                        pattern.field,
                        pattern.slop,
                        pattern.is_ranked,
                        pattern.is_one_term,
                        len(pattern.offsets),
                    )
                    spans += [
                        (path, pattern_no, weight, *attrs, *span)
                        for span in pattern.spans
                    ]
    return spans


def _steps(group: Group, group_no: int) -> Iterator[tuple[Query, tuple[int, int, int]]]:
    must = _nest_required_clauses(group.must)
    required_mask = (1 << len(must)) - 1
    yield from (
        (clause, (group_no, 1 << index, required_mask))
        for index, clause in enumerate(must)
    )
    yield from ((clause, (group_no, 0, required_mask)) for clause in group.should)
    yield from (
        (clause, (group_no, _EXCLUSION_BIT, required_mask)) for clause in group.must_not
    )


def _nest_required_clauses(must: tuple[Query, ...]) -> tuple[Query, ...]:
    """Split required clauses into nested groups if they do not fit in the bitmask."""
    if len(must) <= _MAX_REQUIRED_BITS:
        return must
    return tuple(
        Group(must=must[start::_MAX_REQUIRED_BITS])
        for start in range(_MAX_REQUIRED_BITS)
    )
