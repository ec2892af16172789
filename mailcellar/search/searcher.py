"""Run a search query against the mail of all accounts."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from mailcellar.functions.scoring import score_desc, bm25_sql, idf_sql
from mailcellar.operators.ranking import top_per_group
from mailcellar.operators.scans import with_columns_evaluated_once
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import sums
from mailcellar.search.corpus import Corpus, Index
from mailcellar.search.patterns import Pattern, build_leaf_patterns, term_pattern
from mailcellar.search.pruning import prune_index
from mailcellar.search.query import Boost, MatchAll, Group, Query, QueryError
from mailcellar.search.syntax import parse

RESULT_FIELDS = ("id", "blob_id", "subject")
DEFAULT_RESULT_FIELDS = ("id", "subject")
DEFAULT_LIMIT = 100

_NESTING_LEVELS_PER_PART = 4


def search(
    corpus: Corpus,
    query: Query | str,
    limit: int = DEFAULT_LIMIT,
    fields: Sequence[str] = DEFAULT_RESULT_FIELDS,
    across_accounts: bool = False,
) -> DataFrame:
    """Return the top hits per account, or across accounts, as ``account_id``, ``rank``, the fields and ``score``."""
    if limit < 1:
        raise QueryError("bad_limit", f"the limit must be at least 1, got {limit}")
    if not set(fields) <= set(RESULT_FIELDS):
        raise QueryError(
            "bad_output",
            f"result fields must be among {', '.join(RESULT_FIELDS)}, got {list(fields)}",
        )
    if isinstance(corpus, Index) and not across_accounts:
        corpus = prune_index(
            corpus, parse(query) if isinstance(query, str) else query, limit
        )
    scope = lit(0) if across_accounts else col("account_id")
    hits = search_corpus(corpus, query, across_accounts).withColumn("scope", scope)
    top_hits = top_per_group(hits, ["scope"], [score_desc(), "account_id", "id"], limit)
    return corpus.with_stored_fields(top_hits).select(
        "account_id", "rank", *dict.fromkeys(fields), "score"
    )


def search_corpus(
    corpus: Corpus, query: Query | str, across_accounts: bool = False
) -> DataFrame:
    """Return all matching documents with a BM25 ``score``, using per-account statistics unless ``across_accounts``.

    ``n_clauses`` counts the terms, phrases, ranges and sets that add to the score, ``n_matches`` their occurrences.
    """
    return search_corpus_batch(corpus, [query], across_accounts).drop("query_no")


def search_corpus_batch(
    corpus: Corpus, queries: Sequence[Query | str], across_accounts: bool = False
) -> DataFrame:
    """Run a small batch of queries in one pass over the corpus, tagging each hit with a 1-based ``query_no``."""
    scorer = _Scorer()
    query_exprs = [
        scorer.outcome(parse(query) if isinstance(query, str) else query)
        for query in queries
    ]
    documents, corpus_stats = corpus.evidence(
        scorer.patterns or {build_leaf_patterns(MatchAll())[0]: 0}
    )
    totals = sums(*(name for name in corpus_stats.columns if name != "account_id"))
    tf_filters = (f"tf_{pattern_no} > 0" for pattern_no in scorer.patterns.values())
    matches = documents.filter(
        _join_operands(
            "OR",
            tf_filters if scorer.parts else (exprs.matched for exprs in query_exprs),
        )
    )
    if across_accounts:
        matches = matches.withColumn(
            "overall", corpus_stats.agg(struct(*totals)).scalar()
        ).select("*", "overall.*")
    elif any(pattern.is_ranked for pattern in scorer.patterns):
        matches = lookup_join(
            matches,
            corpus_stats.groupBy("account_id").agg(*totals),
            ["account_id"],
            "left",
        )
    for part in scorer.parts:
        matches = with_columns_evaluated_once(
            matches, **{name: expr(sql) for name, sql in part.items()}
        )
    hit_structs = ", ".join(
        exprs.as_struct(query_no) for query_no, exprs in enumerate(query_exprs, start=1)
    )
    document_cols = [
        name for name in documents.columns if not name.startswith(("tf_", "len_"))
    ]
    return matches.selectExpr(
        *document_cols, f"inline(array_compact(array({hit_structs})))"
    )


class _ScoreExpressions(NamedTuple):
    """SQL expressions for a query: a match predicate and three sums that are 0 for non-matching documents."""

    matched: str
    n_clauses: str
    n_matches: str
    score: str

    def as_struct(self, query_no: int) -> str:
        counts = f"{self.n_clauses} AS n_clauses, bigint({self.n_matches}) AS n_matches"
        return f"if({self.matched}, struct({query_no} AS query_no, {counts}, double({self.score}) AS score), NULL)"


class _Scorer:
    """Compiles queries to SQL over ``Corpus.evidence``. Patterns are numbered, so no query text appears in the SQL.

    Deeply nested groups are extracted into intermediate columns (``parts``), so expressions do not grow with depth.
    """

    def __init__(self) -> None:
        self.patterns: dict[Pattern, int] = {}
        self.parts: list[dict[str, str]] = []

    def outcome(self, query: Query, level: int = 1) -> _ScoreExpressions:
        if isinstance(query, Boost):
            inner = self.outcome(query.query, level)
            return inner._replace(
                score=f"if({inner.matched}, {inner.score} * double('{float(query.weight)}'), 0)"
            )
        if isinstance(query, Group):
            group_exprs = self._group(query, level + 1)
            return (
                group_exprs
                if level % _NESTING_LEVELS_PER_PART
                else self._as_part(group_exprs)
            )
        patterns = build_leaf_patterns(query)
        n_matches = _join_operands(
            "+", (self._column("tf", pattern) for pattern in patterns)
        )
        score = _join_operands("+", (self._score(pattern) for pattern in patterns))
        return _ScoreExpressions(
            f"{n_matches} > 0", f"int({n_matches} > 0)", n_matches, score
        )

    def _as_part(self, exprs: _ScoreExpressions) -> _ScoreExpressions:
        columns = _ScoreExpressions(
            *(f"{name}_{len(self.parts)}" for name in _ScoreExpressions._fields)
        )
        self.parts.append(dict(zip(columns, exprs)))
        return columns

    def _group(self, group: Group, inner_level: int) -> _ScoreExpressions:
        clause_lists = (group.must, group.should, group.must_not)
        must, should, must_not = (
            [self.outcome(query, inner_level) for query in queries]
            for queries in clause_lists
        )
        required = [clause.matched for clause in must] or [
            _join_operands("OR", (clause.matched for clause in should))
        ]
        matched = _join_operands(
            "AND", [*required, *(f"NOT {clause.matched}" for clause in must_not)]
        )
        _, *summands = zip(*must, *should)
        return _ScoreExpressions(
            matched,
            *(f"if({matched}, {_join_operands('+', exprs)}, 0)" for exprs in summands),
        )

    def _score(self, pattern: Pattern) -> str:
        tf = self._column("tf", pattern)
        field = pattern.field
        if not pattern.is_ranked:
            return f"int({tf} > 0)"
        idf = _join_operands(
            "+",
            (
                idf_sql(self._column("df", term_pattern(field, term)))
                for term in pattern.whole_terms
            ),
        )
        return f"if({tf} > 0, {bm25_sql(idf, tf, f'len_{field}', f'tokens_{field} / n_docs')}, 0)"

    def _column(self, metric: str, pattern: Pattern) -> str:
        return f"{metric}_{self.patterns.setdefault(pattern, len(self.patterns))}"


def _join_operands(operator: str, operands: Iterable[str]) -> str:
    return f"({f' {operator} '.join(operands) or 0})"
