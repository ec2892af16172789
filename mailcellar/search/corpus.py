"""Corpus implementations: an inverted index and a single-pass scan of unindexed emails.

Both produce the same pattern statistics, so a search returns the same hits and scores with either.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    sequence,
    size,
    struct,
    when,
)

from mailcellar.functions.phrases import (
    count_near_phrases,
    count_phrases,
    shift_positions,
)
from mailcellar.operators.messages import deduplicate_blobs, parse_bodies
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import union_by_name
from mailcellar.schemas import BLOB_KEY, EMAIL_KEY
from mailcellar.search.documents import (
    field_terms,
    filter_emails_with_blob,
    with_record_fields,
)
from mailcellar.search.patterns import Pattern

Patterns = Mapping[Pattern, int]


class PatternStats(NamedTuple):
    """Statistics needed to score a set of numbered patterns.

    ``documents`` has ``tf_<number>`` and ``len_<field>`` for at least every document in which a pattern occurs.
    Summing ``tallies`` by account gives ``n_docs``, ``tokens_<field>`` and, for single terms, ``df_<number>``.
    """

    documents: DataFrame
    tallies: DataFrame


@dataclass(frozen=True)
class Index:
    """An inverted index. A search reads only the postings for its query terms.

    The optional ``shortlist`` filter prunes whole documents from the hits. They still count toward the statistics.
    """

    postings: DataFrame
    documents: DataFrame
    field_stats: DataFrame
    shortlist: Callable[[DataFrame], DataFrame] | None = None

    def of_account(self, account_id: int) -> "Index":
        in_account = col("account_id") == account_id
        return Index(
            self.postings.filter(in_account),
            self.documents.filter(in_account),
            self.field_stats.filter(in_account),
        )

    def postings_in(self, fields: Sequence[str]) -> DataFrame:
        return self.postings.filter(col("field").isin(*fields))

    def evidence(self, patterns: Patterns) -> PatternStats:
        field = col("field")
        fields = _get_pattern_fields(patterns)
        matched_postings = self.postings.filter(
            reduce(
                or_,
                (
                    _matches_offset(pattern, offset)
                    for pattern in patterns
                    for offset in pattern.offsets
                ),
            )
        )
        doc_stats = (
            (self.shortlist(matched_postings) if self.shortlist else matched_postings)
            .groupBy(*EMAIL_KEY)
            .agg(
                *(
                    _count_in_postings(pattern).alias(f"tf_{number}")
                    for pattern, number in patterns.items()
                ),
                *(
                    F.max(when(field == name, col("field_len"))).alias(f"len_{name}")
                    for name in fields
                ),
            )
        )
        doc_frequencies = matched_postings.select(
            "account_id",
            *(
                _matches_offset(pattern, 0).cast("int").alias(f"df_{number}")
                for pattern, number in _get_ranked_single_terms(patterns)
            ),
        )
        # Every field has the same document count, so read it from just one field.
        corpus_sizes = self.field_stats.select(
            "account_id",
            when(field == "body", col("n_docs")).alias("n_docs"),
            *(
                when(field == name, col("n_tokens")).alias(f"tokens_{name}")
                for name in fields
            ),
        )
        return PatternStats(doc_stats, union_by_name(doc_frequencies, corpus_sizes))

    def with_stored_fields(self, hits: DataFrame) -> DataFrame:
        return lookup_join(hits, self.documents, EMAIL_KEY)


@dataclass(frozen=True)
class Scan:
    """An unindexed corpus of emails (one row each) and raw messages. Hits have the result fields and ``kept_columns``.

    Each message is reduced to a few counts map-side, so a single search is far cheaper than building an index.
    """

    emails: DataFrame
    blobs: DataFrame
    kept_columns: Sequence[str] = ()

    def evidence(self, patterns: Patterns) -> PatternStats:
        body_patterns = {
            pattern: number
            for pattern, number in patterns.items()
            if pattern.field == "body"
        }
        record_patterns = {
            pattern: number
            for pattern, number in patterns.items()
            if pattern not in body_patterns
        }

        # Pack each side of the join into one struct to prevent column pruning. ``documents`` and ``tallies`` then
        # need the same columns and reuse all the work before the join. The structs are unpacked with ``inline``
        # because Spark's filter inference takes exponential time in the number of aliases that ``.*`` would create.
        emails = with_record_fields(self.emails, ["subject"])
        record_counts = _count_in_texts(
            emails,
            record_patterns,
            "record",
            kept=["id", "subject", *self.kept_columns],
        )
        if body_patterns:
            body_counts = deduplicate_blobs(
                _count_in_texts(parse_bodies(self.blobs), body_patterns, "body")
            )
            joined = lookup_join(record_counts, body_counts, BLOB_KEY).selectExpr(
                *record_counts.columns, "inline(array(body))"
            )
        else:
            joined = filter_emails_with_blob(record_counts, self.blobs)
        doc_stats = joined.selectExpr("* EXCEPT (record)", "inline(array(record))")

        corpus_counts = doc_stats.selectExpr(
            "account_id",
            "1 AS n_docs",
            *(f"len_{name} AS tokens_{name}" for name in _get_pattern_fields(patterns)),
            *(
                f"int(tf_{number} > 0) AS df_{number}"
                for _, number in _get_ranked_single_terms(patterns)
            ),
        )
        return PatternStats(doc_stats, corpus_counts)

    def with_stored_fields(self, hits: DataFrame) -> DataFrame:
        return hits


Corpus = Index | Scan


def _matches_offset(pattern: Pattern, offset: int) -> Column:
    """Check whether a posting matches the pattern at the given offset."""
    return (col("field") == pattern.field) & pattern.accepts(offset, col("term"))


def _count_in_postings(pattern: Pattern) -> Column:
    """Return an aggregate expression that counts the pattern's occurrences in one document's postings."""
    if pattern.offsets == [0]:
        return F.sum(when(_matches_offset(pattern, 0), col("tf")).otherwise(0))

    def get_positions(offset: int) -> Column:
        return flatten(
            collect_list(when(_matches_offset(pattern, offset), col("positions")))
        )

    return _count_phrases(pattern, get_positions)


def _count_in_texts(
    texts: DataFrame, patterns: Patterns, output_column: str, kept: Sequence[str] = ()
) -> DataFrame:
    """Return the blob key and a struct of the ``kept``, ``tf_<number>`` and ``len_<field>`` columns."""
    fields = _get_pattern_fields(patterns)
    counts = struct(
        *kept,
        *(
            _count_in_terms(pattern).alias(f"tf_{number}")
            for pattern, number in patterns.items()
        ),
        *(expr(f"size(array_compact(terms_{name})) AS len_{name}") for name in fields),
    )
    tokenized = texts.select(
        "*", *(field_terms(name).alias(f"terms_{name}") for name in fields)
    )
    return tokenized.select(*BLOB_KEY, counts.alias(output_column))


def _count_in_terms(pattern: Pattern) -> Column:
    terms = col(f"terms_{pattern.field}")
    if not pattern.is_ranked:
        return size(F.filter(terms, lambda term: pattern.accepts(0, term)))
    if pattern.is_one_term:
        return size(terms) - size(array_remove(terms, pattern.whole_terms[0]))

    def get_positions(offset: int) -> Column:
        return F.filter(
            sequence(lit(0), size(terms) - 1),
            lambda position: pattern.accepts(offset, terms[position]),
        )

    has_missing_term = reduce(
        or_, (array_position(terms, term) == 0 for term in pattern.whole_terms)
    )
    return when(has_missing_term, 0).otherwise(_count_phrases(pattern, get_positions))


def _count_phrases(pattern: Pattern, get_positions: Callable[[int], Column]) -> Column:
    aligned_positions = array(
        *(shift_positions(get_positions(offset), -offset) for offset in pattern.offsets)
    )
    return (
        count_near_phrases(aligned_positions, lit(pattern.slop))
        if pattern.slop
        else count_phrases(aligned_positions)
    )


def _get_pattern_fields(patterns: Patterns) -> Sequence[str]:
    return sorted({pattern.field for pattern in patterns})


def _get_ranked_single_terms(patterns: Patterns) -> list[tuple[Pattern, int]]:
    return [
        (pattern, number)
        for pattern, number in patterns.items()
        if pattern.is_ranked and pattern.is_one_term
    ]
