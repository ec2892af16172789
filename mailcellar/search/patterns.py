"""Patterns: the common per-field representation of term, phrase, range, set and match-all queries."""

from typing import NamedTuple

from pyspark.sql import Column

from mailcellar.functions.text import tokenize_query
from mailcellar.search.documents import EVERY
from mailcellar.search.query import (
    DEFAULT_FIELDS,
    MatchAll,
    Query,
    TermRange,
    TermSet,
    Text,
)

# Neither sentinel occurs in a term. Appending one moves a bound just past a term, or past all terms with that prefix.
_LOWEST, _HIGHEST = "\x00", "\U0010ffff"


class Span(NamedTuple):
    """The terms allowed at ``offset``: the range ``[low, high)``, or exactly ``low`` if ``high`` is ``None``."""

    offset: int
    low: str
    high: str | None = None

    def holds(self, term: Column) -> Column:
        return (
            term == self.low
            if self.high is None
            else (term >= self.low) & (term < self.high)
        )


class Pattern(NamedTuple):
    """Matches where each offset has a term from one of its spans. A match scores 1 unless ``is_ranked`` is set."""

    field: str
    spans: tuple[Span, ...]
    slop: int = 0
    is_ranked: bool = True

    @property
    def offsets(self) -> list[int]:
        return sorted({span.offset for span in self.spans})

    @property
    def is_one_term(self) -> bool:
        """Whether the pattern is a single exact term, so it can be evaluated from one posting per document."""
        return len(self.spans) == 1 and self.spans[0].high is None

    @property
    def whole_terms(self) -> list[str]:
        """The exact terms, whose IDF values determine the pattern's weight."""
        return [span.low for span in self.spans if span.high is None]

    def accepts(self, offset: int, term: Column) -> Column:
        spans = [span for span in self.spans if span.offset == offset]
        return (
            spans[0].holds(term)
            if len(spans) == 1
            else term.isin([span.low for span in spans])
        )


def term_pattern(field: str, term: str) -> Pattern:
    return Pattern(field, (Span(0, term),))


def build_leaf_patterns(leaf: Query) -> list[Pattern]:
    """Convert a leaf query to patterns. The leaf matches if any pattern does, and its score is the sum of theirs."""
    match leaf:
        case Text():
            fields = DEFAULT_FIELDS if leaf.field is None else (leaf.field,)
            spans = [
                Span(offset, term)
                for offset, term in enumerate(tokenize_query(leaf.text))
                if term
            ]
            if len(spans) <= 1:
                return [
                    term_pattern(field, span.low) for field in fields for span in spans
                ]
            if leaf.prefix:
                spans[-1] = spans[-1]._replace(high=spans[-1].low + _HIGHEST)
            return [Pattern(field, tuple(spans), leaf.slop) for field in fields]
        case TermRange():
            low = (
                ""
                if leaf.low is None
                else leaf.low.lower() + ("" if leaf.include_low else _LOWEST)
            )
            high = (
                _HIGHEST
                if leaf.high is None
                else leaf.high.lower() + (_LOWEST if leaf.include_high else "")
            )
            return (
                [Pattern(leaf.field, (Span(0, low, high),), is_ranked=False)]
                if low < high
                else []
            )
        case TermSet():
            spans = tuple(
                Span(0, member)
                for member in sorted({member.lower() for member in leaf.members})
            )
            return [Pattern(leaf.field, spans, is_ranked=False)] if spans else []
        case MatchAll():
            return [Pattern(EVERY, (Span(0, EVERY),), is_ranked=False)]
    raise TypeError(f"not a leaf of a query: {leaf!r}")
