"""Parse search query strings.

    invoice +overdue -refund              optional, required and excluded words
    from_name:ann  subject:(a b)^2        fields, groups and boosts
    "a phrase"  "near by"~2  "a pre"*     exact, proximity and prefix phrases
    subject:[a TO c}  subject: IN [a b]   ranges, where * means unbounded, and sets
    (a OR b) AND NOT c  *                 AND has higher precedence than OR; a space is an implicit OR
    a OR NOT b                            a negated operand of OR matches all other mail with a score of 0

A group of only exclusions is itself an exclusion, so ``a AND (NOT b)`` is ``a AND NOT b``. Groups nest to any depth.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

from mailcellar.search.query import (
    Boost,
    MatchAll,
    Group,
    Query,
    QueryError,
    TermRange,
    TermSet,
    Text,
)

# These three patterns behave the same in Python's and Spark's regex engines.
FIELD = r"[A-Za-z_]+"
WEIGHT = r"[0-9]+(?:\.[0-9]+)?"
WORD = r'(?![+-]|(?:AND|OR|NOT|IN)(?![^ "():^\[\]{}~*]))[^ "():^\[\]{}~*]+'

_SIGN_AND_FIELD = rf"(?P<sign>[+-]|NOT +|)(?:(?P<field>{FIELD}):)?"
_PHRASE = r'"(?P<text>[^"]*)"(?:(?P<prefix>\*)|~(?P<slop>[0-9]+))?'
_SET = r" *IN *\[(?P<members>[^\]]*)\]"
_RANGE = rf"(?P<left>[\[{{]) *(?:\*|(?P<low>{WORD})) +TO +(?:\*|(?P<high>{WORD})) *(?P<right>[\]}}])"
_MATCH_ALL = r"(?<!:)\*"

# Positions are 32-bit integers, so a larger slop cannot produce more matches.
_MAX_SLOP = 2**31 - 1


def parse(text: str) -> Query:
    """Parse a query string into a ``Query``. Raises ``QueryError`` if it is invalid."""
    sign, query = _QueryParser(text).read()
    if sign == "-":
        raise QueryError(
            "only_exclusions",
            "a search needs at least one clause that is not an exclusion",
        )
    return query


class _Clause(NamedTuple):
    sign: str
    query: Query


@dataclass
class _Conjunction:
    clauses: list[_Clause]
    is_next_to_or: bool = False

    def closed(self) -> _Clause:
        required = [_Clause(sign or "+", query) for sign, query in self.clauses]
        sign, query = self.clauses[0] if len(self.clauses) == 1 else _group(required)
        return (
            _Clause("", _negate_query(query))
            if sign == "-" and self.is_next_to_or
            else _Clause(sign, query)
        )


class _OpenGroup(NamedTuple):
    """A group being parsed. ``field`` is its own field qualifier or one inherited from an enclosing group, if any."""

    sign: str
    field: str | None
    alternatives: list[_Conjunction]

    def closed(self) -> _Clause:
        sign, query = _group(
            [conjunction.closed() for conjunction in self.alternatives]
        )
        return _Clause(
            sign or self.sign,
            _negate_query(query) if sign == self.sign == "-" else query,
        )


class _QueryParser:
    """Parses a query string from left to right, keeping a stack of open groups."""

    def __init__(self, text: str) -> None:
        self._text, self._at = text, 0
        self._groups = [_OpenGroup("", None, [_Conjunction([])])]

    def read(self) -> _Clause:
        while True:
            prefix_match = self._expect(f" *{_SIGN_AND_FIELD}")
            sign = (
                "-" if prefix_match["sign"].startswith("NOT") else prefix_match["sign"]
            )
            field = prefix_match["field"] or self._groups[-1].field
            if self._take(r"\("):
                self._groups.append(_OpenGroup(sign, field, [_Conjunction([])]))
                continue
            self._add(sign, self._leaf(field))
            while len(self._groups) > 1 and self._take(r" *\)"):
                self._add(*self._groups.pop().closed())
            if len(self._groups) == 1 and self._take(r" *\Z"):
                return self._groups[0].closed()
            if not self._take(" +AND +"):
                is_or = bool(self._expect(" +(OR +)?")[1])
                alternatives = self._groups[-1].alternatives
                alternatives[-1].is_next_to_or |= is_or
                alternatives.append(_Conjunction([], is_or))

    def _add(self, sign: str, query: Query) -> None:
        if weight := self._take(rf"\^({WEIGHT})"):
            query = Boost(query, float(weight[1]))
        self._groups[-1].alternatives[-1].clauses.append(_Clause(sign, query))

    def _leaf(self, field: str | None) -> Query:
        if phrase := self._take(_PHRASE):
            slop = int(min(float(phrase["slop"] or 0), _MAX_SLOP))
            return Text(phrase["text"], field, slop, prefix=bool(phrase["prefix"]))
        if term_set := self._take(_SET):
            return TermSet(
                field,
                tuple(member.strip('"') for member in term_set["members"].split()),
            )
        if bounds := self._take(_RANGE):
            return TermRange(
                field,
                bounds["low"],
                bounds["high"],
                bounds["left"] == "[",
                bounds["right"] == "]",
            )
        if self._take(_MATCH_ALL):
            return MatchAll()
        return Text(self._expect(WORD)[0], field)

    def _take(self, pattern: str) -> re.Match | None:
        if match := re.compile(pattern).match(self._text, self._at):
            self._at = match.end()
        return match

    def _expect(self, pattern: str) -> re.Match:
        if match := self._take(pattern):
            return match
        raise QueryError(
            "unsupported",
            f"cannot read the search from position {self._at}: {self._text!r}",
        )


def _group(clauses: list[_Clause]) -> _Clause:
    must, should, must_not = (
        tuple(query for sign, query in clauses if sign == target)
        for target in ("+", "", "-")
    )
    return (
        _Clause("", Group(must, should, must_not))
        if must or should
        else _Clause("-", Group(should=must_not))
    )


def _negate_query(query: Query) -> Group:
    return Group(must=(Boost(MatchAll(), 0.0),), must_not=(query,))
