"""The search query AST. Nodes are immutable, can be nested and are validated on construction."""

from dataclasses import dataclass

FIELDS = (
    "id",
    "blob_id",
    "subject",
    "from_name",
    "from_email",
    "to_name",
    "to_email",
    "cc_name",
    "cc_email",
    "bcc",
    "body",
)
DEFAULT_FIELDS = ("subject", "body")


class QueryError(ValueError):
    """Raised for an invalid search. ``reason`` is the status code reported when validating a table of requests."""

    def __init__(self, reason: str, message: str) -> None:
        super().__init__(message)
        self.reason = reason


@dataclass(frozen=True)
class Text:
    """Matches a term, or a phrase if the text has several tokens. Searches subject and body if no field is given.

    ``slop`` is the maximum number of position moves allowed in a phrase match; ``prefix`` treats the phrase's last
    term as a prefix. Text with no tokens matches nothing.
    """

    text: str
    field: str | None = None
    slop: int = 0
    prefix: bool = False

    def __post_init__(self) -> None:
        if self.field is not None:
            _require_field(self.field)
        if self.slop < 0:
            raise QueryError(
                "unsupported", f"slop must not be negative, got {self.slop}"
            )


@dataclass(frozen=True)
class TermRange:
    """Matches if the field has a term between the bounds, in byte order. ``None`` means unbounded. Scores 1."""

    field: str
    low: str | None = None
    high: str | None = None
    include_low: bool = True
    include_high: bool = True

    def __post_init__(self) -> None:
        _require_field(self.field)


@dataclass(frozen=True)
class TermSet:
    """Matches if the field contains any term in ``members``. Scores 1."""

    field: str
    members: tuple[str, ...]

    def __post_init__(self) -> None:
        _require_field(self.field)


@dataclass(frozen=True)
class MatchAll:
    """Matches every document. Scores 1."""


@dataclass(frozen=True)
class Boost:
    """Multiplies the scores of the wrapped query by ``weight``."""

    query: "Query"
    weight: float


@dataclass(frozen=True)
class Group:
    """A boolean query: requires all of ``must``, none of ``must_not`` and, if ``must`` is empty, any of ``should``.

    A hit's score is the sum over the ``must`` and ``should`` clauses that it matches.
    """

    must: tuple["Query", ...] = ()
    should: tuple["Query", ...] = ()
    must_not: tuple["Query", ...] = ()

    def __post_init__(self) -> None:
        if not self.must and not self.should:
            raise QueryError(
                "only_exclusions",
                "a search needs at least one clause that is not an exclusion",
            )


Query = Text | TermRange | TermSet | MatchAll | Boost | Group


def _require_field(field: str | None) -> None:
    if field not in FIELDS:
        raise QueryError(
            "unknown_field",
            f"unknown field {field!r}; choose one of {', '.join(FIELDS)}",
        )
