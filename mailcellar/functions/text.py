"""Text tokenization. The column functions accept a column name or any SQL expression.

Text is split into an array with one token per run of Unicode letters and numbers, so a token's index is its
position. Oversized tokens are replaced by nulls, leaving position gaps that match nothing and break phrases.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, array_distinct, explode, expr

MAX_TERM_BYTES = 39
SUBJECT_AND_BODY = "concat_ws(' ', subject, body)"

_TOKEN_PATTERN = r"[\p{L}\p{N}]++"
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{N}]"
_PYTHON_TOKEN_PATTERN = re.compile(r"[^\W_]+")
_OVERSIZED_TOKEN = "x" * (MAX_TERM_BYTES + 1)


def tokenize(text_expr: str) -> Column:
    """Split text into an array of lowercase tokens, with nulls in place of oversized tokens."""
    tokens_sql = f"regexp_extract_all({text_expr}, r'{_TOKEN_PATTERN}', 0)"
    return expr(
        f"transform({tokens_sql}, run -> if(octet_length(run) <= {MAX_TERM_BYTES}, lower(run), NULL))"
    )


def normalize_separators(text_expr: str) -> Column:
    """Replace non-ASCII separators with spaces, giving valid UTF-8 that splits bytewise into the same tokens."""
    is_ascii = f"octet_length({text_expr}) = length({text_expr}) AND is_valid_utf8({text_expr})"
    return expr(
        f"if({is_ascii}, {text_expr}, regexp_replace({text_expr}, r'{_NON_ASCII_SEPARATOR}', ' '))"
    )


def tokenize_without_gaps(text_expr: str) -> Column:
    """Tokenize text and drop the null gaps, for use when positions don't matter."""
    return array_compact(tokenize(text_expr))


def explode_distinct_terms(text_expr: str) -> Column:
    """Explode text into one row per distinct ``term``."""
    return explode(array_distinct(tokenize_without_gaps(text_expr))).alias("term")


def join_with_gaps_sql(array_expr: str) -> str:
    """Build SQL that joins a string array with a position gap between elements, so phrases cannot span them."""
    return f"ifnull(array_join({array_expr}, ' {_OVERSIZED_TOKEN} ', ''), '')"


def tokenize_query(text: str) -> tuple[str | None, ...]:
    """Tokenize a Python string on the driver, using the same rules as ``tokenize``."""
    return tuple(
        token.lower() if len(token.encode()) <= MAX_TERM_BYTES else None
        for token in _PYTHON_TOKEN_PATTERN.findall(text)
    )
