"""Helpers for comparing DataFrames with expected rows, ignoring row order."""

import math
from datetime import UTC, datetime
from itertools import zip_longest


def records(df):
    """Collect the rows as dictionaries, with timestamps normalized to UTC."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def rows(df):
    return _sort_rows(record.values() for record in records(df))


def collect_column(df, name):
    return [value for (value,) in rows(df.select(name))]


def read_file_tree(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def assert_rows(df, expected):
    actual, expected = rows(df), _sort_rows(expected)
    for found, wanted in zip_longest(actual, expected, fillvalue=()):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"found {found}, expected {wanted}"


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_rows(input_rows):
    return sorted(
        (tuple(map(_normalize_value, row)) for row in input_rows),
        key=lambda row: repr(_non_float_values(row)),
    )


def _non_float_values(row):
    return [value for value in row if not isinstance(value, float)]


def _values_match(found, wanted):
    both_floats = isinstance(found, float) and isinstance(wanted, float)
    return math.isclose(found, wanted, rel_tol=1e-9) if both_floats else found == wanted
