"""Split the emails of a long run into slices, oldest first, without a global sort of the full records.

The records are materialized once, with each file sorted in slice order. Only the keys are ranked, to find the slice
boundaries. Each slice is then a range filter, which lets Parquet skip the row groups of other slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from mailcellar.operators.ranking import rank_rows
from mailcellar.operators.scans import count_files
from mailcellar.schemas import BLOB_KEY
from mailcellar.sources.scratch import materialize

ROWS_PER_GROUP = 4096

# Up to this many slices, a full scan per slice is preferable to a global sort.
_FEW_SLICES = 4

# The sort key for slicing, built from non-null columns that have Parquet statistics.
_LEAST = -(1 << 63)
_PLACE = {
    "place_time": f"coalesce(unix_micros(received_at), {_LEAST}L)",
    "place_account": f"coalesce(account_id, {_LEAST}L)",
    "place_id": "binary(id)",
}


class SlicedEmails:
    """Emails, one row each, split into one or more slices. ``blob_keys`` has each one's blob key and 0-based ``slice_no``."""

    def __init__(self, emails: DataFrame, max_emails: int) -> None:
        self._rows = _materialize_sorted(
            emails.withColumns({name: expr(sql) for name, sql in _PLACE.items()})
        )
        keys = self._rows.select(*BLOB_KEY, *_PLACE, lit(0).alias("everyone"))
        ranked = materialize(rank_rows(keys, ["everyone"], list(_PLACE)))
        self.blob_keys = ranked.select(
            *BLOB_KEY, expr(f"(rank - 1) div {max_emails} AS slice_no")
        )
        self._cuts = sorted(
            ranked.filter(f"rank > 1 AND (rank - 1) % {max_emails} = 0")
            .select(*_PLACE)
            .collect()
        )
        # Each slice reads a row group from every file, so range-partition if that would exceed the slice size.
        if (
            len(self) > _FEW_SLICES
            and count_files(self._rows) * ROWS_PER_GROUP > max_emails
        ):
            self._rows = _materialize_sorted(self._rows.repartitionByRange(*_PLACE))

    def __len__(self) -> int:
        return len(self._cuts) + 1

    def of_slice(self, slice_no: int) -> DataFrame:
        df = self._rows
        if slice_no > 0:
            df = df.filter(_is_at_or_after(self._cuts[slice_no - 1]))
        if slice_no < len(self._cuts):
            df = df.filter(~_is_at_or_after(self._cuts[slice_no]))
        return df.drop(*_PLACE)


def _materialize_sorted(df: DataFrame) -> DataFrame:
    return materialize(
        df.sortWithinPartitions(*_PLACE),
        {"parquet.block.row.count.limit": ROWS_PER_GROUP},
    )


def _is_at_or_after(cut: Sequence) -> Column:
    """Return whether a row's sort key is at or after ``cut``. Unlike a struct comparison, this allows predicate pushdown."""
    predicate = lit(True)
    for name, value in reversed(list(zip(_PLACE, cut))):
        predicate = (col(name) > value) | ((col(name) == value) & predicate)
    return predicate
