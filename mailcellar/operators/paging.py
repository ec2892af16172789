"""Paginate an archive without gaps or overlaps between pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, when

from mailcellar.operators.ranking import rank_rows
from mailcellar.operators.skew import MAX_GROUP_ROWS, lookup_join

MAX_PAGE_SIZE = 50

EMAIL_ORDER = ("received_at", "id")
MAILBOX_ORDER = ("id",)


def page_size() -> Column:
    """Return the server's limit if it is between 1 and ``MAX_PAGE_SIZE``, otherwise ``MAX_PAGE_SIZE``."""
    server_limit = col("max_objects_in_get")
    return when(server_limit.between(1, MAX_PAGE_SIZE), server_limit).otherwise(
        MAX_PAGE_SIZE
    )


def with_pages(
    records: DataFrame, accounts: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add each record's ``position`` and ``page_no`` within its account, both 0-based."""
    ranked = rank_rows(records, ["account_id"], order_by).withColumn(
        "position", col("rank") - 1
    )
    with_limits = lookup_join(
        ranked,
        accounts.select("account_id", "max_objects_in_get"),
        ["account_id"],
        "left",
    )
    return with_limits.select(
        *records.columns,
        "position",
        floor(col("position") / page_size()).alias("page_no"),
    )


def get_page(
    records: DataFrame,
    account_id: int,
    order_by: Sequence[str],
    offset: int = 0,
    limit: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Return up to ``limit`` records for one account in sort order, starting at ``offset``."""
    if offset < 0 or limit < 1:
        raise ValueError(
            f"a page needs an offset from 0 and a limit from 1, got {offset} and {limit}"
        )
    account_records = records.filter(col("account_id") == account_id)
    if offset + limit <= MAX_GROUP_ROWS:
        return account_records.orderBy(*order_by).offset(offset).limit(limit)
    ranked = rank_rows(account_records, ["account_id"], order_by)
    return (
        ranked.filter(col("rank").between(offset + 1, offset + limit))
        .orderBy("rank")
        .select(records.columns)
    )
