"""Replay landing tables through a streaming job to rebuild or test its output."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from mailcellar.functions.ranges import build_range_filters
from mailcellar.operators.scans import count_files
from mailcellar.parallel import run_concurrently
from mailcellar.sources.scratch import new_work_folder
from mailcellar.streaming.feeds import MAX_FILES_PER_BATCH, read_feed

MIN_DELIVERIES = 3


def replay(
    tables: Sequence[DataFrame],
    order_column: str,
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Write each table to its own feed in deliveries ordered by a non-null numeric or timestamp column.

    ``start_query`` receives one stream per table. After each delivery the job processes all available data and
    stops, then resumes from its checkpoint for the next. Each delivery fits within the micro-batch file limit,
    which preserves batch order.
    """
    spark = tables[0].sparkSession
    folders = [new_work_folder(spark, "feed") for _ in tables]
    n_deliveries = max(
        MIN_DELIVERIES, *(count_files(table) // MAX_FILES_PER_BATCH for table in tables)
    )
    for predicate in _split_into_equal_ranges(tables[0], order_column, n_deliveries):
        write_tasks = (
            partial(_write_to_feed, table.filter(predicate), folder)
            for table, folder in zip(tables, folders)
        )
        start_query(*run_concurrently(spark, *write_tasks)).awaitTermination()


def _split_into_equal_ranges(
    df: DataFrame, order_column: str, n_ranges: int
) -> list[Column]:
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = (
        df.agg(percentile_approx(order_column, quantiles, 10 * n_ranges)).first()[0]
        or []
    )
    return build_range_filters(order_column, boundaries)


def _write_to_feed(rows: DataFrame, folder: str) -> DataFrame:
    rows.coalesce(MAX_FILES_PER_BATCH).write.mode("append").parquet(folder)
    return read_feed(rows.sparkSession, folder, rows.schema.toDDL())
