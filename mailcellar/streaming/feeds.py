"""Feeds: folders that continuously receive Parquet files, read as streams in bounded micro-batches.

No job here sets a watermark, since a backup must keep mail however late it arrives. Each micro-batch is a single
commit to a store and is idempotent, so Spark can safely replay it after a restart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mailcellar.sources.scratch import short_lived_scratch

MAX_FILES_PER_BATCH = 2000


def read_feed(
    spark: SparkSession, folder: str, schema: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Read a feed as a stream with a fixed schema, oldest files first and at most ``max_files`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, every ``interval`` or, if unset, until available data is processed."""

    def run_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with short_lived_scratch():
            process_batch(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return writer.foreachBatch(run_batch).start()
