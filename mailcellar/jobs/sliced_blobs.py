"""Assign landed blobs to the slices of a long run, reading each file's blob content at most twice.

Slices are ordered by received time and files by landing time. The two mostly agree, but nearly every file contains some
late-arriving mail, and fetching one blob means reading the whole file. So only the slice that needs most of a file
reads it directly. Blobs that other slices need from it are staged in a per-slice scratch directory, in a single pass
before the first slice starts. If the landed data is too small to justify that pass, every slice reads it directly.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from mailcellar.operators.messages import with_messages_in_ranges
from mailcellar.operators.partitioning import KeySample
from mailcellar.operators.repeats import deduplicate_hot_keys
from mailcellar.operators.scans import should_prefilter
from mailcellar.operators.skew import lookup_join
from mailcellar.schemas import BLOB_KEY
from mailcellar.sources.directory import BlobDirectory, get_file_paths
from mailcellar.sources.hadoop import HadoopPath
from mailcellar.sources.scratch import materialize, new_work_folder

_VISIT_KEY = ["file_path", "slice_no"]


class SlicedBlobs:
    """The blobs referenced by ``wanted``, each assigned to the lowest ``slice_no`` that references it."""

    def __init__(self, directory: BlobDirectory, wanted: DataFrame) -> None:
        self._landed = directory.blobs
        self._strays_folder = new_work_folder(wanted.sparkSession, "strays")
        first_slices = wanted.groupBy(*BLOB_KEY).agg(
            F.min("slice_no").alias("slice_no")
        )
        blob_locations = materialize(
            lookup_join(first_slices, directory.locate(wanted), BLOB_KEY)
        )
        self._direct = blob_locations
        if should_prefilter(self._landed.rows):
            read_plan = materialize(_plan_file_reads(blob_locations))
            self._direct = read_plan.filter("is_direct")
            self._copy_strays(blob_locations, read_plan.filter("NOT is_direct"))

    def of_slice(self, slice_no: int) -> DataFrame:
        """Return a superset of the blobs assigned to the given slice."""
        direct_blobs = _select_blob_content(
            self._landed.read(
                get_file_paths(self._direct.filter(col("slice_no") == slice_no))
            )
        )
        spark = self._landed.spark
        staging_dir = f"{self._strays_folder}/slice_no={slice_no}"
        if not HadoopPath(spark, staging_dir).exists():
            return direct_blobs
        # Deduplicate first: duplicates are distinguished by file position, which is unavailable after a union.
        return deduplicate_hot_keys(direct_blobs, BLOB_KEY).unionByName(
            spark.read.schema(direct_blobs.schema).parquet(staging_dir)
        )

    def _copy_strays(
        self, blob_locations: DataFrame, indirect_reads: DataFrame
    ) -> None:
        if paths := get_file_paths(indirect_reads):
            keys_to_stage = materialize(
                lookup_join(
                    blob_locations, indirect_reads, _VISIT_KEY, "left_semi"
                ).drop("file_path")
            )
            ranges = KeySample.of(keys_to_stage, BLOB_KEY).ranges(BLOB_KEY)
            blobs_to_stage = with_messages_in_ranges(
                keys_to_stage, self._landed.read(paths), _select_blob_content, ranges
            )
            blobs_to_stage.hint("rebalance", "slice_no").write.partitionBy(
                "slice_no"
            ).parquet(self._strays_folder)


def _plan_file_reads(blob_locations: DataFrame) -> DataFrame:
    """Return one row per file and slice that needs it, with ``is_direct`` set if the slice reads the file directly.

    Staging costs an extra read, so it saves nothing for a file that only two slices need.
    """
    file_window = Window.partitionBy("file_path")
    n_blobs = col("count")
    is_direct = (count("*").over(file_window) <= 2) | (
        2 * n_blobs > F.sum(n_blobs).over(file_window)
    )
    return (
        blob_locations.groupBy(*_VISIT_KEY)
        .count()
        .select(*_VISIT_KEY, is_direct.alias("is_direct"))
    )


def _select_blob_content(blobs: DataFrame) -> DataFrame:
    return blobs.select(*BLOB_KEY, "content")
