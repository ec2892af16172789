"""Scratch and output folders on the cluster's shared storage, which survive executor loss.

Work folders hold intermediate results and are cleaned up. Output folders hold a job's final results and are retained.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from mailcellar.session import is_local
from mailcellar.sources.hadoop import HadoopPath, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar(
    "short_lived_folders"
)
_log = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the caller's output folder, defaulting to a new one under ``spark.checkpoint.dir``."""
    folder = (
        chosen or f"{_get_shared_folder(spark)}/mailcellar-output-{uuid.uuid4().hex}"
    )
    _log.info("The output goes to %s", folder)
    return folder


def get_sibling_folder(spark: SparkSession, folder: str, purpose: str) -> str:
    """Return ``<folder>.<purpose>``, for sidecar tables that belong to a file tree but must be stored outside it."""
    return f"{HadoopPath(spark, folder).qualified()}.{purpose}"


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` that is deleted on application exit at the latest."""
    parent = TemporaryFolder(spark, inside=_get_shared_folder(spark))
    _scoped_temp_folders.get([]).append(parent)
    return f"{parent.location}/{purpose}"


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete work folders created inside the block on exit, so they don't accumulate in streaming jobs."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def save(
    rows: DataFrame, folder: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write the DataFrame to a new Parquet folder and read it back."""
    rows.write.options(**options or {}).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(
    rows: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage. This also gives the planner accurate size statistics."""
    return save(rows, new_work_folder(rows.sparkSession, "rows"), options)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
