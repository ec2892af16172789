"""Predefined jobs and reports. Each takes a SparkSession and a landing directory, and returns a DataFrame.

Search terms and dates are optional arguments. Jobs write any tables, files or models under ``output_dir``, which
must be new unless the job documents otherwise. It defaults to a new directory under ``spark.checkpoint.dir``.
``sql/`` holds DuckDB SQL equivalents of many jobs, which the tests use as reference implementations.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from mailcellar.plans import (
    backups,
    indexing,
    insights,
    models,
    records,
    searches,
    streams,
)

_MODULES = (backups, records, indexing, searches, streams, insights, models)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_statements() -> dict[str, str]:
    """Return the reference SQL by job name. Each query runs standalone on views named after the landing tables."""
    queries = {
        file.name.removesuffix(".sql"): file.read_text()
        for file in files(__name__).joinpath("sql").iterdir()
    }
    shared_definitions = queries.pop("shared_definitions")
    return {
        name: f"{shared_definitions}SELECT * FROM (\n{query})"
        for name, query in sorted(queries.items())
    }
