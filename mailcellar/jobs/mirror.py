"""Sync an object archive to a second root directory. The source is read-only, and nothing is deleted.

Each run plans the action for every object before writing, so task retries cannot change the report. The target listing
identifies missing objects and size mismatches; only objects of equal size are read on both sides and compared. Every
written file is read back and verified. Progress objects are written last, so the mirror's watermarks never get ahead
of its data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    split,
    substr,
    when,
)

from mailcellar.functions.records import content_digest, content_md5, size_bytes
from mailcellar.operators.scans import prefilter_if_large, repartition_expensive_rows
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import union_by_name
from mailcellar.schemas import OBJECT_KEY
from mailcellar.sources.files import (
    to_arrow_uri,
    list_files,
    with_contents,
    write_files,
)
from mailcellar.sources.objects import PROGRESS_PATH
from mailcellar.sources.scratch import materialize, save

# Matches a path segment that is portable across storage systems and cannot be used for path traversal.
_SAFE_NAME = r"\A(?!\.+\z)[A-Za-z0-9_.-]{1,255}\z"

Loader = Callable[[DataFrame], DataFrame]


def mirror_folder(
    spark: SparkSession, source: str, target: str, report: str
) -> DataFrame:
    """Sync the object archive in ``source`` to ``target``, then write and return the report.

    The report contains each object's ``status`` (copied, replaced, unchanged or refused), and the ``size_bytes`` and
    ``content_md5`` of the target file. For refused objects, ``reason`` is unsafe_path, holds_other_objects, or
    blocked_in_target (a file in the target would have to become a directory, or vice versa).
    """
    inner, outer = sorted(
        (f"{to_arrow_uri(spark, folder).rstrip('/')}/" for folder in (source, target)),
        reverse=True,
    )
    if inner.startswith(outer):
        raise ValueError("neither of a mirror and its source can lie within the other")
    return _mirror(
        list_files(spark, source),
        lambda subset: with_contents(_repartition_by_object(subset), source),
        target,
        report,
    )


def mirror_objects(objects: DataFrame, target: str, report: str) -> DataFrame:
    """Like ``mirror_folder``, but with a table of stored objects as the source."""

    def load_contents(subset: DataFrame) -> DataFrame:
        contents = prefilter_if_large(objects, subset, OBJECT_KEY).select(
            *OBJECT_KEY, "content"
        )
        return _repartition_by_object(subset).join(
            _repartition_by_object(contents).hint("merge"), OBJECT_KEY
        )

    return _mirror(
        objects.select(*OBJECT_KEY, size_bytes()), load_contents, target, report
    )


def find_invalid_objects(objects: DataFrame) -> DataFrame:
    """Return objects whose path is unsafe or is a parent of another object's path, one row per ``reason``."""
    segments = split(substr("object_path", lit(2)), "/")
    is_safe = col("object_path").startswith("/") & forall(
        segments, lambda segment: segment.rlike(_SAFE_NAME)
    )
    conflicts = objects.join(_distinct_parent_folders(objects), OBJECT_KEY, "left_semi")
    return union_by_name(
        _with_rejection_reason(objects.filter(~is_safe), "unsafe_path"),
        _with_rejection_reason(conflicts, "holds_other_objects"),
    )


def _mirror(
    source_listing: DataFrame, loader: Loader, target: str, report: str
) -> DataFrame:
    listing_diff = materialize(
        _compare_by_listing(
            materialize(source_listing),
            materialize(list_files(source_listing.sparkSession, target)),
        )
    )
    content_diff = materialize(
        _compare_by_content(
            listing_diff.filter("status IS NULL").select(*OBJECT_KEY), loader, target
        )
    )
    plan = union_by_name(listing_diff.filter("status IS NOT NULL"), content_diff)
    needs_copy = col("status").isin("copied", "replaced")
    is_progress = col("object_path") == PROGRESS_PATH
    written = [
        _copy_objects(plan.filter(needs_copy & phase_filter), loader, target)
        for phase_filter in (~is_progress, is_progress)
    ]
    return save(union_by_name(plan.filter(~needs_copy), *written), report)


def _compare_by_listing(
    source_listing: DataFrame, target_listing: DataFrame
) -> DataFrame:
    """Derive each object's ``status`` from paths and sizes, leaving it null if the contents must be compared."""
    conflicting_files = (
        _distinct_parent_folders(source_listing)
        .join(target_listing, OBJECT_KEY, "left_semi")
        .withColumnRenamed("object_path", "folder")
    )
    blocked = union_by_name(
        source_listing.join(
            _distinct_parent_folders(target_listing), OBJECT_KEY, "left_semi"
        ),
        lookup_join(
            _explode_parent_folders(source_listing),
            conflicting_files,
            ["account_id", "folder"],
            "left_semi",
        ),
    )
    combined = union_by_name(
        source_listing.select(*OBJECT_KEY, "size_bytes"),
        target_listing.selectExpr(*OBJECT_KEY, "size_bytes AS present_bytes"),
        find_invalid_objects(source_listing),
        _with_rejection_reason(blocked, "blocked_in_target"),
    )
    per_object = combined.groupBy(*OBJECT_KEY).agg(
        *(F.max(name).alias(name) for name in combined.drop(*OBJECT_KEY).columns)
    )
    status = """CASE WHEN reason IS NOT NULL THEN 'refused' WHEN present_bytes IS NULL THEN 'copied'
        WHEN present_bytes <> size_bytes THEN 'replaced' END AS status"""
    return per_object.filter("size_bytes IS NOT NULL").selectExpr(
        *OBJECT_KEY, status, "reason"
    )


def _compare_by_content(objects: DataFrame, loader: Loader, target: str) -> DataFrame:
    source_digests = loader(objects).select(
        *OBJECT_KEY, content_digest().alias("original")
    )
    status = (
        when(col("original") == content_digest(), "unchanged")
        .otherwise("replaced")
        .alias("status")
    )
    return with_contents(source_digests, target).select(
        *OBJECT_KEY, status, size_bytes(), content_md5()
    )


def _copy_objects(objects: DataFrame, loader: Loader, target: str) -> DataFrame:
    file_path = when(isnotnull("content"), substr("object_path", lit(2)))
    files = loader(objects.select(*OBJECT_KEY, "status")).withColumns(
        {"file_path": file_path, "original": content_md5()}
    )
    written = materialize(write_files(files, target))
    if mismatch := written.filter("(content_md5 = original) IS NOT TRUE").first():
        raise OSError(
            f"the copy of {mismatch.object_path} in account {mismatch.account_id} differs from its source"
        )
    return written.drop("file_path", "original")


def _explode_parent_folders(objects: DataFrame) -> DataFrame:
    """Return one row per object and ancestor ``folder``."""
    ancestors_sql = "transform(split(object_path, '/'), (name, depth) -> substring_index(object_path, '/', depth))"
    return objects.withColumn("folder", explode(expr(ancestors_sql))).filter(
        "folder <> ''"
    )


def _distinct_parent_folders(objects: DataFrame) -> DataFrame:
    return (
        _explode_parent_folders(objects)
        .selectExpr("account_id", "folder AS object_path")
        .distinct()
    )


def _with_rejection_reason(objects: DataFrame, reason: str) -> DataFrame:
    return objects.select(*OBJECT_KEY, lit(reason).alias("reason"))


def _repartition_by_object(df: DataFrame) -> DataFrame:
    return repartition_expensive_rows(df, *OBJECT_KEY)
