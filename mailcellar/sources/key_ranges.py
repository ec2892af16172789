"""Key range summaries for file pruning, so that looking up a few keys does not require a full table scan.

A summary has one row per account and file, with the minimum and maximum id. Each row is keyed by ``stem``, the common
byte prefix of those two ids. This makes an id lookup an equi-join on account and stem instead of a range join of all
ids against all ranges. The files of a batch do not overlap, so fewer than 256 share a stem, no matter how many files
a large account spans.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, length, lit

from mailcellar.operators.skew import lookup_join
from mailcellar.schemas import ACCOUNT_KEY

SUMMARY_SCHEMA = "account_id bigint, file string, low binary, high binary, stem binary"


def summarize_key_ranges(df: DataFrame, id_column: str, batch: str) -> DataFrame:
    """Compute the key range summary of one batch folder. Files are recorded as ``<batch>/<name>``."""
    ids = df.selectExpr(
        "account_id", "_metadata.file_name", f"binary({id_column}) AS id"
    )
    ranges = ids.groupBy("account_id", "file_name").agg(
        F.min("id").alias("low"), F.max("id").alias("high")
    )
    prefix_length = "array_max(filter(sequence(0, length(low)), n -> substr(low, 1, n) = substr(high, 1, n)))"
    file = concat_ws("/", lit(batch), "file_name").alias("file")
    return ranges.select(
        "account_id",
        file,
        "low",
        "high",
        expr(f"substr(low, 1, {prefix_length}) AS stem"),
    )


def files_with_ids(summary: DataFrame, wanted: DataFrame, id_column: str) -> list[str]:
    """Return the files whose key range for an account covers at least one of its requested ids."""
    stem_lengths = summary.select(
        "account_id", length("stem").alias("depth")
    ).distinct()
    ids = lookup_join(
        wanted.selectExpr("account_id", f"binary({id_column}) AS id"),
        stem_lengths,
        ACCOUNT_KEY,
    )
    # A range's bounds differ in the first byte after the stem, so ids sharing that byte cannot straddle the range.
    id_groups = ids.groupBy(
        "account_id",
        expr("substr(id, 1, depth) AS stem"),
        expr("substr(id, depth + 1, 1)"),
    )
    bounds = id_groups.agg(F.min("id").alias("least"), F.max("id").alias("greatest"))
    return _collect_file_names(
        summary.join(bounds, ["account_id", "stem"]).filter(
            "least <= high AND greatest >= low"
        )
    )


def files_with_accounts(summary: DataFrame, accounts: DataFrame) -> list[str]:
    """Return the files that contain rows for any of the given accounts."""
    return _collect_file_names(lookup_join(summary, accounts, ACCOUNT_KEY, "left_semi"))


def _collect_file_names(ranges: DataFrame) -> list[str]:
    return ranges.select("file").distinct().toArrow()["file"].to_pylist()
