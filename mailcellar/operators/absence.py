"""Split emails by whether their raw message blob exists, without shuffling the email records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, lit

from mailcellar.operators import scans
from mailcellar.operators.skew import null_safe_lookup_join
from mailcellar.operators.totals import union_by_name
from mailcellar.schemas import BLOB_KEY
from mailcellar.sources.scratch import materialize


class MissingBlobs:
    """Keys of referenced blobs that do not exist, computed from key columns only and broadcast if few enough."""

    def __init__(self, emails: DataFrame, blobs: DataFrame) -> None:
        existing_keys = blobs.select(*BLOB_KEY, lit(True).alias("is_present")).dropna()
        blob_counts = (
            union_by_name(emails.select(*BLOB_KEY), existing_keys)
            .groupBy(*BLOB_KEY)
            .agg(count("is_present").alias("n"))
        )
        missing_keys = materialize(blob_counts.filter("n = 0").select(*BLOB_KEY))
        self._keys = (
            broadcast(missing_keys)
            if missing_keys.count() <= scans.MAX_BROADCAST_KEYS
            else missing_keys
        )

    def complete(self, emails: DataFrame) -> DataFrame:
        """Filter a subset of the original emails to those whose blob exists."""
        return null_safe_lookup_join(emails, self._keys, BLOB_KEY, "left_anti")

    def lacking(self, emails: DataFrame) -> DataFrame:
        """Filter a subset of the original emails to those whose blob is missing."""
        return null_safe_lookup_join(emails, self._keys, BLOB_KEY, "left_semi")
