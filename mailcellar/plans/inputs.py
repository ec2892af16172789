"""Read the landing zone inputs shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from mailcellar.operators.versions import first_versions
from mailcellar.sources.landing import LandingZone


def read_archived_mail(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the landed emails, deduplicated to their first version as in the archive, and the landed raw messages."""
    landing = LandingZone(spark, data_dir)
    return first_versions(landing.emails), landing.blobs
