"""Look up the records that users requested by id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from mailcellar.operators.ranking import first_per_group
from mailcellar.operators.skew import lookup_join
from mailcellar.schemas import EMAIL_KEY


def filter_requests_by_kind(
    fetches: DataFrame, kind: str, id_column: str = "id"
) -> DataFrame:
    """Return the requests for one object kind, renaming ``object_id`` to the id column of that kind's table."""
    return fetches.filter(col("kind") == kind).withColumnRenamed("object_id", id_column)


def fetch(records: DataFrame, requests: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return each requested record once, with its request count in ``n_requests``."""
    return records.join(
        requests.groupBy(*join_keys).agg(count("*").alias("n_requests")), join_keys
    )


def get_last_fetched(emails: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the most recently requested email in ``emails`` for each account."""
    requested = lookup_join(
        filter_requests_by_kind(fetches, "email"), emails, EMAIL_KEY
    )
    return first_per_group(
        requested, ["account_id"], [desc("asked_at"), desc("fetch_id")]
    ).select(emails.columns)
