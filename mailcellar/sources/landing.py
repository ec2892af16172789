"""Readers for the landing zone tables: mail, legacy archives and user requests."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailcellar import schemas
from mailcellar.sources.deliveries import IncrementalSource

MAIL_TABLES = {
    "mailboxes": schemas.MAILBOXES,
    "emails": schemas.EMAILS,
    "blobs": schemas.BLOBS,
}


@dataclass(frozen=True)
class MailSource:
    """The input tables of a backup. If ``accounts`` is omitted, search is disabled for all accounts."""

    mailboxes: DataFrame
    emails: DataFrame
    blobs: DataFrame
    accounts: DataFrame | None = None
    origin: Mapping[str, IncrementalSource] = field(default_factory=dict)

    def landed_tables(self) -> dict[str, IncrementalSource]:
        """Return the file source of each table whose DataFrame has not since been filtered or replaced."""
        return {
            name: source
            for name, source in self.origin.items()
            if source.rows is getattr(self, name)
        }

    def as_of(self, time: datetime) -> "MailSource":
        """Return a point-in-time view containing only the rows that landed before ``time``."""
        origin = {
            name: replace(src, until=min(time, src.until or time))
            for name, src in self.landed_tables().items()
        }
        tables = {
            name: (
                origin[name].rows
                if name in origin
                else getattr(self, name).filter(col("landed_at") < time)
            )
            for name in MAIL_TABLES
        }
        return replace(self, **tables, origin=origin)


@dataclass(frozen=True)
class LandingZone:
    """A folder with one Parquet file or folder per table, each named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def accounts(self) -> DataFrame:
        return self._read("mail_accounts", schemas.ACCOUNTS)

    @property
    def emails(self) -> DataFrame:
        return self._read("emails", schemas.EMAILS)

    @property
    def blobs(self) -> DataFrame:
        return self._read("blobs", schemas.BLOBS)

    @property
    def mailboxes(self) -> DataFrame:
        return self._read("mailboxes", schemas.MAILBOXES)

    @property
    def stored_objects(self) -> DataFrame:
        return self._read("stored_objects", schemas.STORED_OBJECTS)

    @property
    def search_requests(self) -> DataFrame:
        return self._read("search_requests", schemas.SEARCH_REQUESTS)

    @property
    def nested_requests(self) -> DataFrame:
        return self._read("nested_requests", schemas.SEARCH_REQUESTS)

    @property
    def fetch_requests(self) -> DataFrame:
        return self._read("fetch_requests", schemas.FETCH_REQUESTS)

    @property
    def mail(self) -> MailSource:
        return replace(self.mail_without_search, accounts=self.accounts)

    @property
    def mail_without_search(self) -> MailSource:
        origin = {table: self.deliveries(table) for table in MAIL_TABLES}
        return MailSource(
            **{table: source.rows for table, source in origin.items()}, origin=origin
        )

    def deliveries(self, table: str) -> IncrementalSource:
        """Return the incremental source for the mailboxes, emails or blobs table."""
        return IncrementalSource(
            self.spark, f"{self.folder}/{table}.parquet", MAIL_TABLES[table]
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
