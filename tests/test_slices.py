"""Tests that slices contain each email exactly once, oldest first, without a global sort of full records."""

import pytest
from pyspark.sql.functions import expr, lit

from mailcellar.jobs import sliced_emails
from mailcellar.jobs.backup import run_backup_in_slices
from mailcellar.jobs.sliced_emails import SlicedEmails
from mailcellar.sources import scratch
from mailcellar.sources.landing import LandingZone
from tests.builders import email, write_landing
from tests.compare import rows
from tests.probes import metric_totals


def test_records_are_materialized_once_for_all_slices(spark, tmp_path, monkeypatch):
    write_landing(tmp_path / "landing", emails=[email("a"), email("b")])
    saved_columns = []

    def spy_save(df, *args, original_save=scratch.save):
        saved_columns.append(df.columns)
        return original_save(df, *args)

    monkeypatch.setattr(scratch, "save", spy_save)
    source = LandingZone(spark, str(tmp_path / "landing")).mail_without_search

    assert run_backup_in_slices(source, str(tmp_path / "archive"), 1).version == 2
    assert sum("subject" in columns for columns in saved_columns) == 1


@pytest.mark.parametrize("max_emails", [3, 11, 100])
def test_slices_are_ordered_by_timestamp_and_key_with_ties_and_nulls(spark, max_emails):
    # Some of these synthetic ids are deliberately invalid UTF-8.
    emails_df = spark.range(22, numPartitions=3).selectExpr(
        "nullif(id % 3, 0) AS account_id",
        "string(unhex(hex(id * 11))) AS id",
        "string(id) AS blob_id",
        "timestamp_seconds(nullif(id % 4, 0) - 2) AS received_at",
    )
    ordered_blob_ids = [
        row.blob_id
        for row in emails_df.orderBy("received_at", "account_id", "id").collect()
    ]
    expected = sorted(
        (blob_id, index // max_emails) for index, blob_id in enumerate(ordered_blob_ids)
    )

    slices = SlicedEmails(emails_df, max_emails)

    assert (
        sorted(
            (row.blob_id, slice_no)
            for slice_no in range(len(slices))
            for row in slices.of_slice(slice_no).collect()
        )
        == expected
    )
    assert sorted(rows(slices.blob_keys.select("blob_id", "slice_no"))) == expected


@pytest.mark.parametrize(
    ("max_emails", "n_times"), [(2000, 6000), (2000, 1), (300, 6000)]
)
def test_slice_read_amplification_is_bounded(spark, monkeypatch, max_emails, n_times):
    monkeypatch.setattr(sliced_emails, "ROWS_PER_GROUP", 100)
    emails_df = spark.range(6000, numPartitions=4).select(
        lit(1).cast("bigint").alias("account_id"),
        *(expr("md5(string(id))").alias(name) for name in ("id", "blob_id")),
        expr(f"timestamp_seconds(pmod(hash(id), {n_times})) AS received_at"),
    )

    (rows_scanned,) = metric_totals(
        SlicedEmails(emails_df, max_emails).of_slice(1), "Scan parquet", "numOutputRows"
    )

    assert max_emails <= rows_scanned <= 1.7 * max_emails
