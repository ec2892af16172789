"""Tests for query plans and code paths specific to large or skewed data, triggered by lowering thresholds."""

import re
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, expr, spark_partition_id

from mailcellar.jobs import compaction
from mailcellar.jobs.archive import BLOBS, EMAILS
from mailcellar.jobs.backup import run_backup
from mailcellar.jobs.intake import SourceReader
from mailcellar.operators import messages, paging, scans, skew
from mailcellar.operators.ranking import rank_rows, top_per_group
from mailcellar.operators.scans import find_new_rows, prefilter_if_large, prune_files
from mailcellar.operators.skew import lookup_join
from mailcellar.parallel import run_concurrently
from mailcellar.plans import backups, indexing, records, searches, streams
from mailcellar.plans.inputs import read_archived_mail
from mailcellar.schemas import BLOB_KEY
from mailcellar.search.index import POSTINGS, STORED_DOCUMENTS, index_mail
from mailcellar.search.searcher import search
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    short_lived_scratch,
    new_work_folder,
)
from mailcellar.sources.store import Store
from tests.builders import utc_datetime
from tests.compare import assert_rows, rows
from tests.probes import NO_BROADCAST_CONF, executed_plan, metric_totals

SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_key_between_aggregations(spark, settings, how):
    facts_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "hash(id)"
    )
    lookup_df = spark.range(9000).groupBy(expr("id % 4000 AS key")).count()

    def sum_by_key(joined_df):
        return joined_df.groupBy("key").sum()

    with settings(SKEW_JOIN_CONF):
        assert "skew=true" not in executed_plan(
            sum_by_key(facts_df.join(lookup_df, "key", how))
        )
        assert "skew=true" in executed_plan(
            sum_by_key(lookup_join(facts_df, lookup_df, ["key"], how))
        )
        assert rows(sum_by_key(lookup_join(facts_df, lookup_df, ["key"], how))) == rows(
            sum_by_key(facts_df.join(lookup_df, "key", how))
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_duplicate_blob_joins_once_per_email_across_all_partitions(
    spark, settings, how
):
    emails_df = spark.range(60_000).selectExpr(
        "1L AS account_id", "string(greatest(id % 2, 9 - id)) AS blob_id", "id"
    )
    blobs_df = spark.range(5000).selectExpr(
        "1L AS account_id", "if(id = 0, '7', '0') AS blob_id", "'text' AS content"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = messages.with_messages(emails_df, blobs_df, lambda df: df, how)
        assert rows(joined_df) == rows(
            emails_df.join(blobs_df.distinct(), BLOB_KEY, how)
        )
        blob_partitions = rows(
            joined_df.select("blob_id", spark_partition_id()).distinct()
        )
        assert [
            partition_id for blob_id, partition_id in blob_partitions if blob_id == "0"
        ] == [0, 1, 2, 3]


@pytest.mark.parametrize(
    "job",
    [
        backups.incremental_backup,
        backups.checkpointed_backup,
        backups.expire_archived_mail,
        indexing.extract_body,
        indexing.incremental_index,
        indexing.search_documents,
        indexing.build_postings,
        indexing.index_statistics,
        searches.run_nested_search_requests,
        searches.search_top_k,
        searches.search_snippets,
        searches.similar_emails,
        records.lookup_blob,
        streams.stream_search_index,
        streams.stream_attach_blobs,
        streams.stream_daily_volume,
    ],
)
def test_job_output_is_unchanged_on_large_table_and_skew_code_paths(
    spark, awkward_dir, lower_thresholds, job
):
    expected = rows(job(spark, awkward_dir))
    lower_thresholds()
    assert_rows(job(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        streams.streaming_backup,
        streams.stream_mailboxes,
        streams.stream_search_index,
        streams.stream_attach_blobs,
        streams.stream_daily_volume,
        streams.stream_search_alerts,
    ],
)
def test_stream_output_is_unchanged_by_periodic_compaction(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    baseline_dir = str(tmp_path / "plain")
    compacted_dir = str(tmp_path / "tidied")
    expected = rows(job(spark, awkward_dir, baseline_dir))
    monkeypatch.setattr(compaction, "COMMITS_PER_TIDYING", 2)
    assert_rows(job(spark, awkward_dir, compacted_dir), expected)
    assert Store(spark, compacted_dir).version > Store(spark, baseline_dir).version


def test_bodies_are_shuffled_once_and_never_broadcast(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(scans, "SMALL_TABLE_BYTES", 0)
    plan_above_udf = executed_plan(
        indexing.search_documents(spark, sample_dir)
    ).partition("ArrowEvalPython")[0]
    body_subplan = plan_above_udf.rpartition("FileScan")[2]
    assert "Broadcast" not in plan_above_udf
    assert body_subplan.count("Exchange") == 1


def test_keys_are_broadcast_only_up_to_a_limit(spark, tmp_path, settings, monkeypatch):
    spark.range(1000).write.parquet(str(tmp_path / "table"))
    table_df = spark.read.parquet(str(tmp_path / "table"))
    at_limit_df = spark.range(995, 1005)
    over_limit_df = spark.range(994, 1005)
    monkeypatch.setattr(scans, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(scans, "MAX_BROADCAST_KEYS", 10)

    with settings(NO_BROADCAST_CONF):
        assert prefilter_if_large(table_df, at_limit_df, ["id"]).count() == 5
        assert metric_totals(
            prefilter_if_large(table_df, spark.range(100_000), ["id"]),
            "BroadcastExchange",
            "numOutputRows",
        ) == [10]
        for batch_df in (at_limit_df, over_limit_df):
            assert_rows(
                find_new_rows(table_df, batch_df, ["id"]),
                [(n,) for n in range(1000, 1005)],
            )


@pytest.mark.parametrize("max_group_rows", [10, 10_000])
def test_ranks_are_consecutive_regardless_of_group_splitting(
    spark, settings, max_group_rows
):
    values = [
        (0 if n % 3 else n % 50, None if n % 5 == 0 else n % 7, n) for n in range(900)
    ]
    sorted_rows = sorted(
        values, key=lambda row: (row[0], row[1] is None, -(row[1] or 0), row[2])
    )
    group_offsets = {
        row[0]: index for index, row in reversed(list(enumerate(sorted_rows)))
    }

    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    ):
        df = spark.createDataFrame(values, "key int, value int, id int")
        ranked_df = rank_rows(
            df, ["key"], [desc_nulls_last("value"), "id"], max_group_rows
        )
        assert_rows(
            ranked_df,
            [
                (*row, index - group_offsets[row[0]] + 1)
                for index, row in enumerate(sorted_rows)
            ],
        )


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST_CONF])
def test_splits_and_ranks_large_group_with_null_key(spark, settings, joins):
    df = spark.range(100).selectExpr("if(id < 90, NULL, id) AS key", "id")
    with settings({**joins, "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert [
            split_df.count() for split_df in skew.split_by_group_size(df, ["key"], 10)
        ] == [10, 90]
        expected = [(None, n, n + 1) if n < 90 else (n, n, 1) for n in range(100)]
        assert_rows(rank_rows(df, ["key"], ["id"], 10), expected)


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_below_and_above_limit_pushdown_threshold(spark, limit):
    top_df = top_per_group(
        spark.range(4000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], limit
    )
    assert_rows(top_df, [(n % 2, n, n // 2 + 1) for n in range(2 * limit)])


@pytest.mark.parametrize("offset", [0, 7, 100_001])
def test_paginates_at_any_offset(spark, offset):
    df = spark.range(240_000).selectExpr("id % 2 AS account_id", "id div 2 AS id")
    page_df = paging.get_page(df, 1, paging.MAILBOX_ORDER, offset, limit=3)
    assert [row.id for row in page_df.collect()] == [offset, offset + 1, offset + 2]


def test_prunes_files_without_matching_keys(spark, tmp_path):
    spark.range(0, 700, numPartitions=70).write.parquet(str(tmp_path / "table"))
    table_df = spark.read.parquet(str(tmp_path / "table")).filter("id % 10 < 3")
    keys_df = spark.range(21, 700, 400)

    assert rows(prune_files(table_df, keys_df, ["id"])) == [
        (20,),
        (21,),
        (22,),
        (420,),
        (421,),
        (422,),
    ]
    assert not rows(prune_files(table_df, keys_df.limit(0), ["id"]))
    assert prune_files(table_df.distinct(), keys_df, ["id"]).count() == 210


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST_CONF])
@pytest.mark.parametrize(
    "job", [searches.search_term, searches.search_nested, searches.search_facets]
)
def test_scan_reads_each_record_and_parses_each_message_once(
    spark, sample_dir, settings, joins, job
):
    with settings(joins):
        plan = executed_plan(job(spark, sample_dir))
    assert plan.count("ArrowEvalPython") == plan.count("emails.parquet") == 1


@pytest.mark.parametrize(
    "job", [searches.search_field, searches.search_address, searches.search_match_all]
)
def test_non_body_searches_do_not_read_message_content(spark, sample_dir, job):
    assert "content" not in executed_plan(job(spark, sample_dir))


def test_duplicate_records_are_dropped_before_shuffle(spark, sample_dir):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        executed_plan(records.attach_blobs(spark, sample_dir)),
    )


def test_index_search_pushes_down_term_filters_and_avoids_python_udfs(
    spark, awkward_dir, tmp_path, settings
):
    index = index_mail(*read_archived_mail(spark, awkward_dir), str(tmp_path / "index"))
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(search(index, "invoice"))
    postings_scans = [line for line in plan.splitlines() if "/postings/" in line]
    assert postings_scans
    assert all(
        "EqualTo(term,invoice)" in scan and "positions" not in scan
        for scan in postings_scans
    )
    assert "Arrow" not in plan


def test_fetch_by_ids_shuffles_only_requested_records(spark, sample_dir, settings):
    with settings(NO_BROADCAST_CONF):
        shuffle_row_counts = metric_totals(
            records.fetch_by_ids(spark, sample_dir), "Exchange", "shuffleRecordsWritten"
        )
    assert max(shuffle_row_counts) < LandingZone(spark, sample_dir).emails.count() / 5


def test_incremental_backup_skips_processed_files_and_clusters_by_account(
    spark, sample_dir, tmp_path, settings
):
    for table in ("mail_accounts", "mailboxes", "blobs"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sample_dir}/{table}.parquet")
    emails_df = LandingZone(spark, sample_dir).emails
    emails_df.repartitionByRange(20, "landed_at").write.parquet(
        str(tmp_path / "emails.parquet")
    )
    source = LandingZone(spark, str(tmp_path)).mail
    archive_dir = str(tmp_path / "archive")

    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    ):
        initial_archive = run_backup(
            source.as_of(utc_datetime("2024-04-01")), archive_dir
        )
        archives = [
            run_backup(source, archive_dir),
            compaction.compact(spark, archive_dir),
        ]
    for archive in archives:
        assert not SourceReader(archive, source).new_rows("emails").inputFiles()
        assert (
            SourceReader(archive, replace(source, emails=emails_df)).new_rows("emails")
            is emails_df
        )
        for table in (EMAILS, BLOBS, POSTINGS, STORED_DOCUMENTS):
            file_ranges = rows(
                archive.read(table)
                .groupBy("_metadata.file_path")
                .agg(F.min("account_id"), F.max("account_id"))
            )
            assert (
                1
                < sum(low <= 1 <= high for _, low, high in file_ranges)
                < len(file_ranges) / 3
            )
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(landed_at" in executed_plan(
            SourceReader(initial_archive, source).new_rows("emails")
        )


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = urlparse(
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ).path
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(f"{shared_dir}/mailcellar-" in file for file in files)


def test_short_lived_scratch_removes_only_its_own_folders(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_scratch():
        work_uris = [
            new_work_folder(spark, "rows"),
            *run_concurrently(spark, lambda: new_work_folder(spark, "rows")),
        ]
        scratch_dirs = [Path(urlparse(uri).path).parent for uri in work_uris]
        assert all(path.exists() for path in scratch_dirs)
    assert not any(path.exists() for path in scratch_dirs)
    assert retained_df.count() == 3


def test_cluster_without_shared_folder_raises():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_work_folder(mock_spark, "rows")
