"""Tests that range partitioning, file summaries and row locators minimize file reads and shuffle large rows at most once."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id

from mailcellar.jobs import archive as tables
from mailcellar.jobs.backup import run_backup
from mailcellar.jobs.compaction import compact
from mailcellar.operators import repeats, scans, versions
from mailcellar.operators.messages import extract_bodies
from mailcellar.operators.partitioning import PART, KeySample
from mailcellar.operators.versions import (
    first_versions,
    first_versions_in_ranges,
    first_versions_since,
)
from mailcellar.plans.inputs import read_archived_mail
from mailcellar.schemas import BLOB_KEY, EMAIL_KEY
from mailcellar.search.documents import filter_emails_with_blob
from mailcellar.search.index import POSTINGS, add_documents
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.store import Store, Table
from tests.builders import (
    JANUARY,
    MAY,
    account,
    utc_datetime,
    blob,
    append_delivery,
    email,
    write_landing,
)
from tests.compare import collect_column, rows
from tests.probes import (
    MANY_FILES_CONF,
    NO_BROADCAST_CONF,
    executed_plan,
    input_files,
    metric_totals,
    shuffle_row_counts,
)

KEYS_TABLE = Table(
    "keys", "account_id bigint, id string", order=EMAIL_KEY, id_column="id"
)


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame passed to Store.exchange for each table."""
    dfs_by_table = {}

    def exchange_spy(store, table, batches, df, original=Store.exchange):
        dfs_by_table[table.name] = df
        return original(store, table, batches, df)

    monkeypatch.setattr(Store, "exchange", exchange_spy)
    return dfs_by_table


@pytest.fixture(scope="module")
def landed_blobs(spark, sample_dir, tmp_path_factory):
    """Return the sample blobs, split into enough files for a scan to use all cores."""
    blobs_dir = str(tmp_path_factory.mktemp("landed") / "blobs")
    LandingZone(spark, sample_dir).blobs.repartition(64).write.parquet(blobs_dir)
    return spark.read.parquet(blobs_dir)


def test_archiving_shuffles_blobs_and_bodies_once(
    spark, sample_dir, landed_blobs, tmp_path, written, settings
):
    archive = Store(spark, str(tmp_path))
    with settings(NO_BROADCAST_CONF | MANY_FILES_CONF):
        emails = tables.add_emails(archive, read_archived_mail(spark, sample_dir)[0])
        n_blobs = tables.add_blobs(archive, landed_blobs, emails).count()
        add_documents(
            archive, filter_emails_with_blob(emails, landed_blobs), landed_blobs
        )
        for table, large_column in (("blobs", "content"), ("postings", "body")):
            (n_shuffled,) = shuffle_row_counts(written[table], large_column)
            assert n_blobs <= n_shuffled < 1.03 * n_blobs
            assert "rangepartitioning" not in executed_plan(written[table])


def test_indexing_shuffles_emails_once_when_some_blobs_are_missing(
    spark, sample_dir, landed_blobs, tmp_path, written, settings
):
    store = Store(spark, str(tmp_path))
    emails = tables.add_emails(store, read_archived_mail(spark, sample_dir)[0])
    with settings(NO_BROADCAST_CONF):
        documents = add_documents(store, emails, landed_blobs, some_missing=True)
        assert shuffle_row_counts(written["postings"], "subject") == [emails.count()]

    expected_keys = rows(
        filter_emails_with_blob(emails, landed_blobs).select(*EMAIL_KEY)
    )
    assert (
        rows(documents.select(*EMAIL_KEY))
        == rows(store.read(POSTINGS).select(*EMAIL_KEY).distinct())
        == expected_keys
    )
    assert len(expected_keys) < emails.count()


def test_missing_blob_detection_shuffles_only_unmatched_emails(
    spark, sample_dir, tmp_path, written, settings
):
    with settings(NO_BROADCAST_CONF):
        archive = run_backup(LandingZone(spark, sample_dir).mail, str(tmp_path))
        n_missing = archive.read(tables.MISSING_BLOBS).count()
        assert (
            shuffle_row_counts(written["missing_blobs"], "subject")
            == [n_missing]
            != [0]
        )

    emails_without_blob = (
        tables.get_email_states(archive).filter("NOT has_blob").select(*EMAIL_KEY)
    )
    assert rows(archive.read(tables.MISSING_BLOBS).select(*EMAIL_KEY)) == rows(
        emails_without_blob
    )


def test_large_incremental_backup_shuffles_emails_once(
    spark, sample_dir, tmp_path, written, settings, lower_thresholds
):
    source = LandingZone(spark, sample_dir).mail_without_search
    archive = Store(spark, str(tmp_path))
    tables.add_emails(archive, source.emails.filter("crc32(id) % 2 = 0"))
    archive.commit()
    lower_thresholds()
    with settings(NO_BROADCAST_CONF | MANY_FILES_CONF):
        archive = run_backup(source, str(tmp_path), overlap=None)
        assert len(shuffle_row_counts(written["emails"], "subject")) == 1
        assert "rangepartitioning" not in executed_plan(written["emails"])

    version_key = [*EMAIL_KEY, "record_no"]
    assert rows(archive.read(tables.EMAILS).select(version_key)) == rows(
        first_versions(source.emails)[version_key]
    )
    new_emails = archive.read(tables.EMAILS, after=1).select(
        *EMAIL_KEY, "_metadata.file_name"
    )
    files = [file for *_, file in sorted(new_emails.collect())]
    assert files == sorted(files) and len(set(files)) == 12


def test_backup_builds_one_bloom_filter_for_all_required_blobs(
    spark, tmp_path, monkeypatch, lower_thresholds
):
    landing_dir = tmp_path / "landing"
    archive_dir = str(tmp_path / "archive")
    key_counts = []
    write_landing(
        landing_dir,
        as_folders=True,
        mail_accounts=[account()],
        emails=[email("old")],
        blobs=[blob("Bold")],
    )
    run_backup(LandingZone(spark, str(landing_dir)).mail, archive_dir)
    append_delivery(
        landing_dir,
        emails=[*map(email, "abc"), email("d", blob_id="Bold")],
        blobs=[blob(f"B{c}") for c in "abc"],
    )

    def bloom_filter_spy(lookup_df, keys, original=scans._bloom_filter):
        if keys == BLOB_KEY:
            key_counts.append(lookup_df.count())
        return original(lookup_df, keys)

    lower_thresholds()
    monkeypatch.setattr(scans, "_bloom_filter", bloom_filter_spy)
    source = LandingZone(spark, str(landing_dir)).mail
    # Pass the blobs as a non-file-backed table to skip the directory lookup, which builds its own Bloom filter.
    archive = run_backup(replace(source, blobs=source.blobs.select("*")), archive_dir)

    # One filter each for the archived blob, the three new blobs, and all four candidates for backfilling missing blobs.
    assert sorted(key_counts) == [1, 3, 4]
    assert tables.get_email_states(archive).filter("indexed").count() == 5


def test_hot_email_key_is_deduplicated_before_range_partitioning(
    spark, tmp_path, monkeypatch, lower_thresholds
):
    id_expr = "string(if(id % 3 = 0, 0, id)) AS id"
    spark.range(3000).selectExpr(
        "1L AS account_id", id_expr, "'b' AS blob_id", "-id AS record_no"
    ).write.parquet(f"{tmp_path}/records")
    lower_thresholds()
    monkeypatch.setattr(versions, "MAX_GROUP_ROWS", 100)
    records = spark.read.parquet(f"{tmp_path}/records")
    existing_keys = spark.createDataFrame([(1, "1")] * 2, KEYS_TABLE.schema)
    deduplicated = first_versions_in_ranges(records, existing_keys)
    assert shuffle_row_counts(deduplicated, PART) == [2003]
    assert rows(deduplicated) == rows(first_versions(records).filter("id <> '1'"))


def test_blob_scan_applies_only_selective_filters(
    landed_blobs, lower_thresholds, monkeypatch
):
    lower_thresholds()
    assert scans.prune_files(landed_blobs, landed_blobs, BLOB_KEY) is landed_blobs
    assert repeats.deduplicate_hot_keys(landed_blobs, BLOB_KEY) is landed_blobs

    lookup_df = landed_blobs.filter("crc32(blob_id) % 100 = 0")
    pruned_by_list = scans.prune_files(landed_blobs, lookup_df, BLOB_KEY).select(
        *BLOB_KEY
    )
    monkeypatch.setattr(scans, "_MOST_LISTED_FILES", 1)
    pruned_by_binary_search = scans.prune_files(
        landed_blobs, lookup_df, BLOB_KEY
    ).select(*BLOB_KEY)

    assert "aggregate(" not in executed_plan(pruned_by_list)
    assert rows(pruned_by_list) == rows(pruned_by_binary_search)
    assert (
        set(rows(lookup_df.select(*BLOB_KEY)))
        < set(rows(pruned_by_list))
        < set(rows(landed_blobs.select(*BLOB_KEY)))
    )


def test_compaction_derives_blob_partition_ranges_from_keys(
    spark, landed_blobs, tmp_path, written, settings
):
    archive = Store(spark, str(tmp_path))
    for bucket in (0, 1):
        tables.add_blobs(
            archive,
            landed_blobs,
            landed_blobs.filter(pmod(F.hash("blob_id"), lit(2)) == bucket),
        )
        archive.commit()
    with settings(MANY_FILES_CONF):
        compacted = compact(spark, str(tmp_path)).read(tables.BLOBS)

    assert "rangepartitioning" not in executed_plan(written["blobs"])
    assert rows(compacted) == rows(archive.read(tables.BLOBS))
    files = [
        file
        for *_, file in sorted(
            compacted.select(*BLOB_KEY, "_metadata.file_name").collect()
        )
    ]
    assert files == sorted(files) and len(set(files)) == 12


def test_range_partitions_are_balanced_and_ordered_and_split_hot_keys(spark, settings):
    emails = spark.range(9000).selectExpr(
        "id % 2 AS account_id", "string(if(id % 3 = 0, 7, id)) AS blob_id", "id"
    )
    blobs = spark.range(18_000).selectExpr(
        "id % 2 AS account_id", "string(id div 4) AS blob_id", "'text' AS content"
    )
    with settings(MANY_FILES_CONF):
        ranges = KeySample.of(emails, emails.columns).ranges(emails.columns)
        partitioned_rows = sorted(map(tuple, ranges.deal(emails).collect()))
        joined = ranges.join(emails, blobs, BLOB_KEY, "left")
        assert rows(joined) == rows(emails.join(blobs.distinct(), BLOB_KEY, "left"))
        assert (
            len(
                set(
                    collect_column(
                        joined.withColumn(PART, spark_partition_id()).filter(
                            "blob_id = '7'"
                        ),
                        PART,
                    )
                )
            )
            >= 4
        )

    partition_ids = [row[-1] for row in partitioned_rows]
    assert partition_ids == sorted(partition_ids)
    assert all(
        400 < partition_ids.count(partition_id) < 1200 for partition_id in range(12)
    )


def test_range_partitioning_handles_null_and_malformed_keys(spark, settings):
    keys = spark.range(50).selectExpr(
        "nullif(id % 5, 0) AS account_id", "string(unhex(hex(nullif(id * 5, 5)))) AS id"
    )
    with settings(MANY_FILES_CONF):
        for sample_keys in (keys, keys.limit(1), keys.limit(0)):
            assert (
                KeySample.of(sample_keys, EMAIL_KEY)
                .ranges(EMAIL_KEY)
                .deal(keys)
                .filter(col(PART) >= 0)
                .count()
                == 50
            )


def test_summaries_select_exactly_the_files_whose_range_contains_a_lookup_key(
    spark, tmp_path, settings, lower_thresholds
):
    rng = random.Random(0)

    def generate_keys(count):
        ids = ("".join(rng.choices("abé", k=rng.randrange(7))) for _ in range(count))
        return [(rng.choice([1, 1, 1, 2, 3]), email_id) for email_id in ids]

    lower_thresholds()
    store = Store(spark, str(tmp_path))
    with settings(MANY_FILES_CONF):
        for _batch in range(2):
            store.append(
                KEYS_TABLE,
                KEYS_TABLE.in_ranges(
                    spark.createDataFrame(generate_keys(200), KEYS_TABLE.schema)
                ),
            )
            store.commit()
    store = Store(spark, str(tmp_path))
    file_ranges = rows(
        store.read(KEYS_TABLE)
        .groupBy("_metadata.file_name", "account_id")
        .agg(F.min("id"), F.max("id"))
    )

    for lookup_keys in (
        [(1, "")],
        [(1, "z"), (4, "a"), (2, None)],
        *map(generate_keys, (1, 2, 5, 20, 60)),
    ):
        expected = {
            file
            for file, account_id, low, high in file_ranges
            if any(
                key_account == account_id
                and key_id is not None
                and low <= key_id <= high
                for key_account, key_id in lookup_keys
            )
        }
        pruned = store.files_with(
            KEYS_TABLE, spark.createDataFrame(lookup_keys, KEYS_TABLE.schema)
        )
        assert {file.name for file in input_files(pruned)} == expected


def test_batches_without_a_summary_are_fully_scanned(spark, tmp_path, lower_thresholds):
    store = Store(spark, str(tmp_path))
    lookup_df = spark.createDataFrame([(1, "b")], KEYS_TABLE.schema)
    store.append(KEYS_TABLE, spark.createDataFrame([(1, "a")], KEYS_TABLE.schema))
    store.commit()
    lower_thresholds()
    store.append(KEYS_TABLE, lookup_df)
    assert collect_column(store.files_with(KEYS_TABLE, lookup_df), "id") == ["a", "b"]
    store.commit()
    assert collect_column(store.files_with(KEYS_TABLE, lookup_df), "id") == ["b"]


def test_deduplication_does_not_shuffle_bodies(landed_blobs, monkeypatch):
    key_counts = landed_blobs.groupBy(*BLOB_KEY).count()
    n_duplicate_keys = key_counts.filter("count > 1").count()
    bodies = extract_bodies(landed_blobs)
    assert n_duplicate_keys > 5
    assert (
        shuffle_row_counts(bodies, "body")
        == shuffle_row_counts(bodies, "content")
        == []
    )
    assert rows(bodies.select(*BLOB_KEY)) == rows(key_counts.select(*BLOB_KEY))

    monkeypatch.setattr(scans, "MAX_BROADCAST_KEYS", n_duplicate_keys - 1)
    fallback_bodies = extract_bodies(landed_blobs)
    assert sum(shuffle_row_counts(fallback_bodies, "body")) < 3 * n_duplicate_keys
    assert (
        rows(fallback_bodies)
        == rows(bodies)
        == rows(extract_bodies(landed_blobs.union(landed_blobs)))
    )


def test_hot_keys_are_deduplicated_before_any_shuffle(
    spark, tmp_path, lower_thresholds
):
    spark.range(3000).selectExpr("if(id % 3 = 0, 0, id div 3) AS key").write.parquet(
        f"{tmp_path}/t"
    )
    lower_thresholds()
    remaining_keys = collect_column(
        repeats.deduplicate_hot_keys(spark.read.parquet(f"{tmp_path}/t"), ["key"]),
        "key",
    )
    assert sorted(remaining_keys) == sorted([*range(1000), *range(1, 1000)])


def test_prune_files_skips_files_without_matching_keys(spark, tmp_path):
    spark.range(0, 700, numPartitions=70).write.parquet(str(tmp_path / "table"))
    pruned = scans.prune_files(
        spark.read.parquet(str(tmp_path / "table")), spark.range(5, 700, 100), ["id"]
    )
    assert metric_totals(pruned, "Scan parquet", "numFiles") == [7]


def test_time_filter_is_pushed_down_and_older_records_are_not_shuffled(
    spark, sample_dir, settings
):
    emails = LandingZone(spark, sample_dir).emails
    since = utc_datetime("2024-06-01")
    with settings(NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "1000"}):
        recent = first_versions_since(emails, since)
        assert "GreaterThanOrEqual(received_at" in executed_plan(recent)
        assert sum(shuffle_row_counts(recent, "record_no")) < emails.count() / 4
    assert rows(recent) == rows(
        first_versions(emails).filter(col("received_at") >= since)
    )


def test_time_filter_uses_only_the_first_version_timestamp(spark, tmp_path):
    timestamps_by_id = {
        "old": (JANUARY, MAY),
        "undated": (None, MAY),
        "recent": (MAY, JANUARY),
    }
    records = [
        email(email_id, received_at)
        for email_id, timestamps in timestamps_by_id.items()
        for received_at in timestamps
    ]
    records += [email("rejected_first", blob_id=""), email("rejected_first", MAY)]
    emails = LandingZone(spark, write_landing(tmp_path, emails=records)).emails
    assert collect_column(first_versions_since(emails, MAY), "id") == [
        "recent",
        "rejected_first",
    ]
