"""CLI entry point: ``python -m mailcellar <command>`` or ``spark-submit mailcellar/__main__.py <command>``."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, translate

from mailcellar.functions.times import midnight
from mailcellar.jobs import archive as tables
from mailcellar.jobs import export
from mailcellar.jobs.backup import backfill, run_backup, run_backup_in_slices
from mailcellar.jobs.compaction import ALL_TABLES, compact
from mailcellar.jobs.expiry import HOLD_KEYWORD, expire
from mailcellar.jobs.integrity import check_integrity
from mailcellar.jobs.mbox import restore_as_mbox
from mailcellar.jobs.mirror import mirror_folder
from mailcellar.jobs.object_backup import run_object_backup
from mailcellar.jobs.repair import recover_records, write_patch
from mailcellar.jobs.takeover import import_objects, restart_stalled_accounts
from mailcellar.operators.audit import audit_archive
from mailcellar.operators.paging import EMAIL_ORDER, MAX_PAGE_SIZE, get_page
from mailcellar.operators.progress import OVERLAP
from mailcellar.operators.usage import object_folder_status
from mailcellar.operators.versions import first_versions
from mailcellar.plans import get_jobs
from mailcellar.schemas import BLOB_KEY, EMAILS
from mailcellar.search.index import read_index
from mailcellar.search.requests import answer_requests, validate_nested_requests
from mailcellar.search.searcher import DEFAULT_LIMIT, DEFAULT_RESULT_FIELDS, search
from mailcellar.session import create_session
from mailcellar.sources.files import read_files
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.objects import Inventory
from mailcellar.sources.scratch import get_sibling_folder, materialize, save
from mailcellar.sources.store import Store
from mailcellar.streaming.archiving import start_backup
from mailcellar.streaming.feeds import read_feed

_READ_ONLY_COMMANDS = {
    "status",
    "missed",
    "search",
    "answer",
    "list",
    "open",
    "restore",
    "export",
    "check",
}
_OBJECT_ARCHIVE_COMMANDS = {"backup", "backfill", "status", "open"}

_FOLDER_ARG_HELP = {
    "source": "the folder of landed tables",
    "feed": "the folder into which Parquet files of email records keep arriving",
    "archive": "the archive's folder",
    "answers": "the folder for the tables of statuses and results",
    "objects": "the folder of an object archive, with one root per account",
    "output": "the folder for the files, with one folder per account",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed, and print or write its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.slice_emails is not None if options.of_objects else options.index:
        parser.error(
            "--index is only for object archives, and --slice-emails only for others"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        report_df = options.run(
            SparkSession.getActiveSession() or create_session(), options
        )
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if options.report:
        report_df.write.parquet(options.report)
    elif options.manifest:
        _print_report(report_df.groupBy("status").count().orderBy("status"))
        print(f"The manifest is in {options.manifest}")
    else:
        _print_report(report_df)
    if options.fails_on and not report_df.filter(options.fails_on).isEmpty():
        parser.exit(1, f"{parser.prog}: the result has rows with {options.fails_on}\n")


def _backup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Back up the mail that is new since the last run."""
    if options.of_objects:
        return _object_backup(
            spark, options, None if options.restart_stalled else options.overlap
        )
    if options.restart_stalled:
        restart_stalled_accounts(Store.existing(spark, options.archive))
    source = LandingZone(spark, options.source).mail
    if options.slice_emails is None:
        return _read_last_run_log(run_backup(source, options.archive, options.overlap))
    archive = run_backup_in_slices(
        source, options.archive, options.slice_emails, options.overlap
    )
    return tables.get_account_totals(archive).orderBy("account_id")


def _follow(spark: SparkSession, options: Namespace) -> DataFrame:
    """Back up a feed of email records as a stream, resuming from the last checkpoint."""
    feed_df = read_feed(spark, options.feed, EMAILS)
    start_backup(
        feed_df, LandingZone(spark, options.source), options.archive, options.every
    ).awaitTermination()
    return tables.get_account_totals(Store(spark, options.archive)).orderBy(
        "account_id"
    )


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill late-arriving mail that incremental backups missed."""
    if options.of_objects:
        return _object_backup(spark, options, overlap=None)
    return _read_last_run_log(
        backfill(LandingZone(spark, options.source).mail, options.archive)
    )


def _missed(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the emails that backups skipped, with the reason for each."""
    skipped_df = first_versions(
        tables.get_pending_skipped_records(_open_snapshot(spark, options))
    )
    return skipped_df.select(
        "account_id", "id", "received_at", "reason", "seconds_late"
    ).orderBy("account_id", "id")


def _status(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the archive status for each account."""
    if options.of_objects:
        return object_folder_status(spark, options.archive).orderBy("account_id")
    return tables.get_archive_status(_open_snapshot(spark, options)).orderBy(
        "account_id"
    )


def _search(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the top hits for a search query."""
    index = read_index(_open_snapshot(spark, options))
    scoped_index = (
        index if options.account is None else index.of_account(options.account)
    )
    if scoped_index.field_stats.isEmpty():
        raise ValueError(
            "none of this mail is indexed; enable search for the account and run a backup"
        )
    return search(scoped_index, options.query, options.limit, options.fields).orderBy(
        "account_id", "rank"
    )


def _answer(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the landing zone's search requests against an archive's index."""
    landing = LandingZone(spark, options.source)
    index = read_index(_open_snapshot(spark, options))
    validated_df = save(
        validate_nested_requests(landing.search_requests, landing.accounts),
        f"{options.answers}/statuses",
    )
    save(answer_requests(index, validated_df), f"{options.answers}/results")
    return validated_df.groupBy("status").count().orderBy("status")


def _list(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a page of an account's mail, oldest first."""
    emails_df = _open_snapshot(spark, options).read(tables.EMAILS)
    page_df = get_page(
        emails_df, options.account, EMAIL_ORDER, options.offset, options.limit
    )
    return page_df.select("id", "blob_id", "received_at", "subject")


def _open(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write raw messages as .eml files."""
    blob_keys_df = spark.createDataFrame(
        [(options.account, blob_id) for blob_id in options.blob_ids], BLOB_KEY
    )
    if options.of_objects:
        blobs_df = export.blob_files(blob_keys_df, options.archive)
    else:
        stored_df = _open_snapshot(spark, options).files_with(
            tables.BLOBS, blob_keys_df
        )
        blobs_df = stored_df.filter(
            (stored_df.account_id == options.account)
            & stored_df.blob_id.isin(options.blob_ids)
        )
    return export.open_blobs(
        blob_keys_df,
        blobs_df,
        options.output,
        _new_manifest_path(spark, options, options.output),
    )


def _restore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write all mail as .eml or mbox files, in one folder per mailbox."""
    emails_df, blobs_df, mailboxes_df = _read_mail_tables(spark, options)
    if options.mbox:
        return restore_as_mbox(
            emails_df,
            blobs_df,
            options.output,
            _new_manifest_path(spark, options, options.output),
        )
    return export.restore_folders(
        emails_df,
        blobs_df,
        mailboxes_df,
        options.output,
        _new_manifest_path(spark, options, options.output),
    )


def _export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export an archive as an object archive."""
    manifest_path = _new_manifest_path(spark, options, options.objects)
    return export.export_object_archive(
        *_read_mail_tables(spark, options), options.objects, manifest_path
    )


def _import(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create an archive from an object archive. The next backup resumes from the imported watermarks."""
    outcomes_df = import_objects(read_files(spark, options.objects), options.archive)
    return outcomes_df.groupBy("kind", "outcome").count().orderBy("kind", "outcome")


def _mirror(spark: SparkSession, options: Namespace) -> DataFrame:
    """Sync missing or changed files from an object archive to a second root."""
    return mirror_folder(
        spark,
        options.objects,
        options.output,
        _new_manifest_path(spark, options, options.output),
    )


def _verify(spark: SparkSession, options: Namespace) -> DataFrame:
    """Audit an object archive and compare it with the raw messages in the landing zone."""
    return audit_archive(
        Inventory.of(read_files(spark, options.objects)),
        LandingZone(spark, options.source).blobs,
    )


def _repair(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write patch files that repair an object archive when copied over it."""
    inventory = Inventory.of(read_files(spark, options.objects))
    landing = LandingZone(spark, options.source)
    return write_patch(
        inventory,
        landing.mail_without_search,
        options.output,
        _new_manifest_path(spark, options, options.output),
    )


def _recover(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild records for an object archive's orphaned messages as a new feed for the follow command."""
    recovered_df = save(
        recover_records(read_files(spark, options.objects)), options.feed
    )
    return recovered_df.select("account_id", "id", "received_at", "subject")


def _check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Check that an archive's emails, raw messages and index are consistent, and exit with an error if not."""
    return materialize(check_integrity(_open_snapshot(spark, options))).orderBy(
        desc("n_failed"), "account_id", "rule"
    )


def _expire(spark: SparkSession, options: Namespace) -> DataFrame:
    """Remove mail received before a cutoff date from an archive and its index, unless it is flagged."""
    archive = expire(spark, options.archive, options.before, options.into, options.hold)
    return tables.get_account_totals(archive).orderBy("account_id")


def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact an archive by merging its batches."""
    return tables.get_account_totals(
        compact(spark, options.archive, options.after)
    ).orderBy("account_id")


def _unused(spark: SparkSession, options: Namespace) -> DataFrame:
    """List archive folders that can be deleted once all readers of older versions have finished."""
    archive = Store.existing(spark, options.archive)
    folders = [
        (table.name, folder)
        for table in ALL_TABLES
        for folder in archive.unused_batches(table)
    ]
    return spark.createDataFrame(folders, "table string, folder string")


def _jobs(spark: SparkSession, _options: Namespace) -> DataFrame:
    """List the built-in jobs."""
    descriptions = [
        (name, inspect.getdoc(job).splitlines()[0]) for name, job in get_jobs().items()
    ]
    return spark.createDataFrame(descriptions, "job string, purpose string")


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a built-in job on the landing zone tables."""
    job = get_jobs()[options.job]
    if options.output is None:
        return job(spark, options.source)
    if "output_dir" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{options.job} writes nothing by itself; use --report to keep its result"
        )
    return job(spark, options.source, output_dir=options.output)


def _object_backup(
    spark: SparkSession, options: Namespace, overlap: timedelta | None
) -> DataFrame:
    landing = LandingZone(spark, options.source)
    manifest_path = _new_manifest_path(spark, options, options.archive)
    source = landing.mail if options.index else landing.mail_without_search
    return run_object_backup(
        source, options.archive, manifest_path, overlap, options.index
    )


def _new_manifest_path(spark: SparkSession, options: Namespace, output_dir: str) -> str:
    """Return a timestamped manifest path next to ``output_dir`` and store it in ``options.manifest``."""
    options.manifest = f"{get_sibling_folder(spark, output_dir, 'manifests')}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    return options.manifest


def _print_report(report_df: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time."""
    print(*report_df.columns, sep="\t")
    formatted_df = report_df.select(
        *(
            translate(col(name).cast("string"), "\t\r\n", "   ")
            for name in report_df.columns
        )
    )
    for row in formatted_df.toLocalIterator():
        print(*(value or "" for value in row), sep="\t")


def _read_last_run_log(archive: Store) -> DataFrame:
    return (
        archive.read(tables.RUN_LOG)
        .filter(f"run_no = {archive.version}")
        .orderBy("account_id")
    )


def _open_snapshot(spark: SparkSession, options: Namespace) -> Store:
    return Store.existing(spark, options.archive, options.as_of_run)


def _read_mail_tables(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    archive = _open_snapshot(spark, options)
    return [
        archive.read(table) for table in (tables.EMAILS, tables.BLOBS, tables.MAILBOXES)
    ]


def _parse_duration(seconds: str) -> timedelta:
    if not seconds.isdecimal():
        raise ArgumentTypeError(f"expected a number of seconds from 0, got {seconds!r}")
    return timedelta(seconds=int(seconds))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="mailcellar", description="Back up, audit, search and export mail."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], DataFrame],
        *folder_args: str,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            run=handler,
            fails_on=None,
            manifest=None,
            index=None,
            of_objects=False,
            slice_emails=None,
        )
        for folder_arg in folder_args:
            subparser.add_argument(folder_arg, help=_FOLDER_ARG_HELP[folder_arg])
        subparser.add_argument(
            "--report",
            help="write the whole result to this new Parquet folder in place of showing it",
        )
        # Object archives are not versioned, so --as-of-run and --of-objects are mutually exclusive.
        group = (
            subparser.add_mutually_exclusive_group()
            if name in _READ_ONLY_COMMANDS & _OBJECT_ARCHIVE_COMMANDS
            else subparser
        )
        if name in _READ_ONLY_COMMANDS:
            group.add_argument(
                "--as-of-run",
                type=int,
                help="read the archive as it was after the run of this number",
            )
        if name in _OBJECT_ARCHIVE_COMMANDS:
            group.add_argument(
                "--of-objects",
                action="store_true",
                help="the archive is an object archive",
            )
        if name in _OBJECT_ARCHIVE_COMMANDS - _READ_ONLY_COMMANDS:
            subparser.add_argument(
                "--index",
                help="with --of-objects: keep a search index of the archive in this folder",
            )
        return subparser

    backup_parser = add_command("backup", _backup, "source", "archive")
    backup_parser.add_argument(
        "--restart-stalled",
        action="store_true",
        help="start accounts with unreadable marks in 1970",
    )
    backup_parser.add_argument(
        "--overlap",
        type=_parse_duration,
        default=OVERLAP,
        help="seconds before each mark to resume from",
    )
    backup_parser.add_argument(
        "--slice-emails",
        type=int,
        help="commit after every so many emails, oldest first",
    )
    follow_parser = add_command("follow", _follow, "feed", "source", "archive")
    follow_parser.add_argument(
        "--every",
        help='keep running, with a batch at this interval, such as "5 minutes"',
    )
    add_command("backfill", _backfill, "source", "archive")
    add_command("missed", _missed, "archive")
    add_command("status", _status, "archive")

    search_parser = add_command("search", _search, "archive")
    search_parser.add_argument(
        "query", help='such as: +invoice "payment due"~2 -from_name:robot'
    )
    search_parser.add_argument("--account", type=int, help="search this account only")
    search_parser.add_argument(
        "--limit", type=int, default=DEFAULT_LIMIT, help="hits per account"
    )
    search_parser.add_argument(
        "--fields",
        nargs="+",
        default=DEFAULT_RESULT_FIELDS,
        help="any of id, blob_id and subject",
    )
    add_command("answer", _answer, "source", "archive", "answers")

    list_parser = add_command("list", _list, "archive")
    list_parser.add_argument("--account", type=int, required=True)
    list_parser.add_argument("--offset", type=int, default=0)
    list_parser.add_argument("--limit", type=int, default=MAX_PAGE_SIZE)

    open_parser = add_command("open", _open, "archive", "output")
    open_parser.add_argument("blob_ids", nargs="+")
    open_parser.add_argument("--account", type=int, required=True)

    restore_parser = add_command("restore", _restore, "archive", "output")
    restore_parser.add_argument(
        "--mbox", action="store_true", help="pack each mailbox into a few mbox files"
    )
    add_command("export", _export, "archive", "objects")
    add_command("import", _import, "objects", "archive")
    add_command("mirror", _mirror, "objects", "output")
    add_command("verify", _verify, "objects", "source")
    add_command("repair", _repair, "objects", "source", "output")
    add_command("recover", _recover, "objects", "feed")
    add_command("check", _check, "archive").set_defaults(fails_on="n_failed > 0")
    expire_parser = add_command("expire", _expire, "archive")
    expire_parser.add_argument(
        "before", type=midnight, help="the first UTC day to keep, as YYYY-MM-DD"
    )
    expire_parser.add_argument(
        "--into",
        help="leave the archive as it is, and write what remains to this new folder",
    )
    expire_parser.add_argument(
        "--hold", default=HOLD_KEYWORD, help="the keyword that keeps mail of any age"
    )
    compact_parser = add_command("compact", _compact, "archive")
    compact_parser.add_argument(
        "--after",
        type=int,
        default=0,
        help="merge only the batches written after this version",
    )
    add_command("unused", _unused, "archive")

    add_command("jobs", _jobs)
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job",
        choices=get_jobs(),
        metavar="job",
        help="a name that the jobs command lists",
    )
    run_parser.add_argument("source", help=_FOLDER_ARG_HELP["source"])
    run_parser.add_argument(
        "--output",
        help="a new folder for the tables, files or model that the job writes",
    )
    return parser
