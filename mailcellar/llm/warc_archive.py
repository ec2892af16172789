"""A content-addressed archive of WARC records. Payloads are deduplicated by SHA-256 and headers are stored unchanged.

``headers`` and ``payloads`` are Parquet directories. Payloads are bucketed by digest, so they are shuffled once on
write, and only those shared by several records are shuffled again on read.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    lit,
    octet_length,
    pmod,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from mailcellar.llm.warc import get_header_field, build_revisit_header
from mailcellar.operators.skew import lookup_join
from mailcellar.sources.hadoop import HadoopPath
from mailcellar.sources.scratch import materialize

_HEADERS_SCHEMA = "source string, position bigint, warc_header binary, http_header binary, digest binary, payload_bytes int"
_PAYLOADS_SCHEMA = "digest binary, payload binary, n_records bigint"
_RECORD_COLUMNS = ("source", "position", "warc_header", "http_header")

# A payload shared by more records than this is replicated across several tasks.
MAX_RECORDS_PER_COPY = 1000


@dataclass(frozen=True)
class ContentArchive:
    headers: DataFrame
    payloads: DataFrame

    @classmethod
    def create(cls, records: DataFrame, archive_dir: str) -> "ContentArchive":
        """Write ``warc.RECORDS_SCHEMA`` rows to a new directory, with one payload bucket per shuffle partition.

        Digests are computed from the payload bytes, never read from a header, and a second hash detects collisions.
        Duplicate records are kept, null payloads are stored as empty, and extra columns are ignored. The archive can
        be opened only after the write completes. Empty input produces an empty archive.
        """
        spark = records.sparkSession
        payload = coalesce("payload", lit(b""))
        hashed = records.select(
            *_RECORD_COLUMNS, _digest(payload).alias("digest"), payload.alias("payload")
        )
        headers = hashed.select(
            *_RECORD_COLUMNS, "digest", octet_length("payload").alias("payload_bytes")
        )
        headers.write.parquet(f"{archive_dir}/headers", compression="zstd")

        hashes_match = F.min(xxhash64("payload")) == F.max(xxhash64("payload"))
        checked_payload = _check_or_raise(
            first("payload"), hashes_match, "two payloads have the digest"
        )
        payloads = hashed.groupBy("digest").agg(
            checked_payload.alias("payload"), count("*").alias("n_records")
        )
        n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        with _temp_table_name(spark) as table:
            writer = payloads.write.bucketBy(n_buckets, "digest").sortBy("digest")
            writer.saveAsTable(
                table,
                format="parquet",
                path=_resolve_payload_folder(spark, archive_dir),
                compression="zstd",
            )
        HadoopPath(spark, f"{archive_dir}/archive.json").publish_text(
            json.dumps({"n_buckets": n_buckets})
        )
        return cls.open(spark, archive_dir)

    @classmethod
    def open(cls, spark: SparkSession, archive_dir: str) -> "ContentArchive":
        n_buckets = int(
            json.loads(HadoopPath(spark, f"{archive_dir}/archive.json").read_text())[
                "n_buckets"
            ]
        )
        location = (
            _resolve_payload_folder(spark, archive_dir)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as table:
            bucket_spec = (
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {n_buckets} BUCKETS"
            )
            spark.sql(
                f"CREATE TABLE {table} ({_PAYLOADS_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return cls(
                spark.read.schema(_HEADERS_SCHEMA).parquet(f"{archive_dir}/headers"),
                spark.table(table),
            )

    def records(self, min_revisit_bytes: int | None = None) -> DataFrame:
        """Return the stored records byte for byte. A missing payload or a digest mismatch fails the job.

        If ``min_revisit_bytes`` is set, response payloads of at least that size are deduplicated: the first response
        keeps the payload and the others become revisit records that refer to it. Records are ordered by source and
        position, with null positions last. Duplicates of the first record remain responses.
        """
        shared_payloads = self.payloads.filter("n_records > 1").select(
            "digest", _verify_payload().alias("payload")
        )
        unique_payloads = self.payloads.filter("n_records = 1").select(
            "digest", _verify_payload().alias("payload")
        )
        # A bucket cannot be split across tasks, so keep heavily shared payloads out of the bucketed join.
        unique_headers = lookup_join(
            self.headers, shared_payloads.select("digest"), ["digest"], "left_anti"
        )
        shared_headers = lookup_join(
            self.headers, shared_payloads.select("digest"), ["digest"], "left_semi"
        )
        restored = _assemble_records(
            unique_headers.join(unique_payloads, "digest", "left")
        )
        if min_revisit_bytes is not None:
            shared_headers, revisits = _split_off_revisits(
                shared_headers, min_revisit_bytes
            )
            restored = restored.unionByName(revisits)
        return restored.unionByName(
            _assemble_records(_join_shared_payloads(shared_headers, shared_payloads))
        )


def payload_inventory(
    records: DataFrame, label_field: str = "WARC-Record-ID"
) -> DataFrame:
    """Return each record's ``record_type`` and its full payload's ``payload_bytes`` and SHA-256 ``payload_digest``.

    Size and digest are computed from the payload bytes. A revisit takes them from the referenced response, or null if
    that is missing. ``label`` is the record's ``label_field`` header, and ``refers_to`` is the referenced response's.
    """
    header_fields = {
        "label": label_field,
        "record_type": "WARC-Type",
        "id": "WARC-Record-ID",
        "target": "WARC-Refers-To",
    }
    metadata = materialize(
        records.select(
            *(
                get_header_field("warc_header", field).alias(name)
                for name, field in header_fields.items()
            ),
            struct(
                octet_length("payload").alias("size"),
                _digest(col("payload")).alias("digest"),
            ).alias("own"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = metadata.filter(~is_revisit)
    originals = non_revisits.groupBy(col("id").alias("target")).agg(
        F.min(struct("label", "own")).alias("original")
    )
    resolved = lookup_join(metadata.filter(is_revisit), originals, ["target"], "left")
    inventory = non_revisits.selectExpr(
        "label", "own", "record_type", "string(NULL) AS refers_to"
    ).union(resolved.select("label", "original.own", "record_type", "original.label"))
    return inventory.selectExpr(
        "label",
        "bigint(own.size) AS payload_bytes",
        "lower(hex(own.digest)) AS payload_digest",
        "record_type",
        "refers_to",
    )


def _split_off_revisits(
    headers: DataFrame, min_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the headers that still need a payload and the complete revisit records."""
    is_response = get_header_field("warc_header", "WARC-Type").eqNullSafe("response")
    is_large_response = is_response & (col("payload_bytes") >= min_bytes)
    sort_key = struct(
        "source", col("position").isNull().alias("unplaced"), "position", "warc_header"
    )
    keyed = materialize(headers.withColumn("place", when(is_large_response, sort_key)))
    first_per_digest = keyed.groupBy("digest").agg(F.min("place").alias("first"))
    joined = lookup_join(keyed, first_per_digest, ["digest"])
    is_revisit = coalesce(col("place") > col("first"), lit(False))
    revisit_header = build_revisit_header(
        col("warc_header"), col("http_header"), col("first.warc_header")
    )
    revisits = joined.filter(is_revisit).withColumns(
        {"warc_header": revisit_header, "payload": lit(b"")}
    )
    return joined.filter(~is_revisit).select(*headers.columns), revisits.select(
        *_RECORD_COLUMNS, "payload"
    )


def _join_shared_payloads(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Attach payloads with a salted join. AQE would see only the small headers, not the size of the join output."""
    salt_counts = headers.groupBy("digest").agg(
        ceil(count("*") / MAX_RECORDS_PER_COPY).alias("n_copies")
    )
    salted = lookup_join(headers, salt_counts, ["digest"]).withColumn(
        "copy_no", pmod(xxhash64(*_RECORD_COLUMNS), "n_copies")
    )
    replicated = payloads.join(salt_counts, "digest").withColumn(
        "copy_no", expr("explode(sequence(0L, n_copies - 1))")
    )
    return salted.join(replicated.hint("merge"), ["digest", "copy_no"])


def _assemble_records(joined: DataFrame) -> DataFrame:
    payload = _check_or_raise(
        col("payload"), col("payload").isNotNull(), "no payload has the digest"
    )
    return joined.select(*_RECORD_COLUMNS, payload.alias("payload"))


def _digest(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _verify_payload() -> Column:
    return _check_or_raise(
        col("payload"),
        _digest(col("payload")) == col("digest"),
        "a damaged payload has the digest",
    )


def _check_or_raise(value: Column, condition: Column, error_message: str) -> Column:
    return when(condition, value).otherwise(
        raise_error(concat(lit(f"{error_message} "), F.hex("digest")))
    )


def _resolve_payload_folder(spark: SparkSession, archive_dir: str) -> str:
    """Return the fully qualified payload path, since the catalog resolves relative paths against its warehouse."""
    return HadoopPath(spark, f"{archive_dir}/payloads").qualified()


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name, which Spark requires for bucketing. Drop the table on exit, keeping its files."""
    name = f"payloads_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
