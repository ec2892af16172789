"""Predefined jobs. Each takes a SparkSession and a directory of ``<table>.parquet`` tables, and returns a DataFrame.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding, label) and
``pages`` (page_id, url, html). ``sql/`` contains DuckDB reference queries for some jobs, which the tests compare against.
"""

import hashlib
from datetime import UTC, datetime
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    expr,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from mailcellar.llm import (
    packing,
    quality_ranking,
    quality_rules,
    sentence_pieces,
    simhash,
    vector_search,
    warc,
)
from mailcellar.llm.byte_pairs import BytePairVocabulary
from mailcellar.llm.examples import (
    MAX_EXAMPLES,
    Examples,
    is_held_out,
    sample_labelled_examples,
)
from mailcellar.llm.license_notices import build_common_templates
from mailcellar.llm.licenses import scan_licenses
from mailcellar.llm.secret_patterns import STRONG_RULES
from mailcellar.llm.secret_scans import scan_secrets
from mailcellar.llm.vector_codes import compress
from mailcellar.llm.vectors import quantize
from mailcellar.llm.warc_archive import ContentArchive, payload_inventory
from mailcellar.llm.whitening import fit_whitening, whiten
from mailcellar.operators.scans import with_columns_evaluated_once
from mailcellar.operators.skew import null_safe_lookup_join
from mailcellar.sources.scratch import materialize, resolve_output_folder

# Placeholder, since the pages table has no fetch timestamp.
_UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)


def length_bucket_packing(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Pack all documents into training batches: one row per batch, with its padded token ids and source documents."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"),
        BytePairVocabulary.load(vocabulary_file),
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document and report whether its token ids round-trip to the original text."""
    documents = read_table(spark, data_dir, "documents")
    return sentence_pieces.encode_documents(
        documents, sentence_pieces.load_model(model_file)
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_stride: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is divisible by ``query_stride``.

    Components are first quantized to ``floor(scale * x)``, so scores are integers and reproducible across machines.
    """
    # Floor in double precision to preserve non-finite values, which the search then skips.
    quantized = expr(
        f"transform(embedding, x -> rint({scale}D * x) - double(rint({scale}D * x) > {scale}D * x))"
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    queries = vectors.filter(col("vec_id") % query_stride == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    neighbors = vector_search.top_k(
        vector_search.build_index(vectors), queries, k, skip_own_id=True
    )
    return neighbors.withColumn("score", col("score").try_cast("bigint"))


def quality_rule_verdicts(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and the trees trained on the labels."""
    rules = quality_rules.QualityRules.fit(
        training_examples(spark, data_dir, max_examples)
    )
    return quality_rules.evaluate_documents(
        read_table(spark, data_dir, "documents"), rules
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return each document's quality score, prediction and whether its label was ``held_out`` from training."""
    ranker = quality_ranking.train_ranker_from_labels(
        training_examples(spark, data_dir, max_examples)
    )
    scored = quality_ranking.classify_documents(
        read_table(spark, data_dir, "documents"), ranker
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Archive pages by content, export WARC files with revisit records for duplicates, and return their inventory."""
    base_dir = resolve_output_folder(spark, output_dir)
    responses = warc.build_response_records(
        read_table(spark, data_dir, "pages"), _UNKNOWN_TIME
    )
    archive = ContentArchive.create(responses, f"{base_dir}/archive")
    written = warc.write_warc(archive.records(min_revisit_bytes), f"{base_dir}/warc")
    return payload_inventory(
        warc.read_warc(written, f"{base_dir}/warc"), "WARC-Page-ID"
    ).selectExpr(
        "bigint(label) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(refers_to) AS refers_to",
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's hex-encoded fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common licenses detected in each document and their positions."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), build_common_templates(spark)
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's hex-encoded four-byte code, its error, its label's total error and the codebook digest.

    The digest is computed over the comma-separated codebook values, ordered by subspace, entry and position.
    """
    codes, codebooks = compress(
        read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    )
    codes = materialize(codes)
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return null_safe_lookup_join(codes, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credentials detected in each document as comma-separated ``kind:start:end`` spans.

    Each kind in ``STRONG_RULES`` also gets a count column, and ``base_sha256`` is the digest of only those kinds' spans.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    strong_kinds = [rule.kind for rule in STRONG_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    n_components: int = 16,
    scale: int = 64,
    shift: int = 1_000_000,
) -> DataFrame:
    """Return the ``whitened`` value and ``explained`` variance ratio for each vector and one-based ``component``.

    Components are first quantized to ``floor(scale * c) + shift``. Given ``n`` distinct vectors with element-wise sums
    ``S``, ``deviation`` is the exact sum of ``(n * x - S) ** 2``, or null on 64-bit overflow.
    """
    embeddings = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", "embedding AS given"
    )
    vectors = with_columns_evaluated_once(
        embeddings, embedding=quantize("given", scale, shift)
    )
    model = fit_whitening(vectors, n_components)

    def to_bigint_array(values: Column) -> Column:
        return values.cast("array<double>").try_cast("array<bigint>")

    shifted = to_bigint_array(
        zip_with("embedding", lit(model.origin.tolist()), lambda x, origin: x - origin)
    )
    n = lit(model.n_vectors).cast("bigint")
    diffs = zip_with(
        shifted,
        to_bigint_array(lit(model.sums.tolist())),
        lambda x, s: try_subtract(try_multiply(n, x), s),
    )
    deviation = aggregate(
        diffs, expr("0L"), lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )
    variance_ratios = lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    whitened = with_columns_evaluated_once(whiten(vectors, model), deviation=deviation)
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(variance_ratios, "index").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def training_examples(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> Examples:
    """Sample up to ``max_examples`` labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return sample_labelled_examples(
        read_table(spark, data_dir, "documents"), labels, max_examples
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sql_statement(job_name: str) -> str:
    """Return a job's reference SQL query, which expects views named after the input tables."""
    return files(__package__).joinpath("sql", f"{job_name}.sql").read_text()
