"""Approximate statistics using fixed-size sketches, which are built per task and merged without the source data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_or,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    size,
    spark_partition_id,
    xxhash64,
)

from mailcellar.functions import text
from mailcellar.functions.records import size_bytes
from mailcellar.operators.scans import prefilter_by_keys
from mailcellar.operators.skew import lookup_join
from mailcellar.schemas import BLOB_KEY
from mailcellar.search.documents import terms_by_field
from mailcellar.search.requests import is_plain

_PERCENTILE_ACCURACY = 1000
_HLL_PRECISION = 13
_MERGE_GROUPS = 64

# Bloom filter sizing: bits set per key within one 64-bit word, and average keys per word. These values give a
# false positive rate of about 0.1%.
_BITS_PER_KEY = 6
_KEYS_PER_WORD = 2


def approx_size_percentiles(blobs: DataFrame) -> DataFrame:
    """Summarize message sizes per account: exact count and maximum, and percentiles within 0.1% rank error."""
    sizes = blobs.select(*BLOB_KEY, size_bytes()).distinct()
    summary = sizes.groupBy("account_id").agg(
        count("*").alias("n_blobs"),
        percentile_approx("size_bytes", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias(
            "at"
        ),
        F.max("size_bytes").alias("max_bytes"),
    )
    return summary.selectExpr(
        "account_id",
        "n_blobs",
        "at[0] AS p50_bytes",
        "at[1] AS p90_bytes",
        "at[2] AS p99_bytes",
        "max_bytes",
    )


def estimate_vocabulary_sizes(docs: DataFrame) -> DataFrame:
    """Return the exact ``n_tokens`` and a HyperLogLog count of distinct terms for each account and field with tokens."""
    field_terms = (
        terms_by_field(docs)
        .withColumn("terms", array_compact("terms"))
        .withColumn("n_tokens", size("terms"))
    )
    exploded = field_terms.selectExpr(
        "account_id",
        "field",
        "n_tokens",
        "posexplode(array_distinct(terms)) AS (no, term)",
    )
    return exploded.groupBy("account_id", "field").agg(
        expr("sum(if(no = 0, n_tokens, 0)) AS n_tokens"),
        hll_sketch_estimate(hll_sketch_agg("term", _HLL_PRECISION)).alias(
            "approx_terms"
        ),
    )


def find_frequent_terms(docs: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return every body term with a relative frequency of at least ``min_support``, and none below 80% of that.

    A frequent-items sketch that tracks ``m`` terms has an error below ``3.5 / m`` of the total token count. The
    partial sketches are merged in two stages so that no single task receives them all.
    """
    max_items_tracked = int(3.5 / (min_support / 10))
    tokens = docs.select(explode(text.tokenize_without_gaps("body")).alias("term"))
    partial_sketches = tokens.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(term, {max_items_tracked}) AS sketch"),
        count("*").alias("n_tokens"),
    )
    # Group by a constant so that empty input yields no rows. A global aggregate over zero sketches would fail.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_items_tracked}) AS estimates"
        ),
        F.sum("n_tokens").alias("total_tokens"),
    )
    top_terms = merged.select(
        inline("estimates").alias("term", "approx_count"), "total_tokens"
    )
    return top_terms.filter(
        col("approx_count") >= 0.9 * min_support * col("total_tokens")
    )


def estimate_hit_counts(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Estimate, for each plain search, how many documents contain any of its terms in the subject or body.

    One sketch of document ids is built per query term, and each request merges the sketches for its terms. The
    cost per request is independent of the number of hits.
    """
    term_key = ["account_id", "term"]
    query_terms = requests.filter(is_plain()).select(
        "request_id", "account_id", text.explode_distinct_terms("query_text")
    )
    doc_terms = docs.select(
        "account_id", "id", text.explode_distinct_terms(text.SUBJECT_AND_BODY)
    )
    candidates = prefilter_by_keys(doc_terms, query_terms, term_key)
    sketches = candidates.groupBy(*term_key).agg(
        hll_sketch_agg("id", _HLL_PRECISION).alias("sketch")
    )
    return (
        lookup_join(query_terms, sketches, term_key, "left")
        .groupBy("request_id", "account_id")
        .agg(
            count("*").cast("int").alias("n_terms"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_hits"),
        )
    )


def build_blob_bloom_filter(blob_keys: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of blob keys, sized for the key count.

    The filter is stored as a table of words, so it does not have to fit on one machine.
    """
    n_words = blob_keys.count() // _KEYS_PER_WORD + 1
    words = blob_keys.groupBy(_word_index(n_words).alias("word_no")).agg(
        bit_or(_bit_mask()).alias("bits")
    )
    return words.withColumn("n_words", lit(n_words).cast("bigint"))


def with_maybe_stored(blobs: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_stored``, which is true for every key in the Bloom filter and for a few false positives."""
    first_row = bloom_filter.first()
    indexed = blobs.withColumn(
        "word_no", _word_index(first_row.n_words if first_row else 1)
    )
    maybe_stored = col("bits").bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
    return lookup_join(indexed, bloom_filter, ["word_no"], "left").select(
        *blobs.columns, maybe_stored.alias("maybe_stored")
    )


def _word_index(n_words: int) -> Column:
    return pmod(xxhash64(*BLOB_KEY), lit(n_words))


def _bit_mask() -> Column:
    second_hash = "xxhash64('bits', account_id, blob_id)"
    return expr(
        " | ".join(
            f"(1L << int(({second_hash} >> {6 * bit}) & 63))"
            for bit in range(_BITS_PER_KEY)
        )
    )
