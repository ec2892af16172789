"""SimHash near-duplicate detection (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).

Fingerprints are deduplicated before the search, so a large group of exact duplicates costs no more than one document.
Groups are the connected components of fingerprints within a small Hamming distance.
"""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from mailcellar.llm.columns import Kernel, apply_batched_udf
from mailcellar.llm.components import connected_components
from mailcellar.llm.pigeonring import MAX_BUCKET_SIZE, find_spanning_edges
from mailcellar.operators.ranking import first_per_group
from mailcellar.operators.scans import with_prefilter_flag
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import union_by_name, sums
from mailcellar.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, including duplicates. Words are split on
    ASCII whitespace, ASCII-lowercased and joined with spaces to form shingles. A text shorter than ``shingle_words``
    words is a single shingle. Null text or text with no words returns zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def simhash() -> Kernel:
        return lambda texts: np.array(
            [_simhash(text or b"", shingle_words) for text in texts.to_pylist()],
            np.int64,
        )

    return apply_batched_udf(
        simhash, "bigint", (col(text) if isinstance(text, str) else text).cast("binary")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, including duplicates.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints at most ``max_distance`` bits apart.
    Null and empty texts are linked like any other. Rows with a null id are grouped but never supply the component id,
    so it is null for a group of only such rows. ``max_bucket_size`` bounds the work per task without affecting the
    result. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprinted = materialize(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first")
    )
    components = materialize(
        _with_component(distinct_fingerprints, max_distance, max_bucket_size)
    )
    component_ids = components.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    component_lookup = lookup_join(components, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprinted, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest ``doc_id`` is kept, nulls last. Identical rows are also deduplicated. Only rows matching a
    Bloom filter of the dropped rows' keys are shuffled; the rest pass through directly from the scan.
    """
    # doc_id alone cannot identify a row because it may be null or duplicated.
    row_key = concat_ws(":", xxhash64("text"), "doc_id").alias("row_key")
    fingerprinted = materialize(
        documents.select(
            "doc_id", row_key, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    distinct_fingerprints = fingerprinted.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    groups = _with_component(
        distinct_fingerprints, max_distance, max_bucket_size
    ).groupBy("component")
    retained_keys = groups.agg(F.min("first")["row_key"].alias("row_key")).selectExpr(
        "row_key", "1 AS n_staying"
    )
    grouped_by_key = union_by_name(
        fingerprinted.selectExpr("row_key", "1 AS n_rows"), retained_keys
    ).groupBy("row_key")
    duplicate_keys = materialize(
        grouped_by_key.agg(*sums("n_rows", "n_staying")).filter("n_rows > n_staying")
    )

    flagged = with_prefilter_flag(
        documents.select(row_key, struct("*").alias("row")), duplicate_keys, ["row_key"]
    )
    candidates = first_per_group(
        flagged.filter("maybe_wanted"),
        ["row_key"],
        [to_json(col("row").dropFields("text"))],
    )
    deduplicated = candidates.join(
        duplicate_keys.filter("n_staying = 0"), "row_key", "left_anti"
    )
    return flagged.filter("NOT maybe_wanted").unionByName(deduplicated).select("row.*")


def _with_component(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Label each distinct ``fingerprint`` with its connected ``component``."""
    distinct_fingerprints = materialize(distinct_fingerprints)
    labels = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, max_bucket_size)
    )
    labelled = lookup_join(
        distinct_fingerprints,
        labels.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def _simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts, n_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_hashes += len(batch)
    return np.packbits(2 * bit_counts > n_hashes).view(np.int64)[0]
