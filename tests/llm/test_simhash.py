import random
import re

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from mailcellar.llm.components import connected_components
from mailcellar.llm.pigeonring import Ring, find_spanning_edges
from mailcellar.llm.plans import simhash_groups
from mailcellar.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.compare import assert_rows, rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(edges):
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components |= dict.fromkeys(merged, merged)
    return components


@given(st.sets(st.integers(0, 63), max_size=7), st.integers(0, 2**64 - 1))
def test_at_least_one_chain_satisfies_all_distance_thresholds(
    differing_bits, other_bits
):
    diff_mask = sum(1 << bit for bit in differing_bits)
    ring = Ring(len(differing_bits))
    chains = ring.chain_masks(to_signed_int64(diff_mask | other_bits)).tolist()
    assert any(
        all(
            (diff_mask & mask).bit_count() <= threshold
            for mask, threshold in zip(chain, ring.budgets)
        )
        for chain in chains
    )


@pytest.mark.parametrize(
    "max_distance, max_bucket_size", [(0, 512), (2, 512), (2, 12), (3, 40)]
)
def test_spanning_edges_preserve_connectivity_in_oversized_buckets(
    spark, max_distance, max_bucket_size
):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    skewed_centres = centres * 6 + centres[:1] * 400
    fingerprints = {
        to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 5)))
        )
        for centre in skewed_centres
    }
    edges = rows(
        find_spanning_edges(
            table(spark, "fingerprint bigint", zip(fingerprints)),
            max_distance,
            max_bucket_size,
        )
    )
    assert find_connected_components(edges) == find_connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_connected_components_handles_chains_and_hubs_across_arrow_batches(
    spark, settings
):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(-5, n) for n in range(100, 160)]
        + [(70, 71), (71, 70), (80, 80)]
    )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        labels = dict(
            rows(connected_components(table(spark, "a bigint, b bigint", edges)))
        )
    actual = {
        node: frozenset(other for other in labels if labels[other] == label)
        for node, label in labels.items()
    }
    assert actual == find_connected_components(edges[:-1])


@pytest.mark.parametrize("max_distance", [2, 7])
def test_simhash_groups_match_brute_force_on_sample_data(
    spark, sample_dir, max_distance
):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    }
    components = find_connected_components(
        find_near_duplicate_pairs(set(fingerprints.values()), max_distance)
    )
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components.get(value, [value])
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert components or max_distance == 2
    assert_rows(simhash_groups(spark, sample_dir, max_distance=max_distance), expected)


def test_deduplication_handles_edge_cases_and_large_duplicate_group(spark):
    long_text = generate_prose(1, 70_000)
    duplicates = [(n, generate_prose(2)) for n in range(100, 200)] + [
        (100, generate_prose(2)),
        (None, generate_prose(2).upper()),
    ]
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text + " more"),
        (None, "no id"),
        (3, "same id"),
        *duplicates,
    ]
    source_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, input_rows),
        "fingerprint",
        "component_id",
        "row",
        "row_key",
    )
    group_ids = [0, 0, 0, 3, 4, 5, 6, 7, 20, 20, None, 3] + [100] * len(duplicates)
    expected = [
        (doc_id, to_signed_int64(reference_fingerprint(text)), group_id)
        for (doc_id, text), group_id in zip(input_rows, group_ids, strict=True)
    ]
    assert_rows(near_duplicate_groups(source_df), expected)
    deduplicated_rows = {
        row for row, group_id in zip(input_rows, group_ids) if row[0] == group_id
    }
    assert_rows(
        drop_near_duplicates(source_df),
        [(*row, *["extra"] * 4) for row in deduplicated_rows],
    )
    assert (
        rows(near_duplicate_groups(source_df.limit(0)))
        == rows(drop_near_duplicates(source_df.limit(0)))
        == []
    )
