from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mailcellar.llm import packing
from mailcellar.llm.packing import (
    assign_batches,
    optimal_bucket_lengths,
    pack_documents,
    build_padded_batches,
    sequence_lengths,
    token_sequences,
)
from mailcellar.llm.plans import length_bucket_packing
from tests.compare import assert_rows, records, rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    table,
    unpack_batches,
    with_conflicting_columns,
)

SEQUENCE_SCHEMA = "doc_id bigint, piece_no int, n_tokens int"


def padded_size(histogram, bounds):
    return sum(
        count * min(bound for bound in bounds if bound >= length)
        for length, count in histogram.items()
    )


def assert_valid_batches(assignments, token_budget):
    bounds = sorted({row["padded_length"] for row in assignments})
    batches = defaultdict(list)
    partial_batch_counts = Counter()
    for row in assignments:
        assert (
            row["padded_length"]
            == bounds[row["bucket"]]
            == min(b for b in bounds if b >= row["n_tokens"])
        )
        batches[row["batch_id"]].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_rows in batches.values():
        (length,) = {row["padded_length"] for row in batch_rows}
        assert sorted(row["row_no"] for row in batch_rows) == list(
            range(len(batch_rows))
        )
        assert len(batch_rows) * length <= token_budget
        partial_batch_counts[length] += len(batch_rows) < token_budget // length
    assert max(partial_batch_counts.values()) <= 1


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_optimal_bucket_lengths_minimize_padding(histogram, n_buckets):
    bounds = optimal_bucket_lengths(histogram, n_buckets)
    candidates = (
        (*subset, max(histogram))
        for size in range(n_buckets)
        for subset in combinations(histogram, size)
    )
    assert len(bounds) <= n_buckets and bounds == sorted(set(bounds))
    assert padded_size(histogram, bounds) == min(
        padded_size(histogram, candidate) for candidate in candidates
    )


def test_sample_documents_round_trip_through_batches(
    spark, sample_dir, vocabulary, encode_whole
):
    batches = records(length_bucket_packing(spark, sample_dir))
    eos_id = vocabulary.end_of_text
    bounds = sorted({batch["padded_length"] for batch in batches})
    assignments = [
        {
            **batch,
            "bucket": bounds.index(batch["padded_length"]),
            "row_no": row_no,
            "n_tokens": length,
        }
        for batch in batches
        for row_no, length in enumerate(batch["lengths"])
    ]
    assert_valid_batches(assignments, 65_536)
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(sample_dir, "documents")
    }
    assert unpack_batches(batches, eos_id) == {
        doc_id: encode_whole(text) + [eos_id] for doc_id, text in texts.items()
    }
    assert sum(row["n_tokens"] for row in assignments) > 0.9 * sum(
        row["padded_length"] for row in assignments
    )


def test_batches_preserve_all_tokens(spark, vocabulary, encode_whole, monkeypatch):
    monkeypatch.setattr(packing, "_SLICE_BITS", 3)
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 3000)]
    source_df = with_conflicting_columns(
        documents(spark, texts), "n_tokens", "piece_no", "total", "at"
    )
    sequences_df = token_sequences(source_df, vocabulary, max_length=16)
    assert_rows(
        sequence_lengths(source_df, vocabulary, 16),
        rows(sequences_df.drop("packed_ids")),
    )
    stepwise_df = build_padded_batches(
        assign_batches(sequences_df, 3, 100), vocabulary.end_of_text
    )
    assert rows(pack_documents(source_df, vocabulary, 16, 3, 100)) == rows(stepwise_df)
    actual = Counter()
    for batch in records(
        build_padded_batches(assign_batches(sequences_df, 3, 100), pad_id=-1)
    ):
        for doc_id, length, ids in zip(
            batch["doc_ids"], batch["lengths"], batch["input_ids"], strict=True
        ):
            assert ids[length:] == [-1] * (batch["padded_length"] - length)
            actual[doc_id, tuple(ids[:length])] += 1
    encoded = (encode_whole(text or "") + [vocabulary.end_of_text] for text in texts)
    assert actual == Counter(
        (n, tuple(ids[start : start + 16]))
        for n, ids in enumerate(encoded)
        for start in range(0, len(ids), 16)
    )


def test_assign_batches_handles_ties_duplicates_nulls_and_conflicting_columns(spark):
    input_rows = [(n, 0, 7) for n in range(300)] + [
        (1, 0, 7),
        (None, None, 20),
        (None, None, 20),
        (2, 1, None),
        (3, 1, 0),
    ]
    sequences_df = with_conflicting_columns(
        table(spark, SEQUENCE_SCHEMA, input_rows),
        "Bucket",
        "row",
        "order",
        "place",
        "a.b",
    )
    assigned_df = assign_batches(sequences_df, 4, 50)
    assignments = records(assigned_df)
    assert Counter(
        (row["doc_id"], row["piece_no"], row["n_tokens"]) for row in assignments
    ) == Counter(input_rows)
    assert {
        (row["row"], row["order"], row["place"], row["a.b"]) for row in assignments
    } == {("extra",) * 4}
    assert [row["batch_id"] for row in assignments if not row["n_tokens"]] == [
        None,
        None,
    ]
    assert_valid_batches([row for row in assignments if row["n_tokens"]], 50)
    assert rows(assigned_df) == rows(assign_batches(sequences_df.repartition(5), 4, 50))


def test_tied_rows_across_tasks_get_unique_batch_positions(spark, monkeypatch):
    monkeypatch.setattr(packing, "_BATCHES_PER_TASK", 3)
    tied_df = spark.range(100).selectExpr(
        "id", "bigint(NULL) AS doc_id", "0 AS piece_no", "7 AS n_tokens"
    )
    assignments = records(assign_batches(tied_df, token_budget=50))
    assert_valid_batches(assignments, 50)
    assert sorted(row["id"] for row in assignments) == list(range(100))


def test_handles_empty_input_and_rejects_sequences_over_budget(spark, vocabulary):
    assert (
        rows(
            assign_batches(
                sequence_lengths(table(spark, DOCUMENT_SCHEMA, []), vocabulary)
            )
        )
        == []
    )
    assert rows(pack_documents(table(spark, DOCUMENT_SCHEMA, []), vocabulary)) == []
    with pytest.raises(ValueError, match="longer than the budget"):
        assign_batches(table(spark, SEQUENCE_SCHEMA, [(1, 0, 51)]), token_budget=50)
