"""Group sequences into optimal length buckets, then batch each bucket under a token budget.

Dynamic programming over the length histogram chooses the bucket lengths that minimize padding. Each text is encoded
once. Its token ids are shuffled once, as packed bytes, and padded in the task that builds their batch.
"""

import math
import struct
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from mailcellar.llm.byte_pairs import BytePairEncoder, BytePairVocabulary
from mailcellar.llm.columns import (
    Kernel,
    lists,
    apply_batched_udf,
    sizes_to_offsets,
    text_or_empty,
)
from mailcellar.operators.partitioning import PART
from mailcellar.sources.scratch import materialize

# Number each bucket's rows in 2 ** 12 slices, so that even a heavily skewed bucket is spread across all tasks.
_SLICE_BITS = 12
MAX_BUCKETS = 256

_BATCHES_PER_TASK = 128
_ASSIGNED = ("bucket", "padded_length", "batch_id", "row_no")
_MATRIX = "array<array<int>>"


def pack_documents(
    documents: DataFrame,
    vocabulary: BytePairVocabulary,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and batch documents in the format of ``build_padded_batches``, padding with the end-of-text id.

    Only ``doc_id`` and ``text`` are read. Edge cases are handled as in ``sequence_lengths``, and empty input returns
    no batches.
    """
    assigned = _assign_and_partition(
        token_sequences(documents, vocabulary, max_length),
        n_buckets,
        token_budget,
        seed,
    )
    sequences = assigned.select("row.*", "padded_length", "batch_id", "row_no", PART)
    return _pad_batches(
        sequences.groupBy("batch_id", "padded_length", PART),
        pad_id=vocabulary.end_of_text,
    )


def sequence_lengths(
    documents: DataFrame, vocabulary: BytePairVocabulary, max_length: int = 2048
) -> DataFrame:
    """Split each document's tokens into sequences and return ``doc_id``, zero-based ``piece_no`` and ``n_tokens``.

    An end-of-text token is appended to each document, so a null or empty ``text`` produces a one-token sequence. Long
    documents are split without truncation. Duplicate rows and rows with a null ``doc_id`` are processed normally.
    """

    def count_tokens() -> Kernel:
        encoder = BytePairEncoder(vocabulary)
        return lambda texts: [
            len(encoder.encode(text)) + 1 for text in texts.to_pylist()
        ]

    counted = documents.select(
        "doc_id",
        apply_batched_udf(count_tokens, "bigint", text_or_empty("text")).alias("total"),
    )
    chunks = counted.select(
        "*",
        posexplode(expr(f"sequence(0, total - 1, {max_length})")).alias(
            "piece_no", "at"
        ),
    )
    return chunks.selectExpr(
        "doc_id", "piece_no", f"int(least(total - at, {max_length})) AS n_tokens"
    )


def token_sequences(
    documents: DataFrame, vocabulary: BytePairVocabulary, max_length: int = 2048
) -> DataFrame:
    """Return the ``sequence_lengths`` rows plus ``packed_ids``: little-endian uint16 if all ids fit, else uint32."""
    eot_id = vocabulary.end_of_text
    format_char, id_bytes = ("H", 2) if eot_id < 1 << 16 else ("I", 4)

    def chunk_tokens() -> Kernel:
        encoder = BytePairEncoder(vocabulary)
        chunk_bytes = max_length * id_bytes

        def encode_and_chunk(texts: pa.Array) -> list:
            encoded = map(encoder.encode, texts.to_pylist())
            packed = (
                struct.pack(f"<{len(ids) + 1}{format_char}", *ids, eot_id)
                for ids in encoded
            )
            return [
                [
                    buffer[i : i + chunk_bytes]
                    for i in range(0, len(buffer), chunk_bytes)
                ]
                for buffer in packed
            ]

        return encode_and_chunk

    chunks = posexplode(
        apply_batched_udf(chunk_tokens, "array<binary>", text_or_empty("text"))
    ).alias("piece_no", "packed_ids")
    return documents.select("doc_id", chunks).withColumn(
        "n_tokens", expr(f"int(length(packed_ids) div {id_bytes})")
    )


def assign_batches(
    sequences: DataFrame, n_buckets: int = 16, token_budget: int = 65_536, seed: int = 0
) -> DataFrame:
    """Assign each row of ``doc_id``, ``piece_no`` and ``n_tokens`` a position in a batch. Other columns pass through.

    Adds or replaces ``bucket`` (zero-based, shortest first), ``padded_length``, ``batch_id`` (consecutive from 0) and
    ``row_no``. A batch holds as many padded sequences as fit the budget; only a bucket's last batch may be partial.
    Rows within a bucket get a seeded random order that is independent of partitioning. Duplicate rows each get their
    own position. Lengths that are null or below 1 get null assignments; a length above the budget raises ``ValueError``.
    """
    assigned = _assign_and_partition(
        sequences.drop(*_ASSIGNED), n_buckets, token_budget, seed
    )
    return assigned.select("row.*", *_ASSIGNED)


def build_padded_batches(assigned: DataFrame, pad_id: int) -> DataFrame:
    """Group assigned ``token_sequences`` into one row per batch: ``batch_id``, ``padded_length``, padded ``input_ids``.

    ``doc_ids``, ``piece_nos`` and ``lengths`` give the source and unpadded length of each sequence. Duplicates and null
    ids are kept. Unassigned rows and other columns are dropped, and empty input returns no batches.
    Batch size is bounded by the token budget regardless of document length.
    """
    # Repartition first: partial aggregation cannot combine sequences, so it would only add another sort of the ids.
    partitioned = assigned.filter("batch_id IS NOT NULL").repartition("batch_id")
    return _pad_batches(partitioned.groupBy("batch_id", "padded_length"), pad_id)


def optimal_bucket_lengths(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` bucket lengths, in ascending order, that minimize total padding for the histogram."""
    lengths = sorted(histogram)
    cum_counts = sizes_to_offsets([histogram[length] for length in lengths])
    # cost[i] is the minimum padded token count for the i shortest lengths, using the buckets added so far.
    cost = cum_counts * np.array([0, *lengths])
    backpointers = []
    for _ in range(n_buckets - 1):
        cost, splits = _add_bucket(cost, lengths, cum_counts)
        backpointers.append(splits)
    ends = [len(lengths)]
    for splits in reversed(backpointers):
        ends.append(splits[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def _add_bucket(
    cost: np.ndarray, lengths: list[int], cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost and the optimal start of the last bucket for each prefix, given one more bucket.

    The optimal start is non-decreasing, which allows the divide-and-conquer optimization.
    """
    new_cost = np.zeros_like(cost)
    splits = np.zeros_like(cost)
    pending = [(1, len(lengths), 0, len(lengths))]
    while pending:
        low, high, min_start, max_start = pending.pop()
        if low <= high:
            end = (low + high) // 2
            starts = slice(min_start, min(max_start + 1, end))
            totals = (
                cost[starts] + (cum_counts[end] - cum_counts[starts]) * lengths[end - 1]
            )
            new_cost[end], splits[end] = totals.min(), min_start + totals.argmin()
            pending += [
                (low, end - 1, min_start, splits[end]),
                (end + 1, high, splits[end], max_start),
            ]
    return new_cost, splits


def _length_histogram(df: DataFrame, token_budget: int) -> dict[int, int]:
    """Count rows per length. The token budget bounds the number of entries collected to the driver."""
    lengths = df.filter("length IS NOT NULL").select(
        least("length", lit(token_budget + 1)).alias("length")
    )
    histogram = dict(lengths.groupBy("length").count().collect())
    if token_budget + 1 in histogram:
        raise ValueError(
            f"{histogram[token_budget + 1]} sequences are longer than the budget of {token_budget} tokens"
        )
    return histogram


def _assign_and_partition(
    sequences: DataFrame, n_buckets: int, token_budget: int, seed: int
) -> DataFrame:
    """Return each sequence as a ``row`` struct with its assignment, co-locating each batch in one task (``PART``).

    A row's position in its bucket is its index within its slice plus the total size of the preceding slices. A slice
    that spans the batches of two tasks is replicated to both, and each task keeps only its own rows.
    """
    if not 1 <= n_buckets <= MAX_BUCKETS:
        raise ValueError(f"n_buckets must be between 1 and {MAX_BUCKETS}")
    keyed = materialize(
        sequences.select(
            F.struct("*").alias("row"),
            when(col("n_tokens") > 0, col("n_tokens")).alias("length"),
            xxhash64(lit(seed), "doc_id", "piece_no", "n_tokens").alias("order"),
            monotonically_increasing_id().alias("tie_break"),
        )
    )
    histogram = _length_histogram(keyed, token_budget)
    bounds = np.array(optimal_bucket_lengths(histogram, n_buckets) or [1])
    bucket_sizes = np.zeros(len(bounds), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(bounds, list(histogram)),
        np.fromiter(histogram.values(), np.int64),
    )
    batch_sizes = token_budget // bounds
    batch_offsets = sizes_to_offsets(-(-bucket_sizes // batch_sizes))
    # Aim for at least four slices per task so that few slices are replicated.
    batches_per_task = max(
        _BATCHES_PER_TASK,
        math.ceil(4 * batch_offsets[-1] / (len(bounds) << _SLICE_BITS)),
    )

    def get_batch_id(position_sql: str) -> Column:
        return _lookup_by_bucket(batch_offsets) + call_function(
            "div", expr(position_sql), _lookup_by_bucket(batch_sizes)
        )

    def get_task_id(position_sql: str) -> Column:
        return coalesce(
            call_function("div", get_batch_id(position_sql), lit(batches_per_task)),
            "slice",
        ).cast("int")

    keys = ["bucket", "slice"]
    bucket = F.size(F.filter(lit(bounds.tolist()), lambda bound: bound < col("length")))
    sliced = keyed.withColumns(
        {
            "bucket": when(isnotnull("length"), bucket),
            "slice": shiftright("order", 64 - _SLICE_BITS),
        }
    )
    slice_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("slice")
    ) - col("count")
    # Safe to broadcast: there are at most (MAX_BUCKETS + 1) * 2 ** _SLICE_BITS offsets.
    offsets = broadcast(
        sliced.groupBy(*keys).count().withColumn("n_earlier", slice_offset)
    )
    task_ids = explode(
        sequence(get_task_id("n_earlier"), get_task_id("n_earlier + count - 1"))
    )
    replicated = sliced.join(offsets, keys, "left").withColumn(PART, task_ids)
    row_number = F.row_number().over(
        Window.partitionBy(*keys, PART).orderBy("order", "tie_break")
    )
    numbered = replicated.repartitionById(
        int(batch_offsets[-1] // batches_per_task + 1), PART
    ).withColumn("place", col("n_earlier") + row_number - 1)
    return numbered.filter(get_task_id("place") == col(PART)).withColumns(
        {
            "padded_length": _lookup_by_bucket(bounds).cast("int"),
            "batch_id": get_batch_id("place"),
            "row_no": (col("place") % _lookup_by_bucket(batch_sizes)).cast("int"),
        }
    )


def _pad_batches(batches: GroupedData, pad_id: int) -> DataFrame:
    def pad(
        packed: pa.ListArray, lengths: pa.ListArray, padded_lengths: pa.Array
    ) -> pa.ListArray:
        n_rows = lengths.value_lengths().to_numpy()
        n_tokens = lengths.flatten().to_numpy()
        widths = np.repeat(padded_lengths.to_numpy(), n_rows)
        padded = np.full(widths.sum(), pad_id, np.int32)
        for start, size, ids in zip(
            sizes_to_offsets(widths), n_tokens, packed.flatten().to_pylist()
        ):
            padded[start : start + size] = np.frombuffer(ids, f"<u{len(ids) // size}")
        return lists(lists(padded, widths), n_rows)

    def pad_batches() -> Kernel:
        return pad

    batch_rows = sort_array(
        collect_list(F.struct("row_no", "doc_id", "piece_no", "n_tokens", "packed_ids"))
    )
    return batches.agg(batch_rows.alias("rows")).select(
        "batch_id",
        "padded_length",
        col("rows.doc_id").alias("doc_ids"),
        col("rows.piece_no").alias("piece_nos"),
        col("rows.n_tokens").alias("lengths"),
        apply_batched_udf(
            pad_batches, _MATRIX, "rows.packed_ids", "rows.n_tokens", "padded_length"
        ).alias("input_ids"),
    )


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return get(lit(values.tolist()), "bucket")
