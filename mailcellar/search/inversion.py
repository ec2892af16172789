"""Build inverted index postings locally within each task.

Each text is already in a single row, so exploding and regrouping its terms would needlessly sort and shuffle every
token. Instead, whole Arrow batches are tokenized and inverted without allocating an object per token.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mailcellar.functions.text import MAX_TERM_BYTES, normalize_separators

POSTINGS_SCHEMA = "account_id bigint, field string, term string, id string, tf int, positions array<int>, field_len int"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_IS_TOKEN_BYTE = bytes(byte not in _SEPARATORS for byte in range(256))
_LOWER_CASE = bytes(range(256)).lower()


def build_inverted_index(texts: DataFrame) -> DataFrame:
    """Return one posting per distinct term in each row of ``account_id``, ``id``, ``field`` and ``text``."""
    return texts.withColumn("text", normalize_separators("text")).mapInArrow(
        _invert_batches, POSTINGS_SCHEMA
    )


def _invert_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for input_batch in filter(len, batches):
        batch = input_batch.sort_by(
            [(key, "ascending") for key in ("account_id", "field", "id")]
        )
        rows, positions, term_ids, terms = _tokenize(batch["text"])

        # Stable sorts preserve row and position order, so each run of equal (row, term) is one posting. Postings are
        # emitted in index order, so the sort before the index is written only has to merge a few long runs.
        by_term = _stable_argsort(term_ids)
        order = by_term[_stable_argsort(_field_group_ids(batch)[rows[by_term]])]
        starts = np.flatnonzero(
            np.diff(rows[order], prepend=-1) | np.diff(term_ids[order], prepend=-1)
        )
        offsets = np.append(starts, len(order)).astype(np.int32)
        first_tokens = order[starts]
        posting_rows = rows[first_tokens]
        yield pa.record_batch(
            {
                "account_id": batch["account_id"].take(posting_rows),
                "field": batch["field"].take(posting_rows),
                "term": terms.take(term_ids[first_tokens]).cast(batch["text"].type),
                "id": batch["id"].take(posting_rows),
                "tf": np.diff(offsets),
                "positions": pa.ListArray.from_arrays(offsets, positions[order]),
                "field_len": np.bincount(rows).astype(np.int32)[posting_rows],
            }
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the row index, position and term ID of each token within ``MAX_TERM_BYTES``, and the sorted terms."""
    values = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([*values, b""])
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(joined.translate(_IS_TOKEN_BYTE), np.bool_), prepend=False
        )
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    buffers = np.append(0, np.cumsum(lengths)), joined.translate(
        _LOWER_CASE, _SEPARATORS
    )
    tokens = pa.LargeStringArray.from_buffers(len(starts), *map(pa.py_buffer, buffers))

    row_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(value) + 1 for value in values)])
    )
    valid_indices = np.flatnonzero(lengths <= MAX_TERM_BYTES)
    rows = np.repeat(np.arange(len(values)), np.diff(row_offsets))[valid_indices]
    return (
        rows,
        (valid_indices - row_offsets[rows]).astype(np.int32),
        *_encode_terms(tokens.take(valid_indices)),
    )


def _encode_terms(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode tokens as term IDs and sorted terms, lowercasing each distinct non-ASCII token only once."""
    encoded = tokens.dictionary_encode()
    is_non_ascii = pc.invert(pc.string_is_ascii(encoded.dictionary))
    lowercased = [
        token.lower() for token in encoded.dictionary.filter(is_non_ascii).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        encoded.dictionary, is_non_ascii, pa.array(lowercased, tokens.type)
    )
    terms = normalized.unique().sort()
    return pc.index_in(normalized, terms).to_numpy()[encoded.indices.to_numpy()], terms


def _field_group_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Return a sequential (account, field) group ID for each row of a sorted batch."""
    accounts, fields = (
        batch[key].dictionary_encode("encode").indices.to_numpy()
        for key in ("account_id", "field")
    )
    return np.cumsum((np.diff(accounts, prepend=0) | np.diff(fields, prepend=0)) != 0)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    # Downcast first, because NumPy uses radix sort for integers of up to 16 bits.
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
