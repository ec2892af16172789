r"""Exact full-text counts and the quality model features derived from them.

Words are split on ASCII whitespace and lines on ``\n``. Counting is vectorized over the UTF-8 bytes of a batch of
texts. Words and lines are compared byte for byte, never by hash.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from mailcellar.llm.columns import (
    Kernel,
    lists,
    apply_batched_udf,
    sizes_to_offsets,
    text_or_empty,
)

Counts = dict[str, np.ndarray]

_NEWLINE = ord("\n")
_SPACES = list(b" \t\n\v\f\r")
_SHORT_WORD_BYTES = 3
_REPEAT_WINDOW = 3

# Byte values included in each count. A non-ASCII character is counted as one letter, by its UTF-8 lead byte.
_LEAD_BYTES = range(0xC0, 0x100)
_BYTE_CLASSES = {
    "word_chars": [
        byte for byte in (*range(0x80), *_LEAD_BYTES) if byte not in _SPACES
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_letters": [*string.ascii_letters.encode(), *_LEAD_BYTES],
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
    "n_stops": list(b".,;:"),
    "n_exclamations": list(b"!?"),
}

# Maps each ratio feature to its (numerator, denominator) counts.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_share": ("n_stops", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("top_word_count", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ("log_words", *_RATIOS)


def text_feature_vector(text: Column | str) -> Column:
    """Compute the ``FEATURES`` vector of a text. Null text or text with no words returns all zeros."""

    def text_features() -> Kernel:
        return lambda texts: lists(
            build_feature_matrix(compute_text_counts(texts)).ravel(),
            [len(FEATURES)] * len(texts),
        )

    return apply_batched_udf(text_features, "array<double>", text_or_empty(text))


def build_feature_matrix(counts: Counts) -> np.ndarray:
    ratios = (
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in _RATIOS.values()
    )
    return np.column_stack([np.log1p(counts["n_words"]), *ratios])


def compute_text_counts(texts: pa.Array) -> Counts:
    """Compute character, word and line counts for each text.

    These include ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines equal to an earlier
    line) and ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).
    """
    # Append a newline to each text so that no word or line crosses a text boundary.
    terminated_texts = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    text_starts = sizes_to_offsets(pc.binary_length(terminated_texts).to_numpy())
    content = np.frombuffer(terminated_texts.buffers()[2], np.uint8, text_starts[-1])
    histograms = np.array(
        [
            np.bincount(content[start:end], minlength=256)
            for start, end in zip(text_starts, text_starts[1:])
        ]
    )
    counts = {
        name: histograms[:, byte_values].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }

    in_word = (content != ord(" ")) & ((content < ord("\t")) | (content > ord("\r")))
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    )
    counts["n_words"] = np.diff(np.searchsorted(word_starts, text_starts))
    counts |= _word_counts(content[in_word], word_ends - word_starts, counts["n_words"])
    return counts | _line_counts(content, text_starts, word_starts)


def _word_counts(
    joined_words: np.ndarray, word_sizes: np.ndarray, n_words: np.ndarray
) -> Counts:
    n_texts = len(n_words)
    total_words = len(word_sizes)
    text_indices = np.repeat(np.arange(n_texts), n_words)
    word_ids = _dictionary_encode(
        text_indices * total_words
        + _dictionary_encode(
            _split_at_offsets(joined_words, sizes_to_offsets(word_sizes))
        )
    )
    frequencies = np.bincount(word_ids)
    text_index_by_word_id = np.zeros(len(frequencies), np.int64)
    text_index_by_word_id[word_ids] = text_indices
    top_word_count = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_count, text_index_by_word_id, frequencies)

    # Word ids are never shared between texts, so an n-gram that spans two texts occurs only once.
    ngram_ids = word_ids
    for shift in range(1, _REPEAT_WINDOW):
        ngram_ids = _dictionary_encode(ngram_ids[:-1] * total_words + word_ids[shift:])
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_repeat = np.zeros(total_words, bool)
    for shift in range(_REPEAT_WINDOW):
        is_repeat[repeat_starts + shift] = True
    return {
        "n_short_words": np.bincount(
            text_indices[word_sizes <= _SHORT_WORD_BYTES], minlength=n_texts
        ),
        "n_distinct_words": np.bincount(text_index_by_word_id, minlength=n_texts),
        "top_word_count": top_word_count,
        "n_doubled_words": np.bincount(
            text_indices[1:][word_ids[1:] == word_ids[:-1]], minlength=n_texts
        ),
        "n_repeat_words": np.bincount(text_indices[is_repeat], minlength=n_texts),
    }


def _line_counts(
    content: np.ndarray, text_starts: np.ndarray, word_starts: np.ndarray
) -> Counts:
    n_texts = len(text_starts) - 1
    line_starts = np.concatenate(([0], np.flatnonzero(content == _NEWLINE) + 1))
    has_word = np.diff(np.searchsorted(word_starts, line_starts)) > 0
    text_indices = (
        np.searchsorted(text_starts, line_starts[:-1][has_word], side="right") - 1
    )
    distinct_line_keys = np.unique(
        text_indices * len(line_starts)
        + _dictionary_encode(_split_at_offsets(content, line_starts))[has_word]
    )
    n_lines = np.bincount(text_indices, minlength=n_texts)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_line_keys // len(line_starts), minlength=n_texts),
    }


def _split_at_offsets(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, content))],
    )


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Map values to zero-based integer codes, with equal values sharing a code."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
