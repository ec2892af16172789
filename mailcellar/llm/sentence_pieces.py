"""SentencePiece encoding and decoding without a shuffle. Encoding uses a streaming Viterbi search."""

import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from mailcellar.llm.columns import (
    Kernel,
    lists,
    apply_batched_udf,
    sizes_to_offsets,
    text_or_empty,
)
from mailcellar.llm.viterbi import BoundedCache, Pieces, StreamingViterbi
from mailcellar.llm.vocabularies import read_vocabulary

_SPACE_MARK = "\u2581"
_MAX_CACHED_RUN_LENGTH = 64
_PAIR_TABLE_SIZE = 1 << 22

# Decoding sentinels that never occur in valid UTF-8: 0xFF marks a control id, and 0xFE replaces a literal 0xFF byte.
_CONTROL_BYTE, _INVALID_BYTE = b"\xff", b"\xfe"
_ESCAPED_CONTROL = _CONTROL_BYTE.decode(errors="surrogateescape")
_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """The unigram or BPE model data needed on executors.

    ``surfaces`` holds the decoded bytes for each id, and ``symbol_ids`` maps user-defined pieces to their ids.
    """

    model_file: bytes
    pieces: Pieces
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    symbol_ids: dict[str, int]
    unknown_id: int
    adds_space: bool
    trims_spaces: bool


def load_model(path: str | None = None) -> PieceModel:
    """Load a unigram or BPE model. Raises ``ValueError`` if the model is unsupported or has pieces marked as unused."""
    content = read_vocabulary(path, "piece_bpe_32k.model")
    model = ModelProto.FromString(content)
    piece_types = ModelProto.SentencePiece
    spec = model.trainer_spec
    if (
        spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "only unigram and BPE models whose words begin with their space are supported"
        )
    ids = {}
    byte_ids = {}
    symbol_ids = {}
    surfaces = []
    for piece_id, entry in enumerate(model.pieces):
        if entry.type in (piece_types.NORMAL, piece_types.USER_DEFINED):
            (ids if entry.type == piece_types.NORMAL else symbol_ids)[
                entry.piece
            ] = piece_id
            surfaces.append(entry.piece.replace(_SPACE_MARK, " ").encode())
        elif entry.type == piece_types.BYTE:
            surfaces.append(bytes.fromhex(entry.piece[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif entry.type in (piece_types.UNKNOWN, piece_types.CONTROL):
            surfaces.append(
                spec.unk_surface.encode() if entry.type == piece_types.UNKNOWN else b""
            )
        else:
            raise ValueError(f"the unused piece {entry.piece!r} is not supported")
    pieces = Pieces(
        ids, [entry.score for entry in model.pieces], spec.model_type == TrainerSpec.BPE
    )
    adds_space = model.normalizer_spec.add_dummy_prefix
    trims_spaces = model.normalizer_spec.remove_extra_whitespaces
    return PieceModel(
        content,
        pieces,
        surfaces,
        byte_ids,
        symbol_ids,
        spec.unk_id,
        adds_space,
        trims_spaces,
    )


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode text to token ids without truncation. Null or empty text returns an empty array.

    Out-of-vocabulary characters use byte fallback, or the unknown id if the model has no byte pieces. Score ties are
    broken in favour of the path with the longer last piece. User-defined pieces are matched whole before the search,
    in leftmost-longest order.
    """
    get_encoder = _make_cached_encoder_factory(model)

    def encode_pieces() -> Kernel:
        return get_encoder().encode

    return apply_batched_udf(encode_pieces, "array<int>", text_or_empty(text))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. A null or empty array returns an empty string.

    Control ids produce no output, null or out-of-range ids are treated as the unknown id, and each invalid UTF-8 byte
    becomes U+FFFD. The dummy prefix space added during encoding is stripped from the first piece.
    """

    def decode_pieces() -> Kernel:
        return _Decoder(model).decode

    return apply_batched_udf(decode_pieces, "string", ids)


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` for each row, including duplicates.

    ``round_trip`` is true if the ids decode to the original ``text``, treating null as empty. This holds unless the
    model normalizes the text or lacks byte fallback, or the text contains U+2581, which every model treats as a space.
    Other columns are dropped, and empty input returns no rows.
    """
    get_encoder = _make_cached_encoder_factory(model)

    def encode_and_decode() -> Kernel:
        encoder, decoder = get_encoder(), _Decoder(model)

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            columns = [ids, ids.value_lengths(), pc.equal(decoder.decode(ids), texts)]
            return pa.StructArray.from_arrays(
                columns, ["ids", "n_tokens", "round_trip"]
            )

        return round_trip_batch

    result_type = "struct<ids: array<int>, n_tokens: bigint, round_trip: boolean>"
    encoded = apply_batched_udf(encode_and_decode, result_type, text_or_empty("text"))
    return documents.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def _make_cached_encoder_factory(model: PieceModel) -> Callable[[], "_Encoder"]:
    """Return a function that lazily creates one encoder per worker.

    Workers keep their copy of a broadcast value across tasks, so storing the encoder there preserves its caches.
    """
    encoder_cache = SparkSession.active().sparkContext.broadcast([])

    def get_encoder() -> _Encoder:
        if not encoder_cache.value:
            encoder_cache.value.append(_Encoder(model))
        return encoder_cache.value[0]

    return get_encoder


class _RunCache(BoundedCache):
    def __missing__(self, run: str) -> bytes:
        return (
            super().__missing__(run)
            if len(run) <= _MAX_CACHED_RUN_LENGTH
            else self._function(run)
        )


class _Encoder:
    """Batch encoder that splits text into runs at boundaries no piece can span.

    Every Viterbi path passes through these boundaries, so each distinct run only needs to be searched once.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normalize = SentencePieceProcessor(model_proto=model.model_file).normalize
        self._search = StreamingViterbi(model.pieces)
        self._packed_ids = _RunCache(self._search_run)
        self._symbols = re.compile(
            "|".join(map(re.escape, sorted(model.symbol_ids, key=len, reverse=True)))
        )
        self._may_be_joined = np.zeros(_PAIR_TABLE_SIZE, bool)
        last_char_indices = sizes_to_offsets(list(map(len, model.pieces.ids)))[1:-1] - 1
        self._may_be_joined[
            np.delete(_pair_hashes("".join(model.pieces.ids)), last_char_indices)
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        runs, first_run_indices = self._runs(
            [self._normalize(text) for text in texts.to_pylist()]
        )
        packed = list(
            map(
                self._packed_ids.__getitem__,
                runs.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        sizes = np.fromiter(map(len, packed), np.int64) // 4
        ids = lists(np.frombuffer(b"".join(packed), np.int32), sizes).take(runs.indices)
        values = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()[first_run_indices]
        return (
            lists(values, np.diff(offsets))
            if self._model.byte_ids
            else self._with_unknowns_merged(values, offsets)
        )

    def _runs(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded runs of all texts and each text's offset into them, plus the end offset."""
        joined_text = "".join(texts)
        text_starts = sizes_to_offsets(list(map(len, texts)))
        is_boundary = np.ones(len(joined_text) + 1, bool)
        is_boundary[1:-1] = ~self._may_be_joined[_pair_hashes(joined_text)]
        is_boundary[text_starts] = True
        for start, end in self._symbol_spans(joined_text, text_starts):
            is_boundary[start:end] = False
            is_boundary[start] = is_boundary[end] = True
        content = joined_text.encode() + b" "
        offsets = np.flatnonzero(np.frombuffer(content, np.uint8) >> 6 != 0b10)[
            is_boundary
        ]
        runs = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
        )
        return runs.dictionary_encode(), np.searchsorted(
            np.flatnonzero(is_boundary), text_starts
        )

    def _symbol_spans(
        self, joined_text: str, text_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._model.symbol_ids:
            for start, end in zip(text_starts, text_starts[1:]):
                yield from (
                    match.span()
                    for match in self._symbols.finditer(joined_text, start, end)
                )

    def _search_run(self, run: str) -> bytes:
        if run in self._model.symbol_ids:
            return array("i", [self._model.symbol_ids[run]]).tobytes()
        ids = self._search.feed(run) + self._search.finish()
        return array(
            "i", ids if min(ids) >= 0 else self._without_unknown_characters(ids)
        ).tobytes()

    def _without_unknown_characters(self, raw_ids: list[int]) -> list[int]:
        ids = []
        for piece_id in raw_ids:
            if piece_id >= 0:
                ids.append(piece_id)
            elif self._model.byte_ids:
                ids += [self._model.byte_ids[byte] for byte in chr(~piece_id).encode()]
            else:
                ids.append(self._model.unknown_id)
        return ids

    def _with_unknowns_merged(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Return each text's ids with consecutive unknown ids collapsed into one."""
        follows_unknown = np.concatenate(([False], ids == self._model.unknown_id))
        follows_unknown[offsets] = False
        keep_mask = (ids != self._model.unknown_id) | ~follows_unknown[:-1]
        return lists(ids[keep_mask], np.diff(sizes_to_offsets(keep_mask)[offsets]))


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        sentinels = {b"": _CONTROL_BYTE, _CONTROL_BYTE: _INVALID_BYTE}
        self._surfaces = pa.array(
            [sentinels.get(surface, surface) for surface in model.surfaces], pa.binary()
        )
        piece_ids = (
            model.pieces.ids | model.symbol_ids
            if model.adds_space or model.trims_spaces
            else {}
        )
        self._spaced_ids = {
            piece_id
            for piece, piece_id in piece_ids.items()
            if piece.startswith(_SPACE_MARK)
        }

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
        )
        contents = pc.binary_join(
            lists(self._surfaces.take(valid_ids), sizes), b""
        ).to_pylist()
        prefix_lengths = map(
            self._n_added_spaces, np.split(valid_ids, sizes_to_offsets(sizes)[1:-1])
        )
        return pa.array(
            [
                _decode_utf8(content)[start:]
                for content, start in zip(contents, prefix_lengths)
            ],
            pa.string(),
        )

    def _n_added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip.

        The first piece's space is stripped. If that empties it and the model trims spaces, repeat on the next piece.
        """
        n_spaces = 0
        for piece_id in ids:
            surface = self._model.surfaces[piece_id]
            has_leading_space = piece_id in self._spaced_ids
            n_spaces += has_leading_space
            if surface and not (
                has_leading_space and surface == b" " and self._model.trims_spaces
            ):
                break
        return n_spaces


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\ufffd",
            content.decode(errors="surrogateescape").replace(_ESCAPED_CONTROL, ""),
        )


def _pair_hashes(text: str) -> np.ndarray:
    """Hash each pair of adjacent characters to a table index. Collisions are safe: they only cause a missed split."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (code_points[:-1] * 2053 + code_points[1:]) & (_PAIR_TABLE_SIZE - 1)
