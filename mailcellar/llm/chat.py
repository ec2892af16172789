r"""Encode conversations as token ids with a loss mask, and decode them back to text.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Role and text are encoded separately and the markers are inserted as
special token ids, so no token crosses a mask boundary. Within role and text, every ``<|`` is escaped with a backslash
between its two characters, which prevents marker injection even in the rendered text.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, collect_list, expr, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailcellar.llm.byte_pairs import BytePairEncoder, BytePairVocabulary
from mailcellar.llm.columns import (
    Kernel,
    fields,
    lists,
    apply_batched_udf,
    sizes_to_offsets,
    text_or_empty,
)
from mailcellar.operators.ranking import rank_rows
from mailcellar.operators.skew import MAX_GROUP_ROWS

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_BEFORE_BAR = re.compile(r"<(?=\\*+\|)")
_ESCAPED = re.compile(r"<\\(?=\\*+\|)")

# The segments of a turn are its start marker, role, text, end marker and newline.
_SEGMENTS_PER_TURN, _TEXT_SEGMENT = 5, 2

_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_DIGESTS_PER_BATCH = 1000


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format settings. The loss covers the text of ``loss_roles``, plus their end markers if ``learn_to_stop``."""

    vocabulary: BytePairVocabulary
    loss_roles: tuple[str, ...] = ("assistant",)
    learn_to_stop: bool = False

    @property
    def marker_ids(self) -> tuple[int, int]:
        """The turn start and turn end token ids, which directly follow the end-of-text id."""
        start_id = self.vocabulary.end_of_text + 1
        return start_id, start_id + 1


def escape(text: str) -> str:
    return _BEFORE_BAR.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    turns_per_part: int = 256,
    max_task_turns: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Build tokenized conversations from ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns ``conv_id``, ``part_no``, ``is_long``, ``input_ids`` and ``loss_mask``. Each conversation is one row, except
    that those with at least ``turns_per_part`` turns are flagged as long and split into consecutive parts. Those with
    more than ``max_task_turns`` turns are sorted and assembled across multiple tasks. Text is never truncated.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are separate turns. Rows with a null ``conv_id`` form one conversation. Empty input returns no rows.
    """
    cleaned_df = turns_df.select(
        "conv_id",
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    ranked_df = rank_rows(
        cleaned_df,
        ["conv_id"],
        [asc_nulls_last("turn"), "role", "text"],
        max_task_turns,
    )
    parts_df = ranked_df.groupBy(
        "conv_id", expr(f"(rank - 1) div {turns_per_part}").alias("part_no")
    ).agg(sort_array(collect_list(struct("rank", "role", "text"))).alias("turns"))

    def assemble_turns() -> Kernel:
        return _Codec(template).assemble

    assembled = apply_batched_udf(
        assemble_turns,
        "struct<input_ids: array<int>, loss_mask: array<boolean>>",
        "turns",
    )
    is_long = expr(f"part_no > 0 OR size(turns) = {turns_per_part} AS is_long")
    return parts_df.select("conv_id", "part_no", is_long, fields(assembled))


def render_ids(input_ids: Column | str, template: ChatTemplate) -> Column:
    """Decode formatted token ids to text, preserving markers and escapes. Null becomes an empty string."""

    def render_turns() -> Kernel:
        codec = _Codec(template)
        return lambda id_lists: [
            codec.render(np.array(ids or [], np.int32)) for ids in id_lists.to_pylist()
        ]

    return apply_batched_udf(render_turns, "string", input_ids)


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    r"""Compute audit digests of formatted conversations from only their ids and masks, streaming one part at a time.

    Returns per ``conv_id``: ``n_turns``; ``turns_sha256`` over ``role\ntext\n`` of every turn; ``loss_chars`` and
    ``loss_sha256`` of all text in the loss mask, both after unescaping; and ``formatted_chars``, the rendered length.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(template)
        parts = (
            (
                conv_id.as_py(),
                ids.values.to_numpy(),
                mask.values.to_numpy(zero_copy_only=False),
            )
            for batch in batches
            for conv_id, ids, mask in zip(*batch.columns)
        )
        digests = (
            (conv_id, *codec.digest(conv_parts))
            for conv_id, conv_parts in groupby(parts, itemgetter(0))
        )
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    # Hashing is order-dependent, so co-locate and sort the parts of long conversations. The rest need no shuffle.
    long_df = (
        formatted_df.where("is_long")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part_no")
    )
    ordered_df = formatted_df.where("NOT is_long").union(long_df)
    return ordered_df.select("conv_id", "input_ids", "loss_mask").mapInArrow(
        digest_partition, schema
    )


class _Codec:
    def __init__(self, template: ChatTemplate) -> None:
        self._template = template
        self._encoder = BytePairEncoder(template.vocabulary)
        self._start, self._end = template.marker_ids

    def assemble(self, parts: pa.ListArray) -> pa.Array:
        encode = self._encoder.encode
        turns = parts.flatten()
        roles = turns.field("role").to_pylist()
        texts = turns.field("text").to_pylist()
        headers = {role: encode(_escape_role(role) + "\n") for role in set(roles)}
        newline_ids = encode("\n")
        segments = [
            segment
            for role, text in zip(roles, texts)
            for segment in (
                [self._start],
                headers[role],
                encode(escape(text)),
                [self._end],
                newline_ids,
            )
        ]
        offsets = sizes_to_offsets([len(segment) for segment in segments])
        ids = np.fromiter(chain.from_iterable(segments), np.int32, offsets[-1])

        loss_turns = np.flatnonzero(
            [role in self._template.loss_roles for role in roles]
        )
        loss_segments = loss_turns * _SEGMENTS_PER_TURN + _TEXT_SEGMENT
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[offsets[loss_segments]] += 1
        mask_deltas[offsets[loss_segments + 1 + self._template.learn_to_stop]] -= 1
        mask = np.cumsum(mask_deltas, dtype=np.int8) > 0

        sizes = np.diff(
            offsets[
                sizes_to_offsets(parts.value_lengths().to_numpy()) * _SEGMENTS_PER_TURN
            ]
        )
        return pa.StructArray.from_arrays(
            [lists(ids, sizes), lists(mask, sizes)], ["input_ids", "loss_mask"]
        )

    def render(self, ids: np.ndarray) -> str:
        positions = np.flatnonzero(ids >= self._start)
        markers = [
            "",
            *(
                TURN_START if marker_id == self._start else TURN_END
                for marker_id in ids[positions]
            ),
        ]
        return "".join(
            chain.from_iterable(
                zip(
                    markers,
                    self._decode(ids, [0, *(positions + 1)], [*positions, len(ids)]),
                )
            )
        )

    def digest(
        self, parts: Iterable[tuple[object, np.ndarray, np.ndarray]]
    ) -> tuple[int, str, int, str, int]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, ids, mask in parts:
            rendered = self.render(ids)
            formatted_chars += len(rendered)
            for turn in rendered.split(TURN_START)[1:]:
                role, _, text = turn.partition(TURN_END)[0].partition("\n")
                turns_hash.update(
                    f"{_unescape_role(role)}\n{unescape(text)}\n".encode()
                )
                n_turns += 1
            boundaries = np.flatnonzero(
                np.diff(mask & (ids < self._start), prepend=False, append=False)
            )
            for text in map(
                unescape, self._decode(ids, boundaries[::2], boundaries[1::2])
            ):
                loss_hash.update(text.encode())
                loss_chars += len(text)
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def _decode(
        self, ids: np.ndarray, starts: Iterable[int], ends: Iterable[int]
    ) -> list[str]:
        return [
            self._encoder.decode(ids[start:end].tolist())
            for start, end in zip(starts, ends)
        ]


def _escape_role(role: str) -> str:
    """Escape a role and percent-encode its newlines, since the first newline terminates the role."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")
