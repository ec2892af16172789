"""Incremental token counts that can be updated after edits without re-encoding the whole document.

Each document has a segment tree. Its leaves are runs of complete pre-tokens, and each node stores the character and
token counts of its subtree. An edit locates the affected leaves by character offset, re-encodes only those, and
updates their ancestors. Trees are ordinary columns, so they can be stored with the text and updated by later jobs.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mailcellar.llm.byte_pairs import (
    CUT_CONTEXT,
    BytePairEncoder,
    BytePairVocabulary,
    segment_pattern,
)
from mailcellar.llm.columns import Kernel, apply_batched_udf, text_or_empty

EDITS_SCHEMA = "array<struct<offset: bigint, n_deleted: bigint, inserted: string>>"

# Node 1 is the root, and the children of node n are 2n and 2n + 1.
_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_LEAF_CHARS = 128

Leaves = list[tuple[int, int]]


def with_count_trees(documents: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Add or replace the ``count_tree`` and ``n_tokens`` columns. A null or empty ``text`` has zero tokens.

    Each row is counted independently, regardless of its length, id or duplicates. Other columns pass through, and
    empty input returns no rows.
    """

    def make_tree_builder() -> Kernel:
        compute_leaves = _make_leaf_counter(vocabulary)
        return lambda texts: [
            vars(_CountTree.of(compute_leaves(text))) for text in texts.to_pylist()
        ]

    trees_df = documents.withColumn(
        "count_tree",
        apply_batched_udf(make_tree_builder, _TREE_SCHEMA, text_or_empty("text")),
    )
    return trees_df.withColumn("n_tokens", col("count_tree.tokens")[1].cast("bigint"))


def apply_edits(documents: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Apply each row's ``edits`` to its ``text``, ``count_tree`` and ``n_tokens``, then drop the ``edits`` column.

    An edit replaces ``n_deleted`` code points starting at ``offset`` with ``inserted``. Edits apply in order, each to
    the result of the previous one, and ranges are clamped to the text. A null list, edit or offset is a no-op. A null
    count is treated as zero, and a null insertion or text as empty. A tree is rebuilt if it is null or does not match
    the text length. Adds or replaces ``reencoded_chars``, the number of characters encoded. Other columns pass through.
    """

    def make_tree_editor() -> Kernel:
        compute_leaves = _make_leaf_counter(vocabulary)

        def edit_rows(*columns: pa.Array) -> list:
            return [
                _apply_row_edits(*row, compute_leaves)
                for row in zip(*(column.to_pylist() for column in columns))
            ]

        return edit_rows

    result_type = f"struct<text: string, tree: {_TREE_SCHEMA}, reencoded_chars: bigint>"
    edited_df = documents.withColumn(
        "edits",
        apply_batched_udf(
            make_tree_editor, result_type, text_or_empty("text"), "count_tree", "edits"
        ),
    )
    output_columns = {
        "text": col("edits.text"),
        "count_tree": col("edits.tree"),
        "n_tokens": col("edits.tree.tokens")[1].cast("bigint"),
        "reencoded_chars": col("edits.reencoded_chars"),
    }
    return edited_df.withColumns(output_columns).drop("edits")


class _CountTree:
    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, leaves: Leaves) -> "_CountTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * width + leaves + [(0, 0)] * (width - len(leaves))
        tree = cls(*map(list, zip(*nodes)))
        tree._sum_above(width, 2 * width - 1)
        return tree

    def leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at ``offset``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replaced(self, first: int, last: int, leaves: Leaves) -> "_CountTree":
        """Replace a leaf range in place, or return a new tree built from the known counts if the leaves do not fit."""
        n_free_slots = last + 1 - first - len(leaves)
        if n_free_slots < 0:
            nodes = list(zip(self.chars, self.tokens))
            return self.of(
                [
                    leaf
                    for leaf in nodes[len(nodes) // 2 : first]
                    + leaves
                    + nodes[last + 1 :]
                    if leaf[0]
                ]
            )
        self.chars[first : last + 1], self.tokens[first : last + 1] = zip(
            *leaves, *[(0, 0)] * n_free_slots
        )
        self._sum_above(first, last)
        return self

    def _sum_above(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for sums in (self.chars, self.tokens):
                sums[first : last + 1] = [
                    sums[2 * node] + sums[2 * node + 1]
                    for node in range(first, last + 1)
                ]


def _make_leaf_counter(vocabulary: BytePairVocabulary) -> Callable[[str], Leaves]:
    """Return a function that splits text into leaves and counts the characters and tokens in each.

    A leaf is split only once it has doubled in size, so most edits preserve the shape of the tree.
    """
    encode = BytePairEncoder(vocabulary).encode
    split = segment_pattern(_LEAF_CHARS, _LEAF_CHARS).findall
    return lambda text: [
        (len(segment), len(encode(segment))) for segment in split(text)
    ]


def _apply_row_edits(
    text: str,
    stored_tree: dict | None,
    edits: list | None,
    compute_leaves: Callable[[str], Leaves],
) -> tuple:
    is_reusable = stored_tree is not None and (stored_tree["chars"] or [])[1:2] == [
        len(text)
    ]
    tree, n_encoded = (
        (_CountTree(**stored_tree), 0)
        if is_reusable
        else (_CountTree.of(compute_leaves(text)), len(text))
    )
    for edit in edits or []:
        if edit is None or edit["offset"] is None:
            continue
        offset = min(max(edit["offset"], 0), len(text))
        end = min(max(edit["offset"] + (edit["n_deleted"] or 0), offset), len(text))
        # Re-encode between two segment boundaries whose context characters are unaffected by the edit.
        first_leaf, region_start = tree.leaf_at(max(offset - CUT_CONTEXT, 0))
        last_leaf, last_leaf_start = tree.leaf_at(max(min(end, len(text) - 1), 0))
        region_end = last_leaf_start + tree.chars[last_leaf]
        region = (
            text[region_start:offset] + (edit["inserted"] or "") + text[end:region_end]
        )
        tree = tree.replaced(first_leaf, last_leaf, compute_leaves(region))
        text = text[:region_start] + region + text[region_end:]
        n_encoded += len(region)
    return text, vars(tree), n_encoded
