import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from mailcellar.llm.byte_pairs import BytePairEncoder, segment_pattern
from mailcellar.llm.token_counts import EDITS_SCHEMA, apply_edits, with_count_trees
from mailcellar.sources.scratch import materialize
from tests.compare import assert_rows, records, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)

EDITED_DOCUMENT_SCHEMA = f"doc_id bigint, text string, edits {EDITS_SCHEMA}"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    " ",
    "\x1f",
    "\x85",
    "'",
    "s",
    "ll",
    "the",
    "é",
    "7",
    "!",
    "日本",
    "🙂",
]
FRAGMENTS += ["。", "_", "½", "r", "e", "\u0301"]


def apply_text_edits(text, edits):
    for offset, n_deleted, inserted in edits:
        text = text[:offset] + inserted + text[offset + n_deleted :]
    return text


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_per_segment_encoding_matches_full_text_encoding(encode_whole, text):
    segments = segment_pattern(1, 0).findall(text)
    assert [
        token for segment in segments for token in encode_whole(segment)
    ] == encode_whole(text)


def test_encoder_round_trips_million_character_runs(vocabulary):
    encoder = BytePairEncoder(vocabulary)
    for text in (" " * 1_100_000 + "x", "x" + "\n" * 1_100_000, "7" * 1_100_000):
        assert encoder.decode(encoder.encode(text)) == text


def test_incremental_counts_match_full_encoding_after_two_rounds_of_random_edits(
    spark, vocabulary, encode_whole
):
    rng = random.Random(0)

    def generate_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    def generate_edits():
        sizes = [
            (rng.choice([0, 1, 2, 5, 400]), rng.choice([0, 1, 3, 300]))
            for _ in range(15)
        ]
        return [
            (rng.randint(0, 900), n_deleted, generate_text(n_inserted))
            for n_deleted, n_inserted in sizes
        ]

    cases = [
        (n, generate_text(600), generate_edits(), generate_edits()) for n in range(400)
    ]
    source_df = with_count_trees(
        table(spark, f"{EDITED_DOCUMENT_SCHEMA}, later {EDITS_SCHEMA}", cases),
        vocabulary,
    )
    materialized_df = materialize(apply_edits(source_df, vocabulary)).withColumnRenamed(
        "later", "edits"
    )
    expected_texts = {
        doc_id: apply_text_edits(text, first_edits + second_edits)
        for doc_id, text, first_edits, second_edits in cases
    }
    result_df = apply_edits(materialized_df, vocabulary).select(
        "doc_id", "text", "n_tokens"
    )
    assert_rows(
        result_df,
        [
            (doc_id, text, len(encode_whole(text)))
            for doc_id, text in expected_texts.items()
        ],
    )


def test_edit_to_long_text_reencodes_only_affected_region(
    spark, vocabulary, encode_whole
):
    text = generate_prose(1, 50_000)
    edits = [(100_000, 3, "new words")]
    (row,) = records(
        apply_edits(
            with_count_trees(
                table(spark, EDITED_DOCUMENT_SCHEMA, [(1, text, edits)]), vocabulary
            ),
            vocabulary,
        )
    )
    assert (
        row["n_tokens"] == len(encode_whole(apply_text_edits(text, edits)))
        and row["reencoded_chars"] < 400
    )
    for sums in row["count_tree"].values():
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_edit_to_text_without_spaces_reencodes_only_affected_region(
    spark, vocabulary, encode_whole
):
    texts = [
        "今日は晴れです。明日は、雨でしょう。" * 6000,
        '{"id":17,"tags":["a","b"]},' * 3500,
        "0f3a9c" * 20_000,
    ]
    edits = [(50_000, 1, "x")]
    counts_df = with_count_trees(
        table(
            spark,
            EDITED_DOCUMENT_SCHEMA,
            [(n, text, edits) for n, text in enumerate(texts)],
        ),
        vocabulary,
    )
    for row in records(apply_edits(counts_df, vocabulary)):
        assert row["n_tokens"] == len(
            encode_whole(apply_text_edits(texts[row["doc_id"]], edits))
        )
        assert row["reencoded_chars"] < 400


def test_token_counts_handle_edge_case_rows_and_edits(spark, vocabulary, encode_whole):
    edge_case_edits = [
        None,
        (None, 1, "x"),
        (-2, 3, None),
        (99, None, "!"),
        (1, -4, " "),
    ]
    input_rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "abc", edge_case_edits)
    ] * 2
    input_rows.append((3, None, [(0, 0, "new")]))
    counts_df = with_count_trees(
        with_conflicting_columns(
            table(spark, EDITED_DOCUMENT_SCHEMA, input_rows),
            "n_tokens",
            "count_tree",
            "tree",
        ),
        vocabulary,
    )
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(encode_whole(text or ""))) for doc_id, text, _ in input_rows],
    )
    expected_texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "b c!"),
        (None, "b c!"),
        (3, "new"),
    ]
    expected = [
        (doc_id, text or "", len(encode_whole(text or "")), "extra")
        for doc_id, text in expected_texts
    ]
    null_trees_df = counts_df.withColumn(
        "count_tree", lit(None).cast(counts_df.schema["count_tree"].dataType)
    )
    for source_df in (counts_df, null_trees_df):
        assert_rows(
            apply_edits(source_df, vocabulary).select(
                "doc_id", "text", "n_tokens", "tree"
            ),
            expected,
        )
    assert rows(apply_edits(counts_df.limit(0), vocabulary)) == []
