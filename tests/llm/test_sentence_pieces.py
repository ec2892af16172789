import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from mailcellar.llm.plans import sentence_piece_ids
from mailcellar.llm.sentence_pieces import decode, encode, encode_documents, load_model
from mailcellar.llm.viterbi import Pieces, StreamingViterbi
from tests.compare import assert_rows, rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    " " * 41 + "x" + " " * 7,
    "=" * 333,
    "".join(generate_prose(3, 20_000).split()),
    "f(x);\r\n  }\r\n\U0010ffff\U0010fffe",
]


@pytest.fixture(scope="module")
def model():
    return load_model()


def segmentations(text, pieces):
    if not text:
        yield []
    for piece in pieces:
        if text.startswith(piece):
            yield from (
                [piece, *rest] for rest in segmentations(text[len(piece) :], pieces)
            )


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("ab", max_size=4), max_size=4),
)
def test_viterbi_path_is_optimal_for_any_chunking(scores, chunks):
    scores = {"a": -5, "b": -5} | scores
    tokens = list(scores)
    viterbi = StreamingViterbi(
        Pieces(
            {token: n for n, token in enumerate(tokens)},
            list(scores.values()),
            is_bpe=False,
        )
    )
    actual = [
        tokens[piece_id]
        for piece_id in [
            piece_id for chunk in chunks for piece_id in viterbi.feed(chunk)
        ]
        + viterbi.finish()
    ]
    assert "".join(actual) == "".join(chunks)
    assert sum(map(scores.get, actual)) == max(
        sum(map(scores.get, candidate))
        for candidate in segmentations("".join(chunks), tokens)
    )


def test_streaming_viterbi_emits_ids_incrementally(model):
    text, viterbi, ids = (
        "".join(generate_prose(4, 2000).split()),
        StreamingViterbi(model.pieces),
        [],
    )
    for start in range(0, len(text), 100):
        ids += viterbi.feed(text[start : start + 100])
        n_emitted_chars = sum(len(model.surfaces[piece_id]) for piece_id in ids)
        assert min(start + 100, len(text)) - n_emitted_chars <= 2 * viterbi.window_size


def test_sample_token_ids_match_sentencepiece(spark, sample_dir, model):
    reference = SentencePieceProcessor(model_proto=model.model_file)
    expected = {
        row["doc_id"]: reference.encode(row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    }
    assert_rows(
        sentence_piece_ids(spark, sample_dir),
        [(doc_id, ids, len(ids), True) for doc_id, ids in expected.items()],
    )


def test_encodes_edge_case_long_and_duplicate_rows(spark, model):
    reference = SentencePieceProcessor(model_proto=model.model_file)
    input_rows = [*enumerate(TOKENIZER_EDGE_CASES), (3, "one"), (None, "a▁b")]
    source_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, input_rows), "ids", "n_tokens"
    )
    encoded = [(doc_id, reference.encode(text or "")) for doc_id, text in input_rows]
    assert_rows(
        encode_documents(source_df, model),
        [(doc_id, ids, len(ids), doc_id is not None) for doc_id, ids in encoded],
    )
    assert rows(encode_documents(source_df.limit(0), model)) == []
    assert rows(encode_documents(documents(spark, [None]), model)) == [(0, [], 0, True)]


@pytest.mark.parametrize("with_bytes", [True, False])
def test_unigram_token_ids_match_sentencepiece(spark, model, tmp_path, with_bytes):
    # Reuse the vocabulary with synthetic scores that sum without floating-point rounding error.
    proto = ModelProto.FromString(model.model_file)
    rng = random.Random(0)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        with_bytes,
    )
    if not with_bytes:
        del proto.pieces[3:259]
    for piece in proto.pieces:
        piece.score = -rng.randint(8, 60) / 4
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    actual_df = documents(spark, TOKENIZER_EDGE_CASES).select(
        "doc_id", encode("text", load_model(str(tmp_path / "unigram.model")))
    )
    assert_rows(
        actual_df,
        [
            (doc_id, reference.encode(text or ""))
            for doc_id, text in enumerate(TOKENIZER_EDGE_CASES)
        ],
    )


def test_user_defined_pieces_stay_unsplit_as_in_sentencepiece(spark, model, tmp_path):
    proto = ModelProto.FromString(model.model_file)
    # These synthetic symbols deliberately overlap each other and regular pieces.
    for symbol in ("<sep>", "<sep>>", "p><", "\n\n", "e▁e", "日本語"):
        proto.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    (tmp_path / "symbols.model").write_bytes(proto.SerializeToString())
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = [
        *EDGE_CASE_TEXTS,
        "<sep>",
        "a<sep><sep>>>b <se",
        "p> top><sep",
        "the end\n\n\n\n\nthere ever",
    ]
    actual_df = encode_documents(
        documents(spark, texts).coalesce(1), load_model(str(tmp_path / "symbols.model"))
    )
    expected = [reference.encode(text or "") for text in texts]
    assert_rows(
        actual_df,
        [(doc_id, ids, len(ids), True) for doc_id, ids in enumerate(expected)],
    )


def test_decodes_edge_case_ids(spark, model):
    the_id = model.pieces.ids["▁the"]
    lead_byte_id = model.byte_ids[0xC3]
    cases = [
        (None, ""),
        ([], ""),
        ([1, the_id, the_id, 2], "the the"),
        ([the_id, lead_byte_id], "the�"),
    ]
    cases.append(([the_id, None, -1, 10**6], "the" + " ⁇ " * 3))
    source_df = table(
        spark,
        "case_no int, ids array<int>",
        [(n, ids) for n, (ids, _) in enumerate(cases)],
    )
    assert_rows(
        source_df.select("case_no", decode("ids", model)),
        [(n, text) for n, (_, text) in enumerate(cases)],
    )


@pytest.mark.parametrize(
    "adds_space, trims_spaces",
    [(True, False), (True, True), (False, True), (False, False)],
)
def test_decoding_arbitrary_ids_matches_sentencepiece(
    spark, model, tmp_path, adds_space, trims_spaces
):
    proto = ModelProto.FromString(model.model_file)
    rng = random.Random(0)
    proto.normalizer_spec.add_dummy_prefix = adds_space
    proto.normalizer_spec.remove_extra_whitespaces = trims_spaces
    (tmp_path / "spaces.model").write_bytes(proto.SerializeToString())
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    # Random ID sequences simulate language model output: the encoder would never produce most of them.
    candidate_ids = [0, 1, 2, *map(model.pieces.ids.get, ["▁", "▁▁", "▁the", "e"])]
    candidate_ids += map(model.byte_ids.get, " é日🙂".encode() + b"\xfe\xff\xed")
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(3000)]
    source_df = table(spark, "case_no int, ids array<int>", enumerate(id_lists))
    actual_df = source_df.select(
        "case_no", decode("ids", load_model(str(tmp_path / "spaces.model")))
    )
    assert_rows(
        actual_df, [(n, reference.decode(ids)) for n, ids in enumerate(id_lists)]
    )
