import pytest

import corpus_pipeline
from mailcellar.llm.plans import quality_scores, training_examples
from mailcellar.sources.scratch import materialize
from tests.compare import collect_column, records, rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    generate_low_quality_text,
    generate_prose,
    read_parquet_rows,
    table,
    unpack_batches,
    with_conflicting_columns,
)

CLEAN_TEXTS = {n: generate_prose(n, 40 + 5 * n) for n in range(100) if n % 4}
SHORT_DOC_IDS = {1}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a partly labelled synthetic corpus of clean, low-quality, duplicate and empty texts, plus a duplicate row."""
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *CLEAN_TEXTS.items(),
        *((n, generate_low_quality_text(n)) for n in range(0, 100, 4)),
    ]
    texts += [
        (200, CLEAN_TEXTS[50]),
        (201, CLEAN_TEXTS[50].replace(" ", "  ")),
        (51, CLEAN_TEXTS[51]),
        (202, None),
        (203, ""),
    ]
    source_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, texts), "score", "kept", "fingerprint", "n_tokens"
    )
    source_df.write.parquet(str(output_dir / "documents.parquet"))
    labels = [(n, int(n in CLEAN_TEXTS)) for n in range(100) if n % 5]
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def get_ids_passing_quality_cutoff(spark, corpus_dir):
    """Return the IDs of documents scoring at or above the quantile given by the fraction of negative training labels."""
    examples = training_examples(spark, corpus_dir)
    ranked = sorted(rows(quality_scores(spark, corpus_dir).select("score", "doc_id")))
    cutoff, _ = ranked[len(ranked) * (~examples.is_good).sum() // len(examples.is_good)]
    return sorted(doc_id for score, doc_id in ranked if score >= cutoff)


def test_each_stage_removes_only_expected_documents(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    source_rows, ids_by_stage = set(rows(docs_df)), {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        ids_df = (
            docs_df.selectExpr("explode(doc_ids) AS doc_id")
            if name == "packing"
            else docs_df
        )
        ids_by_stage[name] = sorted(collect_column(ids_df, "doc_id"))
        assert name == "packing" or set(rows(docs_df)) <= source_rows
    assert ids_by_stage["quality_classifier"] == get_ids_passing_quality_cutoff(
        spark, corpus_dir
    )
    assert set(ids_by_stage["quality_classifier"]) >= {*CLEAN_TEXTS, 200, 201}
    assert ids_by_stage["quality_rules"] == sorted(
        [*CLEAN_TEXTS.keys() - SHORT_DOC_IDS, 51, 200, 201]
    )
    assert (
        ids_by_stage["simhash_near_dedup"]
        == sorted(set(ids_by_stage["packing"]))
        == sorted(CLEAN_TEXTS.keys() - SHORT_DOC_IDS)
    )


def test_every_stage_preserves_long_and_null_id_documents(
    spark, corpus_dir, vocabulary, encode_whole
):
    texts = {None: CLEAN_TEXTS[50], 7: generate_prose(7, 200_000)}
    eos_id = vocabulary.end_of_text
    source_df = table(spark, DOCUMENT_SCHEMA, texts.items())
    *filter_outputs, batches = (
        records(stage(spark, source_df, corpus_dir))
        for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        {row["doc_id"]: row["text"] for row in output} == texts
        for output in filter_outputs
    )
    assert unpack_batches(batches, eos_id) == {
        doc_id: encode_whole(text) + [eos_id] for doc_id, text in texts.items()
    }


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert rows(stage(spark, table(spark, DOCUMENT_SCHEMA, []), corpus_dir)) == []


def test_pipeline_removes_low_quality_and_duplicate_documents_from_sample(
    spark, sample_dir
):
    packed_doc_ids = set(
        collect_column(
            corpus_pipeline.run(spark, sample_dir).selectExpr(
                "explode(doc_ids) AS doc_id"
            ),
            "doc_id",
        )
    )
    texts = [
        row["text"]
        for row in read_parquet_rows(sample_dir, "documents")
        if row["doc_id"] in packed_doc_ids
    ]
    outcomes = [
        (row["quality"], row["doc_id"] in packed_doc_ids)
        for row in read_parquet_rows(sample_dir, "labels")
    ]
    assert len(set(texts)) == len(packed_doc_ids)
    assert (0, True) not in outcomes and outcomes.count((1, True)) > 4 * outcomes.count(
        (1, False)
    )
