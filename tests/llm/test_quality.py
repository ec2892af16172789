import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailcellar.llm import quality_ranking
from mailcellar.llm.boosting import fit_forest
from mailcellar.llm.examples import Examples, sample_labelled_examples
from mailcellar.llm.plans import quality_rule_verdicts, quality_scores, read_table
from mailcellar.llm.quality_ranking import (
    classify_documents,
    filter_accepted,
    train_ranker_from_labels,
    train_ranker_from_preferences,
)
from mailcellar.llm.quality_rules import (
    QualityRules,
    evaluate_documents,
    filter_passing,
)
from mailcellar.llm.text_statistics import compute_text_counts, build_feature_matrix
from tests.compare import assert_rows, collect_column, records, rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABEL_SCHEMA = "doc_id bigint, quality int"
TEXTS = [
    generate_prose(n, 60 + 5 * n) if n % 4 else generate_low_quality_text(n)
    for n in range(160)
]


@pytest.fixture(scope="module")
def examples():
    return Examples(
        build_feature_matrix(compute_text_counts(pa.array(TEXTS))),
        np.arange(len(TEXTS)) % 4 > 0,
    )


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def held_out_labels(data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(data_dir, "labels")
    }
    return {
        doc_id: quality
        for doc_id, quality in labels.items()
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aé #\n\r\x1f", max_size=40), min_size=1, max_size=5))
def test_counts_match_python_reference(texts):
    counts = compute_text_counts(pa.array(["skipped", *texts])[1:])
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_constrained_features_stay_monotonic_under_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 3))
    true_labels = features[:, 0] - features[:, 1] + np.abs(features[:, 2] - 0.5) > 0.25
    noisy_labels = true_labels ^ (rng.random(2000) < 0.15)

    def compute_margin_deltas(forest, feature):
        sweep = np.repeat(features[:50, None, :], 100, axis=1)
        sweep[:, :, feature] = np.linspace(0, 1, 100)
        return np.diff(forest.margins(sweep.reshape(-1, 3)).reshape(50, 100))

    forest = fit_forest(features, noisy_labels, np.array([1, -1, 0]))
    assert (
        compute_margin_deltas(forest, 0).min() >= -1e-12
        and compute_margin_deltas(forest, 1).max() <= 1e-12
    )
    assert (
        compute_margin_deltas(
            fit_forest(features, noisy_labels, np.zeros(3, int)), 0
        ).min()
        < -0.01
    )
    assert np.mean((forest.margins(features) > 0) == true_labels) > 0.93


def test_rules_on_sample_data(spark, sample_dir):
    verdicts = {
        row["doc_id"]: row for row in records(quality_rule_verdicts(spark, sample_dir))
    }
    for document in read_parquet_rows(sample_dir, "documents"):
        row, counts = verdicts[document["doc_id"]], plain_counts(document["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labelled_verdicts = [
        (verdicts[doc_id], quality)
        for doc_id, quality in held_out_labels(sample_dir).items()
    ]
    assert (
        np.mean(
            [
                row["kept"] == quality
                for row, quality in labelled_verdicts
                if not row["base_failed"]
            ]
        )
        > 0.97
    )


def test_rules_on_edge_case_rows(spark, examples):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_prose(900)),
        (20, generate_prose(900)),
        (None, generate_prose(901)),
        (21, generate_low_quality_text(900)),
    ]
    input_rows.append((22, "ab cd " * 400_000))
    source_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, input_rows), "kept", "n_words"
    )
    rules = QualityRules.fit(examples)
    expected = [
        (doc_id, *plain_counts(text or ""), doc_id in (20, None))
        for doc_id, text in input_rows
    ]
    assert_rows(
        evaluate_documents(source_df, rules).select("doc_id", *COUNT_COLUMNS, "kept"),
        expected,
    )
    assert_rows(
        filter_passing(source_df, rules),
        [(*row, "extra", "extra") for row in input_rows if row[0] in (20, None)],
    )
    assert rows(evaluate_documents(source_df.limit(0), rules)) == []


def test_scores_predict_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scored_df = quality_scores(spark, sample_dir)
    held_out = held_out_labels(sample_dir)
    rows_by_id = {row["doc_id"]: row for row in records(scored_df)}
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows_by_id.values()
    )
    assert (
        np.mean(
            [
                rows_by_id[doc_id]["predicted"] == quality
                for doc_id, quality in held_out.items()
            ]
        )
        > 0.97
    )
    flipped_labels = [
        (row["doc_id"], row["quality"] ^ (row["doc_id"] in held_out))
        for row in read_parquet_rows(sample_dir, "labels")
    ]
    table(spark, LABEL_SCHEMA, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(quality_scores(spark, str(tmp_path)), rows(scored_df))


def test_ranker_learns_from_preferences_and_quantile_sets_rejection_rate(spark):
    source_df = documents(spark, TEXTS)
    preferences = [(n + 1, n) for n in range(0, 160, 4)] + [(1, 0), (None, 0), (1, 999)]
    ranker = train_ranker_from_preferences(
        source_df, table(spark, "winner_id bigint, loser_id bigint", preferences)
    )
    assert set(collect_column(filter_accepted(source_df, ranker, 0.25), "doc_id")) == {
        n for n in range(160) if n % 4
    }
    assert filter_accepted(source_df, ranker, 0.0).count() == 160


def test_scores_on_edge_case_rows(spark, examples):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, generate_prose(900))] * 30,
        (None, generate_prose(901)),
        (21, "ab$ " * 400_000),
    ]
    source_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, input_rows), "score", "strength"
    )
    ranker = train_ranker_from_labels(examples)
    predictions = records(classify_documents(source_df, ranker, 0.5))
    scores = {row["doc_id"]: row["score"] for row in predictions}
    assert len(predictions) == len(input_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[21] < 0.5
    assert [row["predicted"] for row in predictions if row["doc_id"] == 20] == [1] * 30
    assert filter_accepted(source_df, ranker).columns == source_df.columns
    assert rows(classify_documents(source_df.limit(0), ranker)) == []


def test_example_sampling_respects_limit_and_excludes_invalid_labels(spark):
    source_df = table(
        spark, DOCUMENT_SCHEMA, [*enumerate(TEXTS[:30]), (1, TEXTS[1]), (30, None)]
    )
    edge_case_labels = [
        (0, 0),
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (30, 0),
        (999, 1),
    ]
    assert sorted(
        sample_labelled_examples(
            source_df, table(spark, LABEL_SCHEMA, edge_case_labels)
        ).is_good
    ) == [False, False, True]
    assert (
        len(
            sample_labelled_examples(
                source_df, table(spark, LABEL_SCHEMA, [(n, 1) for n in range(30)]), 8
            ).is_good
        )
        == 8
    )


def test_models_reject_nothing_without_labels(spark):
    source_df = documents(spark, [generate_prose(1), generate_low_quality_text(0)])
    empty_examples = sample_labelled_examples(source_df, table(spark, LABEL_SCHEMA, []))
    assert filter_passing(source_df, QualityRules.fit(empty_examples)).count() == 2
    assert collect_column(
        classify_documents(source_df, train_ranker_from_labels(empty_examples)), "score"
    ) == [0.5, 0.5]


def test_forest_scores_match_reference_tree_traversal(spark, examples):
    rules = QualityRules.fit(examples)
    forest = rules.forest

    def get_leaf_value(node, features):
        while math.isfinite(forest.threshold[node]):
            node = forest.left[node] + int(
                features[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    def evaluate_text(text, features):
        score = 1 / (
            1
            + math.exp(
                -forest.bias
                - sum(get_leaf_value(root, features) for root in forest.roots)
            )
        )
        n_words, *_, n_repeats = plain_counts(text)
        return score, score >= 0.5 and n_words >= 50 and 2 * n_repeats <= n_words

    expected = [
        (n, *evaluate_text(text, examples.features[n])) for n, text in enumerate(TEXTS)
    ]
    assert_rows(
        evaluate_documents(documents(spark, TEXTS), rules).select(
            "doc_id", "score", "kept"
        ),
        expected,
    )


@pytest.mark.parametrize("quantile", [None, 0.0, 0.1, 0.77])
def test_ranker_scores_and_cutoff_match_python_reference(
    spark, examples, monkeypatch, quantile
):
    monkeypatch.setattr(quality_ranking, "_CELLS_PER_PASS", 4)
    ranker = train_ranker_from_labels(examples)

    def compute_strength(features):
        ramps = [
            (min(max(value, low), high) - low) / max(max_knot - min_knot, 1e-12)
            for lows, highs in zip(ranker.knots, ranker.knots[1:])
            for value, low, high, min_knot, max_knot in zip(
                features, lows, highs, ranker.knots[0], ranker.knots[-1]
            )
        ]
        return float(
            sum(
                ramp * weight
                for ramp, weight in zip(ramps, ranker.weights, strict=True)
            )
        )

    strengths = list(map(compute_strength, examples.features))
    quantile_value = sorted(strengths)[
        int((0.25 if quantile is None else quantile) * len(TEXTS))
    ]
    cutoff = (
        quantile_value
        + max(
            (strength for strength in strengths if strength < quantile_value),
            default=quantile_value,
        )
    ) / 2
    expected = [
        (n, 1 / (1 + math.exp(cutoff - strength)), int(strength >= cutoff), strength)
        for n, strength in enumerate(strengths)
    ]
    assert_rows(classify_documents(documents(spark, TEXTS), ranker, quantile), expected)
