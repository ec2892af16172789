"""Tests that evaluate the models on held-out emails and searches."""

import math
import re
from collections import Counter, defaultdict
from statistics import mean

import pytest

from mailcellar.learning import junk
from mailcellar.learning.features import featurize
from mailcellar.learning.topics import find_topics
from mailcellar.plans import models
from mailcellar.plans.inputs import read_archived_mail
from mailcellar.search.documents import documents
from mailcellar.search.query import Group, Text
from tests.brute_force import InMemoryMail, rank_top_scores, members, tokens
from tests.builders import MAY, utc_datetime, blob, email, mailbox, write_landing
from tests.compare import records, rows

SPLIT_DATE = utc_datetime("2024-05-01")


@pytest.fixture(scope="module")
def sample(sample_dir):
    return InMemoryMail(sample_dir)


def split_by_date(mail):
    dated_docs = [doc for doc in mail.documents.values() if doc.record["received_at"]]
    return (
        [
            doc
            for doc in dated_docs
            if (doc.record["received_at"] >= SPLIT_DATE) == is_test
        ]
        for is_test in (False, True)
    )


def get_mailbox_label(mail, doc):
    keys = (
        (doc.key[0], mailbox_id) for mailbox_id in members(doc.record["mailbox_ids"])
    )
    return next(
        (
            key[1]
            for key in keys
            if key in mail.mailboxes and mail.mailboxes[key]["role"] is None
        ),
        None,
    )


def held_out_searches(mail):
    """Yield (request, query terms, opened blob IDs) for each held-out plain-text search that led to an opened message."""
    opened_blobs = defaultdict(set)
    for fetch in mail.table("fetch_requests"):
        if fetch["kind"] == "blob":
            opened_blobs[fetch["request_id"]].add(fetch["object_id"])
    for request in mail.table("search_requests"):
        is_plain = re.fullmatch(r"([^\W_]| )*", request["query_text"])
        if (
            is_plain
            and request["request_id"] in opened_blobs
            and request["asked_at"] >= SPLIT_DATE
        ):
            yield request, set(tokens(request["query_text"]).values()), opened_blobs[
                request["request_id"]
            ]


def collect_rankings(df):
    rankings = defaultdict(list)
    for request_id, rank, account_id, email_id, score in sorted(rows(df)):
        rankings[request_id].append((rank, (account_id, email_id), score))
    return rankings


def test_junk_classifier_scores_every_held_out_document(spark, data_dir, mail):
    _, test_docs = split_by_date(mail)
    junk_keywords = {
        doc.key: tuple({"$junk", "$notjunk"} & set(members(doc.record["keywords"])))
        for doc in test_docs
    }
    predictions = rows(models.junk_classifier(spark, data_dir))
    assert sorted(row[:2] for row in predictions) == sorted(junk_keywords)
    for account_id, email_id, label, score, is_junk in predictions:
        assert label == {("$junk",): 1, ("$notjunk",): 0}.get(
            junk_keywords[account_id, email_id]
        )
        assert 0 <= score <= 1
        assert is_junk == (score >= 0.5)


def test_junk_classifier_meets_auc_and_accuracy_thresholds(spark, sample_dir):
    labelled = [
        row
        for row in records(models.junk_classifier(spark, sample_dir))
        if row["label"] is not None
    ]
    not_junk_scores, junk_scores = (
        [row["junk_score"] for row in labelled if row["label"] == label]
        for label in (0, 1)
    )
    assert (
        mean(
            positive > negative
            for positive in junk_scores
            for negative in not_junk_scores
        )
        >= 0.9
    )
    assert mean(row["is_junk"] == row["label"] for row in labelled) >= 0.9


def test_saved_junk_model_scores_new_emails_without_label_leakage(spark, tmp_path):
    labels = {"a": "$junk", "b": "$notjunk", "c": "$notjunk", "d": "$junk"}
    landing_dir = write_landing(
        tmp_path,
        emails=[
            email(
                key,
                blob_id="good" if key == "b" else "bad",
                keywords={labels[key]: True},
            )
            for key in labels
        ],
        blobs=[blob("bad", "claim your prize"), blob("good", "see you at lunch")],
    )
    docs = featurize(
        documents(*read_archived_mail(spark, landing_dir)).withColumn(
            "label", junk.junk_label()
        ),
        "label",
    )
    junk.train_junk_model(docs.filter("id < 'c'")).write.parquet(
        str(tmp_path / "model")
    )

    predictions = records(
        junk.score_junk(
            docs.filter("id >= 'c'"), spark.read.parquet(str(tmp_path / "model"))
        )
    )

    assert predictions[0]["junk_score"] == predictions[1]["junk_score"] > 0.5


def test_suggestions_are_limited_to_mailboxes_the_account_has_used(
    spark, data_dir, mail
):
    train_docs, test_docs = split_by_date(mail)
    used_mailboxes = {
        (doc.key[0], mailbox_id)
        for doc in train_docs
        if (mailbox_id := get_mailbox_label(mail, doc)) is not None
    }
    suggestions = rows(models.suggest_mailbox(spark, data_dir))
    expected = [
        (*doc.key, get_mailbox_label(mail, doc))
        for doc in test_docs
        if doc.key[0] in dict(used_mailboxes)
    ]
    assert sorted(row[:3] for row in suggestions) == sorted(expected)
    assert all((row[0], row[3]) in used_mailboxes for row in suggestions)


def test_suggestions_outperform_majority_class_baseline(spark, sample_dir, sample):
    train_docs, _ = split_by_date(sample)
    mailbox_counts = Counter(
        (doc.key[0], mailbox_id)
        for doc in train_docs
        if (mailbox_id := get_mailbox_label(sample, doc))
    )
    baseline = dict(
        sorted(
            mailbox_counts, key=lambda key: (-mailbox_counts[key], key), reverse=True
        )
    )
    labelled = [
        row for row in rows(models.suggest_mailbox(spark, sample_dir)) if row[2]
    ]
    assert (
        mean(row[3] == row[2] for row in labelled)
        >= mean(baseline[row[0]] == row[2] for row in labelled) + 0.05
    )


def test_suggestions_depend_on_text_not_current_mailbox(spark, tmp_path):
    train_labels = ["trips", "bills", "trips"]
    train_emails = [
        email(f"t{n}", blob_id=name, mailbox_ids={name: True})
        for n, name in enumerate(train_labels)
    ]
    test_emails = [
        email(name, MAY, blob_id=name, mailbox_ids={"other": True})
        for name in ("bills", "trips", "news")
    ]
    landing_dir = write_landing(
        tmp_path,
        emails=train_emails + test_emails,
        blobs=[
            blob("bills", "invoice due"),
            blob("trips", "flight hotel"),
            blob("news", "unheard words"),
        ],
        mailboxes=[mailbox("bills"), mailbox("trips"), mailbox("other")],
    )
    suggestions = {
        row[1]: row[3] for row in rows(models.suggest_mailbox(spark, landing_dir))
    }
    assert suggestions == {"bills": "bills", "trips": "trips", "news": "trips"}


def test_learned_ranking_orders_candidates_by_score(spark, data_dir, mail):
    rankings = collect_rankings(models.learn_search_ranking(spark, data_dir))
    for request, terms, _ in held_out_searches(mail):
        docs = mail.account(request["account_id"]).documents
        candidates = {
            doc.key
            for doc in docs
            for field in ("subject", "body", "from_name")
            if terms & {*doc.counts[field]}
        }
        hits = rankings.pop(request["request_id"], [])
        assert [rank for rank, _, _ in hits] == list(
            range(1, min(len(candidates), 10) + 1)
        )
        assert len({key for _, key, _ in hits} & candidates) == len(hits)
        assert [score for *_, score in hits] == sorted(
            (score for *_, score in hits), reverse=True
        )
    assert not rankings


def test_learned_ranking_improves_mean_reciprocal_rank_over_default(spark, samples):
    data_dir = f"{samples}/sf0.1"
    mail = InMemoryMail(data_dir)
    rankings = collect_rankings(models.learn_search_ranking(spark, data_dir))
    gains = []
    for request, terms, opened_blobs in held_out_searches(mail):
        baseline = rank_top_scores(
            mail.account(request["account_id"]).scores(
                Group(should=(Text(""), *map(Text, terms)))
            ),
            10,
        )
        learned_reciprocal_rank, baseline_reciprocal_rank = (
            next(
                (
                    1 / rank
                    for rank, key, _ in hits
                    if mail.emails[key]["blob_id"] in opened_blobs
                ),
                0,
            )
            for hits in (rankings[request["request_id"]], baseline)
        )
        gains.append(learned_reciprocal_rank - baseline_reciprocal_rank)
    assert len(gains) >= 500
    assert mean(gains) >= 0.02


def test_topics_are_cohesive(spark, sample_dir, sample):
    term_counts = {
        key: doc.counts["subject"] + doc.counts["body"]
        for key, doc in sample.documents.items()
    }
    doc_freq = Counter(term for doc_terms in term_counts.values() for term in doc_terms)
    assignments = rows(models.mail_topics(spark, sample_dir))
    assert sorted(row[:3] for row in assignments) == sorted(
        (*key, len(doc_terms)) for key, doc_terms in term_counts.items()
    )

    topic_sums = defaultdict(Counter)
    corpus_sum = Counter()
    for account_id, email_id, _, topic in assignments:
        tfidf = {
            term: tf * math.log(len(term_counts) / doc_freq[term])
            for term, tf in term_counts[account_id, email_id].items()
        }
        norm = math.hypot(*tfidf.values())
        assert (topic is None) == (norm == 0)
        for total in (topic_sums[topic], corpus_sum) if norm else ():
            total.update({term: weight / norm for term, weight in tfidf.items()})
    assert len(topic_sums) >= 8
    assert set(topic_sums) <= set(range(12))
    assert sum(
        math.hypot(*total.values()) for total in topic_sums.values()
    ) >= 1.25 * math.hypot(*corpus_sum.values())


def test_find_topics_handles_identical_and_empty_vectors(spark):
    bodies = [
        "hi ski snow",
        "hi hi snow snow ski ski",
        "hi tax form",
        "HI",
        "hi tax form",
    ]
    doc_rows = [(1, str(n), "", text) for n, text in enumerate(bodies)]
    docs = spark.createDataFrame(doc_rows, ["account_id", "id", "subject", "body"])

    result = find_topics(docs, n_topics=2)

    topics = [row[3] for row in rows(result.documents)]
    assert topics[0] == topics[1] != topics[2] == topics[4]
    assert topics[3] is None
    summary = {
        row["topic"]: (row["size"], row["leading_terms"][:2])
        for row in records(result.summary)
    }
    assert summary == {topics[0]: (2, ["ski", "snow"]), topics[2]: (2, ["form", "tax"])}
