"""Tests comparing each type of search over landing zone mail with a brute-force reference implementation."""

import hashlib
import re
from collections import Counter

import pytest

from mailcellar.plans import searches
from mailcellar.search.query import Boost, Group, Text
from tests.brute_force import Collection, rank_top_scores, members
from tests.builders import utc_datetime
from tests.compare import assert_rows


def any_of(*clauses):
    return Group(
        should=tuple(
            Text(clause) if isinstance(clause, str) else clause for clause in clauses
        )
    )


def stored_fields(mail, key):
    return mail.emails[key]["blob_id"], mail.emails[key]["subject"] or ""


SCORED_QUERIES = {
    searches.search_term: Text("invoice"),
    searches.search_all: Group(
        must=(Text("invoice"), Text("payment")), should=(Text("overdue"),)
    ),
    searches.search_exclude: Group(must=(Text("meeting"),), must_not=(Text("budget"),)),
    searches.search_boost: any_of(
        Boost(Text("invoice", "subject"), 2), "payment", Boost(Text("refund"), 0.5)
    ),
    searches.search_nested: Group(
        must=(
            any_of("invoice", "receipt"),
            any_of("payment due", Boost(Text("billing", "from_name"), 2)),
        ),
        must_not=(Text("refund", "subject"),),
    ),
}

COUNT_QUERIES = {
    searches.search_phrase: [Text("payment due")],
    searches.search_proximity: [Text("payment due", slop=2)],
    searches.search_phrase_prefix: [Text("project up", prefix=True)],
    searches.search_address: [
        Text("team@lists.example", field) for field in ("to_email", "cc_email")
    ],
}


@pytest.mark.parametrize("job", SCORED_QUERIES)
def test_scores_match_brute_force(spark, data_dir, mail, job):
    expected = [
        (*key, score) for key, score in mail.scores(SCORED_QUERIES[job]).items()
    ]
    assert expected
    assert_rows(job(spark, data_dir), expected)


@pytest.mark.parametrize("job", COUNT_QUERIES)
def test_phrase_counts_and_scores_match_brute_force(spark, data_dir, mail, job):
    n_matches = Counter()
    for collection in mail.accounts.values():
        for phrase in COUNT_QUERIES[job]:
            for doc, _, count, _ in collection.occurrences(phrase):
                n_matches[doc.key] += count
    assert n_matches
    scores = mail.scores(any_of(*COUNT_QUERIES[job]))
    assert_rows(
        job(spark, data_dir),
        [(*key, n_matches[key], score) for key, score in scores.items()],
    )


def test_search_any_counts_matched_terms(spark, data_dir, mail):
    terms = ("flight", "hotel", "café")
    n_terms = Counter(key for term in terms for key in mail.scores(Text(term)))
    expected = [
        (*key, n_terms[key], score)
        for key, score in mail.scores(any_of(*terms)).items()
    ]
    assert_rows(searches.search_any(spark, data_dir), expected)


def test_search_by_field(spark, data_dir, mail):
    terms = {"from_name": "support", "cc_name": "team", "subject": "refund"}
    expected = [
        (field, *key, score)
        for field in terms
        for key, score in mail.scores(Text(terms[field], field)).items()
    ]
    assert_rows(searches.search_field(spark, data_dir), expected)


def test_top_k_hits_per_account(spark, data_dir, mail):
    expected = [
        (*key, rank, *stored_fields(mail, key), score)
        for collection in mail.accounts.values()
        for rank, key, score in rank_top_scores(
            collection.scores(any_of("the", "overdue", "invoice")), 100
        )
    ]
    assert_rows(searches.search_top_k(spark, data_dir), expected)


def test_default_result_fields(spark, data_dir, mail):
    expected = [
        (key[0], rank, key[1], stored_fields(mail, key)[1])
        for collection in mail.accounts.values()
        for rank, key, _ in rank_top_scores(collection.scores(Text("hello")), 10)
    ]
    assert expected
    assert_rows(searches.search_results(spark, data_dir), expected)


def test_searches_all_accounts_as_one_collection(spark, data_dir, mail):
    scores = Collection(list(mail.documents.values())).scores(
        any_of("contract", "deadline")
    )
    expected = [
        (*key, rank, *stored_fields(mail, key), score)
        for rank, key, score in rank_top_scores(scores, 100)
    ]
    assert_rows(searches.search_all_accounts(spark, data_dir), expected)


def test_filters_do_not_affect_scores(spark, data_dir, mail):
    inboxes = {key for key, row in mail.mailboxes.items() if row["role"] == "inbox"}

    def matches_filters(record):
        in_period = record["received_at"] and utc_datetime("2024-03-01") <= record[
            "received_at"
        ] < utc_datetime("2024-07-01")
        in_inbox = any(
            (record["account_id"], mailbox_id) in inboxes
            for mailbox_id in members(record["mailbox_ids"])
        )
        return in_period and in_inbox and "$seen" not in members(record["keywords"])

    expected = [
        (*key, mail.emails[key]["received_at"], stored_fields(mail, key)[1], score)
        for key, score in mail.scores(Text("invoice")).items()
        if matches_filters(mail.emails[key])
    ]
    assert expected
    assert_rows(searches.search_in_mailbox(spark, data_dir), expected)


def test_facets(spark, data_dir, mail):
    counts = Counter()
    for key in mail.scores(Text("invoice")):
        record, sender = (
            mail.emails[key],
            [*mail.documents[key].values["from_email"], ""][0],
        )
        counts[
            key[0],
            "month",
            record["received_at"].strftime("%Y-%m") if record["received_at"] else "",
        ] += 1
        counts[
            key[0],
            "sender_domain",
            sender.rpartition("@")[2].strip(" ").lower() if "@" in sender else "",
        ] += 1
        counts.update(
            (key[0], "mailbox", mailbox_id)
            for mailbox_id in members(record["mailbox_ids"]) or [""]
        )
    assert_rows(
        searches.search_facets(spark, data_dir),
        [(*facet, count) for facet, count in counts.items()],
    )


def test_snippets(spark, data_dir, mail):
    expected = []
    for key, doc in mail.documents.items():
        if positions := [
            position
            for position, term in doc.tokens["body"].items()
            if term == "refund"
        ]:
            snippet_terms = [
                term
                for position, term in doc.tokens["body"].items()
                if abs(position - positions[0]) <= 5
            ]
            expected.append(
                (*key, len(positions), positions[0], " ".join(snippet_terms))
            )
    assert_rows(searches.search_snippets(spark, data_dir), expected)


def test_similar_emails(spark, data_dir, mail):
    fetch_requests = sorted(
        mail.table("fetch_requests"), key=lambda row: (row["asked_at"], row["fetch_id"])
    )
    requested_keys = [
        (row["account_id"], row["object_id"])
        for row in fetch_requests
        if row["kind"] == "email"
    ]
    expected = []
    for account_id, source_id in dict(
        key for key in requested_keys if key in mail.documents
    ).items():
        collection, source_doc = (
            mail.accounts[account_id],
            mail.documents[account_id, source_id],
        )
        shared_term_freqs = {
            term: tf
            for term, tf in source_doc.counts["body"].items()
            if collection.df["body"][term] >= 2
        }
        top_terms = {
            term
            for _, term, _ in rank_top_scores(
                {
                    term: tf * collection.idf("body", term)
                    for term, tf in shared_term_freqs.items()
                },
                10,
            )
        }
        scores = {
            doc.key: sum(
                collection.term_score(
                    doc, "body", collection.idf("body", term), doc.counts["body"][term]
                )
                for term in matched_terms
            )
            for doc in collection.documents
            if doc is not source_doc
            and (matched_terms := top_terms & set(doc.counts["body"]))
        }
        expected += [
            (*key, source_id, rank, score)
            for rank, key, score in rank_top_scores(scores, 10)
        ]
    assert expected
    assert_rows(searches.similar_emails(spark, data_dir), expected)
