"""Tests for spelling suggestions against a brute-force comparison of every query word with every term."""

from collections import Counter
from os.path import commonprefix

from mailcellar.plans.searches import suggest_spellings
from tests import brute_force
from tests.builders import blob, email, search_request, write_landing
from tests.compare import assert_rows


def is_one_edit_apart(word, term):
    prefix_len = len(commonprefix([word, term]))
    word, term = word[prefix_len:], term[prefix_len:]
    return (
        word[1:] in (term, term[1:])
        or word == term[1:]
        or word[:2][::-1] + word[2:] == term
    )


def expected_suggestions(mail):
    doc_freqs_by_account = {
        account_id: Counter(
            term
            for doc in collection.documents
            for term in {*doc.counts["subject"], *doc.counts["body"]}
        )
        for account_id, collection in mail.accounts.items()
    }
    for request in mail.table("search_requests"):
        doc_freqs, query_text = (
            doc_freqs_by_account.get(request["account_id"], Counter()),
            request["query_text"],
        )
        if query_text.replace(" ", "").isalnum():
            for word in set(brute_force.tokens(query_text).values()) - set(doc_freqs):
                candidates = [
                    term for term in doc_freqs if is_one_edit_apart(word, term)
                ]
                suggestion = min(
                    candidates, key=lambda term: (-doc_freqs[term], term), default=None
                )
                yield request["request_id"], request[
                    "account_id"
                ], word, suggestion, doc_freqs[suggestion]


def test_suggestions_match_brute_force(spark, data_dir, mail):
    assert_rows(suggest_spellings(spark, data_dir), expected_suggestions(mail))


def test_corrects_each_edit_type_at_word_start_and_end(spark, tmp_path):
    # These misspellings are intentional test data.
    typos = [
        "nvoice",
        "invoic",
        "xnvoice",
        "invoicx",
        "xinvoice",
        "invoicex",
        "nivoice",
        "invoiec",
    ]
    landing_dir = write_landing(
        tmp_path,
        emails=[
            email("a", subject="Invoice"),
            email("b", blob_id="Ba", subject="cat"),
            email("a", account_id=2),
        ],
        blobs=[blob("Ba", "café cot cut 𐐨𐐩"), blob("Ba", "private", account_id=2)],
        search_requests=[
            search_request(" ".join([*typos, "invoice ivnoiec CAFE cit cit privat 𐐩𐐨"]))
        ],
    )
    assert_rows(
        suggest_spellings(spark, landing_dir).select("word", "suggestion", "n_hits"),
        [
            *((typo, "invoice", 1) for typo in typos),
            ("ivnoiec", None, 0),
            ("cafe", "café", 2),
            ("cit", "cot", 2),
            ("privat", None, 0),
            ("𐐩𐐨", "𐐨𐐩", 2),
        ],
    )
