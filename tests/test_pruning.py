"""Tests that score-bound pruning avoids shuffling most postings of frequent terms without changing search results."""

import random

import pytest

from mailcellar.operators import scans
from mailcellar.plans.inputs import read_archived_mail
from mailcellar.search.index import index_mail
from mailcellar.search.pruning import prune_index
from mailcellar.search.query import Boost, Group, Text
from mailcellar.search.searcher import search
from mailcellar.search.syntax import parse
from tests.builders import blob, email, write_landing
from tests.compare import assert_rows, rows
from tests.probes import NO_BROADCAST_CONF, shuffle_row_counts

N_LARGE = 3000
TERM_PROBABILITIES = {
    "the": 0.95,
    "of": 0.6,
    "invoice": 0.08,
    "overdue": 0.02,
    "rare": 0.001,
}


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    """Index three accounts: a large one with random emails, one whose emails all score equally, and a small one."""
    rng = random.Random(0)
    base_dir = tmp_path_factory.mktemp("pruning")

    def generate_text(scale):
        terms = [
            term
            for term, probability in TERM_PROBABILITIES.items()
            for _ in range(3)
            if rng.random() < probability * scale
        ]
        return " ".join(terms + ["filler"] * rng.randrange(30))

    texts = {
        (1, f"e{n}"): (generate_text(0.05), generate_text(0.5)) for n in range(N_LARGE)
    }
    texts |= {(2, f"e{n}"): ("invoice", "the invoice of") for n in range(100)}
    texts |= {(3, f"e{n}"): ("", generate_text(1)) for n in range(12)}
    landing_dir = write_landing(
        base_dir,
        emails=[
            email(email_id, account_id=account_id, subject=subject)
            for (account_id, email_id), (subject, _) in texts.items()
        ],
        blobs=[
            blob(f"B{email_id}", body, account_id=account_id)
            for (account_id, email_id), (_, body) in texts.items()
        ],
    )
    return index_mail(*read_archived_mail(spark, landing_dir), str(base_dir / "index"))


@pytest.mark.parametrize(
    ("query", "limit"),
    [
        ("the overdue Invoice", 10),
        ("the", 10),
        ("the of", 1),
        ("rare the", 20),
        ("(the^40 the) overdue^0.1 absent", 5),
    ],
)
def test_pruned_search_returns_same_hits_and_shuffles_fewer_postings(
    index, monkeypatch, settings, query, limit
):
    unpruned_hits = search(index, query, limit)
    assert max(shuffle_row_counts(unpruned_hits, "id")) > 0.8 * N_LARGE
    monkeypatch.setattr(scans, "SMALL_TABLE_BYTES", 0)
    with settings(NO_BROADCAST_CONF):
        pruned_hits = search(index, query, limit)
        assert_rows(pruned_hits, rows(unpruned_hits))
        assert sum(shuffle_row_counts(pruned_hits, "max")) < 0.2 * N_LARGE


@pytest.mark.parametrize(
    "query",
    [
        *map(parse, ("+the invoice", "the -invoice", 'of "the invoice"', "*")),
        Group(should=(Boost(Text("the"), -1),)),
    ],
)
def test_pruning_is_skipped_when_a_posting_may_not_add_to_the_score(
    index, monkeypatch, query
):
    monkeypatch.setattr(scans, "SMALL_TABLE_BYTES", 0)
    assert prune_index(index, query, 10) is index


def test_pruning_is_skipped_without_a_large_account(index, monkeypatch):
    monkeypatch.setattr(scans, "SMALL_TABLE_BYTES", 0)
    assert prune_index(index, Text("the"), N_LARGE) is index
