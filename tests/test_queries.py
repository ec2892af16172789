"""Tests for the query language and for consistent results across scan, index and batch search."""

import random
import sys
import unicodedata
from contextlib import suppress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailcellar.functions import text
from mailcellar.plans.inputs import read_archived_mail
from mailcellar.search.batch import find_batch_hits
from mailcellar.search.corpus import Scan
from mailcellar.search.index import index_mail, open_index
from mailcellar.search.query import (
    Boost,
    MatchAll,
    Group,
    QueryError,
    TermRange,
    TermSet,
    Text,
)
from mailcellar.search.searcher import search_corpus, search_corpus_batch, search
from mailcellar.search.spans import prepare_searches
from mailcellar.search.syntax import parse
from tests.brute_force import InMemoryMail
from tests.builders import address, blob, email, write_landing
from tests.compare import assert_rows, collect_column, records, rows

A, B, C = Text("a"), Text("b"), Text("c")
WORDS = ["a", "b", "c", "ab", "abc", "abcd", "abd", "é", "éa", "x" * 40]


def any_of(*queries):
    return Group(should=queries)


@pytest.mark.parametrize(
    ("written", "expected"),
    [
        (" a  b ", any_of(A, B)),
        ("+a b -c", Group(must=(A,), should=(B,), must_not=(C,))),
        ("a OR b AND c", any_of(A, Group(must=(B, C)))),
        ("( a b ) AND NOT c", any_of(Group(must=(any_of(A, B),), must_not=(C,)))),
        (
            "subject:(a body:b)^2",
            any_of(Boost(any_of(Text("a", "subject"), Text("b", "body")), 2)),
        ),
        (
            '"a AND (b"~12 "a b"*^0.5',
            any_of(Text("a AND (b", slop=12), Boost(Text("a b", prefix=True), 0.5)),
        ),
        ("id:{a TO *]", any_of(TermRange("id", "a", None, include_low=False))),
        ('subject: IN [a "B"]', any_of(TermSet("subject", ("a", "B")))),
        ("* NOT a", Group(should=(MatchAll(),), must_not=(A,))),
        ("ORDER NOTE INk", any_of(Text("ORDER"), Text("NOTE"), Text("INk"))),
    ],
)
def test_parses_valid_queries(written, expected):
    assert parse(written) == expected


@pytest.mark.parametrize(
    ("reason", "texts"),
    [
        (
            "unsupported",
            [
                "",
                "(a",
                "a)",
                "()",
                '"a',
                "a AND",
                "OR a",
                "a^",
                "subject:",
                "subject:*",
                "a~2",
            ],
        ),
        ("unsupported", ["(" * 5000 + "a" + ")" * 4999]),
        (
            "unknown_field",
            [
                "sender:a",
                "Subject:a",
                "[a TO b]",
                "IN [a]",
                "size:[1 TO 2]",
                "nope: IN [a]",
            ],
        ),
        ("only_exclusions", ["-a", "-a NOT b", "(-a) AND (NOT b)", "NOT (a OR b)"]),
    ],
)
def test_rejects_invalid_queries(reason, texts):
    for query_text in texts:
        with pytest.raises(QueryError) as exc_info:
            parse(query_text)
        assert exc_info.value.reason == reason, query_text


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*' "():^[]{}~*+-.1a', " AND ", " OR ", "NOT ", " TO ", " IN ", "body:"]
        )
    )
)
def test_arbitrary_input_parses_or_raises_query_error(fragments):
    with suppress(QueryError):
        assert isinstance(parse("".join(fragments)), Group)


def test_spark_and_python_tokenizers_agree_on_unicode_3_2_characters(spark):
    ucd = unicodedata.ucd_3_2_0
    characters = [
        chr(code)
        for code in range(sys.maxunicode)
        if ucd.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        " ".join(f"a{character}" for character in characters[start::50])
        for start in range(50)
    ]
    texts += ["ΟΔΟΣ ΣΑ Σ İx", "x" * 39, "x" * 40, "é" * 20, "a_b@c.de"]
    tokenized_df = spark.createDataFrame(
        [(value,) for value in texts], "value string"
    ).withColumn("terms", text.tokenize("value"))
    for row in records(tokenized_df):
        assert tuple(row["terms"]) == text.tokenize_query(row["value"])


def random_search(rng, depth=0):
    def random_leaf():
        word, upper_bound = rng.choices(WORDS, k=2)
        phrase = " ".join(rng.choices(WORDS, k=rng.randint(2, 3)))
        field = rng.choice(["subject:", "body:", "to_name:"])
        text_queries = [
            word,
            f'"{phrase}"',
            f'"{phrase}"~{rng.randint(1, 4)}',
            f'"{phrase}"*',
        ]
        range_query = f"{rng.choice('[{')}{word} TO {rng.choice([upper_bound, '*'])}{rng.choice(']}')}"
        return rng.choice(
            [
                *text_queries,
                *(
                    field + query
                    for query in [*text_queries, range_query, f" IN [{phrase}]"]
                ),
                "*",
                "?",
            ]
        )

    def random_clause(prefixes):
        inner = (
            f"({random_search(rng, depth + 1)})"
            if depth < 2 and rng.random() < 0.2
            else random_leaf()
        )
        return rng.choice(prefixes) + inner + rng.choice(["", "", "^1.5"])

    extra_clauses = (
        rng.choice([" ", " OR ", " AND "]) + random_clause(["", "+"])
        for _ in range(rng.randint(0, 1))
    )
    return (
        random_clause(["", "+"])
        + "".join(extra_clauses)
        + rng.choice(["", "", " " + random_clause(["-"])])
    )


@pytest.fixture(scope="module")
def random_mail(tmp_path_factory):
    rng = random.Random(1)

    def random_text(max_words):
        return " ".join(rng.choices(WORDS, k=rng.randint(0, max_words)))

    emails = [
        email(
            f"e{n}",
            account_id=n % 2,
            subject=random_text(3),
            to_addrs=[address("", random_text(2)) for _ in range(n % 4)],
        )
        for n in range(60)
    ]
    blobs = [blob(f"Be{n}", random_text(25), account_id=n % 2) for n in range(60)]
    return InMemoryMail(
        write_landing(tmp_path_factory.mktemp("random"), emails=emails, blobs=blobs)
    )


@pytest.fixture(scope="module")
def random_index(spark, random_mail, tmp_path_factory):
    return index_mail(
        *read_archived_mail(spark, random_mail.folder),
        str(tmp_path_factory.mktemp("index") / "new"),
    )


@pytest.mark.parametrize("seed", range(4))
def test_random_scan_and_index_searches_match_brute_force(
    spark, random_mail, random_index, seed
):
    rng = random.Random(seed)
    query_texts = [random_search(rng) for _ in range(4)]
    expected = [
        (query_no, *key, score)
        for query_no, query_text in enumerate(query_texts, start=1)
        for key, score in random_mail.scores(parse(query_text)).items()
    ]
    for corpus in (Scan(*read_archived_mail(spark, random_mail.folder)), random_index):
        assert_rows(
            search_corpus_batch(corpus, query_texts).select(
                "query_no", "account_id", "id", "score"
            ),
            expected,
        )


def test_random_batch_searches_match_brute_force(spark, random_mail, random_index):
    rng = random.Random(5)
    searches = [
        (search_id, search_id % 2, random_search(rng)) for search_id in range(600)
    ]
    expected = [
        (search_id, *key, score)
        for search_id, account_id, query_text in searches
        for key, score in random_mail.account(account_id)
        .scores(parse(query_text))
        .items()
    ]
    prepared = prepare_searches(
        spark.createDataFrame(
            searches, "search_id bigint, account_id bigint, query_text string"
        )
    )
    assert_rows(find_batch_hits(random_index, prepared), expected)


def test_query_with_many_terms_is_planned_in_reasonable_time(
    spark, random_mail, random_index
):
    query_text = " ".join([*WORDS, *(f"absent{n}" for n in range(20))])
    expected = [
        (*key, score) for key, score in random_mail.scores(parse(query_text)).items()
    ]
    for corpus in (Scan(*read_archived_mail(spark, random_mail.folder)), random_index):
        assert_rows(
            search_corpus(corpus, query_text).select("account_id", "id", "score"),
            expected,
        )


def test_batch_search_supports_more_required_clauses_than_bigint_bits(
    spark, random_mail, random_index
):
    query_texts = [
        " ".join(["+a"] * count + ["+subject:b", "c", "-subject:c"])
        for count in (61, 62, 63, 64, 4000)
    ]
    searches = [
        (search_id, 0, query_text) for search_id, query_text in enumerate(query_texts)
    ]
    expected = [
        (search_id, *key, score)
        for search_id, query_text in enumerate(query_texts)
        for key, score in random_mail.account(0).scores(parse(query_text)).items()
    ]
    prepared = prepare_searches(
        spark.createDataFrame(
            searches, "search_id bigint, account_id bigint, query_text string"
        )
    )
    assert expected
    assert prepared.depth == 3
    assert_rows(find_batch_hits(random_index, prepared), expected)


def test_negation_deep_nesting_and_large_slop_return_expected_hits(spark, tmp_path):
    bodies = {"A": "a", "B": "b", "AB": "a b", "C": "c", "FAR": "a " + "x " * 100 + "c"}
    nested_query = "a"
    for level in range(50):
        nested_query = (
            f"(c OR {nested_query})" if level % 2 else f"(NOT b AND {nested_query})"
        )
    expected = {
        "a OR NOT b": "A AB C FAR",
        "a AND (NOT b)": "A FAR",
        "a NOT b": "A FAR",
        "a (-b -c)": "A",
        "* AND (NOT a OR NOT b)": "A B C FAR",
        "a AND NOT (NOT b)": "AB",
        '"a c"~99': "",
        '"a c"~100': "FAR",
        '"c a"~99999999999999': "FAR",
        nested_query: "A C FAR",
    }
    mail = {
        "emails": [email(key) for key in bodies],
        "blobs": [blob(f"B{key}", body) for key, body in bodies.items()],
    }
    index = index_mail(
        *read_archived_mail(spark, write_landing(tmp_path / "landing", **mail)),
        str(tmp_path / "index"),
    )
    expected_hits = [
        (query_no, key)
        for query_no, keys in enumerate(expected.values(), start=1)
        for key in keys.split()
    ]
    assert_rows(
        search_corpus_batch(index, list(expected)).select("query_no", "id"),
        expected_hits,
    )

    searches = [
        (search_id, 1, query_text)
        for search_id, query_text in enumerate(
            ["(" * 5000 + "b" + ")" * 5000, *expected]
        )
    ]
    prepared = prepare_searches(
        spark.createDataFrame(
            searches, "search_id bigint, account_id bigint, query_text string"
        )
    )
    assert_rows(
        find_batch_hits(index, prepared).select("search_id", "id"),
        [(0, "AB"), (0, "B"), *expected_hits],
    )


def test_scores_match_hand_computed_values(spark, tmp_path):
    texts = {
        "A": ("red fox", "fox runs fast"),
        "B": ("blue", "fox fox jumps high"),
        "C": (None, "no match"),
    }
    landing_dir = write_landing(
        tmp_path,
        emails=[email(key, subject=subject) for key, (subject, _) in texts.items()],
        blobs=[blob(f"B{key}", body) for key, (_, body) in texts.items()],
    )
    hits_df = search_corpus(Scan(*read_archived_mail(spark, landing_dir)), "fox")
    assert dict(rows(hits_df.select("id", "score"))) == pytest.approx(
        {"A": 1.166076, "B": 0.590862}, abs=1e-6
    )


def test_index_covers_body_and_record_fields_but_not_raw_headers(spark, tmp_path):
    record = email(
        "7",
        None,
        subject="Short note",
        to_addrs=[address("", "Ann Lee"), address("", "Bo Chan")],
    )
    content = b'Resent-From: ann@mail.example\nSubject: Greetings\n\nJust a line: hello.\nOnce more, "Hello".\n'
    landing_dir = write_landing(
        tmp_path / "landing", emails=[record], blobs=[blob("B7", content)]
    )
    index_mail(*read_archived_mail(spark, landing_dir), str(tmp_path / "index"))
    index = open_index(spark, str(tmp_path / "index"))

    hits_df = search(index, "Hello", limit=10, fields=["id", "blob_id", "subject"])
    assert rows(hits_df.drop("score")) == [(1, 1, "7", "B7", "Short note")]
    assert collect_column(search(index, 'to_name:"bo chan"'), "id") == ["7"]
    for query in ("Goodbye", "Greetings", 'to_name:"lee bo"', "bcc:ann", "?!"):
        assert not rows(search(index, query)), query
    assert not {"cc_name", "cc_email", "bcc", "body"} & set(index.documents.columns)


@pytest.mark.parametrize(
    ("options", "reason"),
    [({"limit": 0}, "bad_limit"), ({"fields": ["body"]}, "bad_output")],
)
def test_rejects_invalid_options(random_index, options, reason):
    with pytest.raises(QueryError) as exc_info:
        search(random_index, "a", **options)
    assert exc_info.value.reason == reason
