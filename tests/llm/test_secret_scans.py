"""Tests comparing secret scans with a regex reference. All names, keys and passwords here are fake."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from mailcellar.llm import secret_scans
from mailcellar.llm.plans import document_secrets
from mailcellar.llm.secret_scans import scan_secrets
from tests.compare import assert_rows, rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"
ACCESS = "AKIA" + "MADEUP12" * 2
OPAQUE = "madeUpKey0" * 4
HEX = "0123456789abcdef" * 2

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_RULES = {
    "assign": (f"(?ai){ASSIGNMENT_PATTERN}", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

LINK_CASES = {
    f"the key is {OPAQUE}": [],
    "user=ann host=db.example": [],
    "pwd=x1!": [],
    f"see https://www.example.org/page and {OPAQUE}": [],
    f"user={OPAQUE}": [],
    f"{ACCESS} {OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    f"{ACCESS} internationalizationalism": [("access", ACCESS)],
    f"{ACCESS}\n \r\n{OPAQUE}": [("access", ACCESS)],
    f"{ACCESS}{' ' * 200}{OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    f"{ACCESS}{' ' * 201}{OPAQUE}": [("access", ACCESS)],
    "[one]\nuser = ann\n[two]\npwd = x1!": [],
    "😀 Server=db;Uid=ann;Pwd=x1!;": [
        ("host", "Server=db"),
        ("user", "Uid=ann"),
        ("password", "Pwd=x1!"),
    ],
    "login: ann\npassword: madeup1": [
        ("user", "login: ann"),
        ("assign", "password: madeup1"),
    ],
    "login: ann\npassword: abc": [
        ("user", "login: ann"),
        ("password", "password: abc"),
    ],
    "postgres://ann:x1@db.example:5432/a": [
        ("userinfo", "//ann:x1@"),
        ("url_host", "db.example:5432"),
    ],
    f"curl https://api.example.org -H {OPAQUE}": [
        ("api", "https://api.example.org"),
        ("opaque", OPAQUE),
    ],
    f"redis://cache:6379 {HEX}": [("service", "redis://cache:6379"), ("hex", HEX)],
}


def expected_strong_matches_row(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            STRONG_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(STRONG_RULES))
    )
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def assert_job_matches_reference(spark, data_dir, documents):
    result_df = document_secrets(spark, data_dir)
    assert_rows(
        result_df.drop("spans"),
        [expected_strong_matches_row(*document) for document in documents],
    )
    for digest, spans in rows(result_df.select("base_sha256", "spans")):
        strong_spans = ",".join(
            span for span in spans.split(",") if span.partition(":")[0] in STRONG_RULES
        )
        assert hashlib.sha256(strong_spans.encode()).hexdigest() == digest


def scan_texts(spark, texts, **options):
    docs_df = spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA)
    return [row.spans for row in sorted(scan_secrets(docs_df, **options).collect())]


def test_job_finds_strong_matches_in_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    assert_job_matches_reference(
        spark, sample_dir, list(zip(*table.to_pydict().values()))
    )


def test_job_finds_strong_matches_in_edge_case_texts(spark, tmp_path):
    fragments = [
        *"=: \n\"'é😀",
        "token",
        "ToKeN",
        "toKen",
        "ſecret",
        "api_key",
        "abcde",
        "f",
        "AKIA",
        ACCESS,
        HEX,
        "user",
    ]
    fragments += ["token=", "secret : '", "to\u212aen="]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=token = abcdefgh",
        "token==abcde",
        f"secret={HEX}",
        HEX[:23],
        HEX[:24],
        ACCESS[:19],
    ]
    documents = [*enumerate(texts), (1, texts[1]), (None, ACCESS), (None, ACCESS)]
    docs_df = spark.createDataFrame(documents, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS content", "2 AS row_no", "3 AS spans"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_job_matches_reference(spark, str(tmp_path), documents)


def test_weak_matches_require_nearby_complementary_match(spark):
    for (text, expected), spans in zip(
        LINK_CASES.items(), scan_texts(spark, LINK_CASES), strict=True
    ):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans
        ] == expected, text


@pytest.mark.parametrize("reach", [1, 7, 40])
def test_interval_join_matches_pairwise_comparison(spark, reach):
    roles = {
        "uid=a": "identifier",
        ACCESS: "identifier",
        "pwd=b": "secret",
        HEX: "secret",
        "host=c": "endpoint",
    }
    rng = random.Random(reach)
    texts = []
    expected = []
    for _ in range(60):
        text, matches = "", []
        for word in rng.choices([*roles, "\n\n", "and"], k=25):
            if word in roles:
                matches.append(
                    (
                        len(text),
                        len(text) + len(word),
                        roles[word],
                        text.count("\n\n"),
                        word in (ACCESS, HEX),
                    )
                )
            text += word + " " * rng.choice([1, 2, reach, reach + 1])
        spans = []
        for start, end, role, scope, is_strong in matches:
            nearby_roles = {
                other[2]
                for other in matches
                if other[3] == scope and max(other[0] - end, start - other[1]) <= reach
            }
            linked_to = sorted(
                nearby_roles - {"secret"}
                if role == "secret"
                else nearby_roles & {"secret"}
            )
            spans += [(start, end, role, linked_to)] if is_strong or linked_to else []
        texts = [*texts, text]
        expected = [*expected, spans]
    actual = scan_texts(spark, texts, reach=reach)
    assert [
        [(span.start, span.end, span.role, span.linked_to) for span in spans]
        for spans in actual
    ] == expected


def test_long_texts_and_scopes_with_many_matches_are_fully_scanned(spark):
    dense_spans, long_spans, trailing_spans = scan_texts(
        spark, ["uid=é pwd=b " * 30_000, "a" * 2_000_000, "é " * 1_000_000 + ACCESS]
    )
    assert len(dense_spans) == 60_000 and dense_spans[-1].end == 12 * 30_000 - 1
    assert [
        (span.kind, span.start, span.end) for span in long_spans + trailing_spans
    ] == [
        ("hex", 0, 2_000_000),
        ("access", 2_000_000, 2_000_020),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not scan_texts(spark, [])


def test_plan_has_no_python_udfs_or_nested_loop_or_cartesian_joins(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(secret_scans, "materialize", lambda df: df)
    plan = (
        document_secrets(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan)
