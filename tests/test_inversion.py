"""Test that postings match the search tokenizer's terms and that each task emits them in index order."""

import sys
import unicodedata

from pyspark.sql.functions import explode, expr

from mailcellar.search.documents import postings, tokens
from mailcellar.search.index import POSTINGS
from tests.compare import rows
from tests.probes import executed_plan

DOCUMENT_SCHEMA = "account_id bigint, id string, subject string, body string"
FIELDS = ["subject", "body"]


def test_postings_are_in_index_order_within_partition(spark):
    documents = [
        (2, "b", "Zebra apple", "pear apple"),
        (1, "z", "pear", "Apple zebra apple"),
        (1, "a", "zebra pear", "fig"),
    ]
    postings_df = postings(
        spark.createDataFrame(documents, DOCUMENT_SCHEMA).coalesce(1), FIELDS
    )

    keys = [tuple(row) for row in postings_df.select(*POSTINGS.order).collect()]

    assert len(keys) == 10 and keys == sorted(keys)
    assert "regexp_extract_all" not in executed_plan(postings_df)


def test_postings_match_tokens_for_every_character(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code_point))[0] != "C"
    ]
    characters += map(chr, range(32))
    texts = [
        " ".join(f"A{char}Σ" for char in characters[start::20]) for start in range(20)
    ]
    texts += [
        "",
        "...",
        "x" * 39 + " " + "X" * 40 + " y",
        "İ" * 19 + "’" + "é" * 20 + " É é",
        "ΟΔΟΣ οδος",
    ]
    docs_df = spark.createDataFrame(
        [(None, str(i), None, text) for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    # Use a synthetic byte sequence that is not valid UTF-8.
    docs_df = docs_df.withColumn("subject", expr("string(x'41FF42C320E28243')"))

    positions_df = postings(docs_df, FIELDS).select(
        "id", "field", explode("positions"), "term"
    )

    assert sorted(rows(positions_df)) == sorted(
        rows(tokens(docs_df, FIELDS).drop("account_id"))
    )


def test_texts_without_terms_have_no_postings(spark):
    assert not postings(
        spark.createDataFrame([(1, "a", "?!", "x" * 40)], DOCUMENT_SCHEMA), FIELDS
    ).collect()
