"""Test each indexing stage, from raw messages to the search index, against brute-force results."""

import hashlib
from collections import Counter, defaultdict

from mailcellar.plans import indexing, streams
from mailcellar.search.query import FIELDS, Text
from tests import brute_force
from tests.builders import utc_datetime
from tests.compare import assert_rows


def vocabulary(mail, fields=FIELDS):
    """Yield (account_id, collection, field, term, occurrence count) for each account, field and term."""
    for account_id, collection in mail.accounts.items():
        for field in fields:
            term_counts = Counter(
                term
                for doc in collection.documents
                for term in doc.tokens[field].values()
            )
            yield from (
                (account_id, collection, field, term, count)
                for term, count in term_counts.items()
            )


def test_bodies(spark, data_dir, mail):
    expected = [
        (*key, brute_force.extract_body(content)) for key, content in mail.blobs.items()
    ]
    assert_rows(indexing.extract_body(spark, data_dir), expected)


def test_attachments(spark, data_dir, mail):
    expected = []
    for key, content in mail.blobs.items():
        parts = brute_force.leaf_parts(brute_force.parse_message(content))
        for attachment_no, part in enumerate(
            (part for part in parts if part.get_content_disposition() == "attachment"),
            1,
        ):
            payload = part.get_payload(decode=True)
            metadata = (
                part.get_content_type(),
                part.get_filename(),
                len(payload),
                hashlib.md5(payload).hexdigest(),
            )
            expected.append((*key, attachment_no, *metadata))
    assert expected
    assert_rows(indexing.attachment_inventory(spark, data_dir), expected)


def test_documents(spark, data_dir, mail):
    expected = [
        (key[0], *("|".join(doc.values[field]) for field in FIELDS))
        for key, doc in mail.documents.items()
    ]
    assert_rows(indexing.search_documents(spark, data_dir), expected)


def test_tokens(spark, data_dir, mail):
    expected = [
        (*key, field, position, term)
        for key, doc in mail.documents.items()
        for field in FIELDS
        for position, term in doc.tokens[field].items()
    ]
    assert_rows(indexing.tokenize_fields(spark, data_dir), expected)


def test_postings(spark, data_dir, mail):
    positions_by_posting = defaultdict(list)
    for (account_id, email_id), doc in mail.documents.items():
        for field in FIELDS:
            for position, term in doc.tokens[field].items():
                positions_by_posting[
                    account_id, field, term, email_id, len(doc.tokens[field])
                ].append(str(position))
    expected = [
        (*key, len(positions), ",".join(positions), field_len)
        for (*key, field_len), positions in positions_by_posting.items()
    ]
    assert_rows(indexing.build_postings(spark, data_dir), expected)


def test_term_statistics(spark, data_dir, mail):
    expected = []
    for account_id, collection, field, term, count in vocabulary(mail):
        n_docs = len(collection.documents)
        doc_freq = collection.df[field][term]
        avg_len = collection.n_tokens[field] / n_docs
        expected.append(
            (
                account_id,
                field,
                term,
                doc_freq,
                count,
                n_docs,
                avg_len,
                collection.idf(field, term),
            )
        )
    assert_rows(indexing.index_statistics(spark, data_dir), expected)


def test_persisted_index(spark, data_dir, mail):
    expected = [
        (
            account_id,
            field,
            n_docs,
            n_tokens,
            len(collection.df[field]),
            collection.df[field].total(),
            n_tokens / n_docs,
        )
        for account_id, collection in mail.accounts.items()
        for n_docs in [len(collection.documents)]
        for field, n_tokens in collection.n_tokens.items()
    ]
    assert_rows(indexing.build_search_index(spark, data_dir), expected)


def test_incremental_index_scores_match_full_build(spark, data_dir, mail):
    blob_landed_at = {
        (row["account_id"], row["blob_id"]): row["landed_at"]
        for row in mail.table("blobs")
    }
    scores = mail.scores(Text("invoice"))
    expected = []
    for key, doc in mail.documents.items():
        complete_at = max(
            doc.record["landed_at"], blob_landed_at[key[0], doc.record["blob_id"]]
        )
        batch_no = 1 if complete_at < utc_datetime("2024-04-01") else 2
        expected.append(
            (*key, batch_no, sum(map(len, doc.tokens.values())), scores.get(key))
        )
    assert_rows(indexing.incremental_index(spark, data_dir), expected)


def test_streaming_index_matches_full_build(spark, data_dir, mail):
    expected = [
        (
            account_id,
            field,
            term,
            collection.df[field][term],
            count,
            len(collection.documents),
        )
        for account_id, collection, field, term, count in vocabulary(
            mail, ["subject", "body"]
        )
    ]
    assert_rows(streams.stream_search_index(spark, data_dir), expected)
