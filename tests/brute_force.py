"""Brute-force reference for documents, tokenization and scoring. Shares only the query classes with the library."""

import email
import math
import unicodedata
from collections import Counter, defaultdict
from functools import cached_property
from itertools import groupby

import pyarrow.parquet as pq

from mailcellar.search.query import FIELDS, Boost, MatchAll, Group, TermRange, TermSet


def parse_message(content):
    """Parse the message with the standard library. Return ``None`` if the content is not an email."""
    message = email.message_from_bytes(content)
    return message if message.keys() or content.startswith((b"\n", b"\r\n")) else None


def leaf_parts(part):
    if part is None or part.get_content_maintype() == "message":
        return []
    if part.get_content_maintype() == "multipart":
        return (
            [leaf for child in part.get_payload() for leaf in leaf_parts(child)]
            if part.is_multipart()
            else []
        )
    return [part]


def extract_body(content):
    text_by_type = {}
    for part in leaf_parts(parse_message(content)):
        if part.get_content_disposition() != "attachment":
            try:
                text = part.get_payload(decode=True).decode(
                    part.get_content_charset("utf-8"), "replace"
                )
            except LookupError:
                text = part.get_payload(decode=True).decode("utf-8", "replace")
            text_by_type.setdefault(part.get_content_type(), text)
    if "text/html" in text_by_type or "text/plain" not in text_by_type:
        return text_by_type.get("text/html", "")
    escaped = text_by_type["text/plain"].translate(
        {ord("\r"): None, ord("<"): "&lt;", ord("\n"): "<br/>"}
    )
    return f"<html><body>{escaped}</body></html>"


def tokens(*values):
    """Tokenize a field's values into a position-to-token mapping, dropping tokens of 40 bytes or more."""
    tokens_by_position, position = {}, 0
    for value in values:
        for is_token, characters in groupby(
            value, lambda character: unicodedata.category(character)[0] in "LN"
        ):
            text = "".join(characters)
            if is_token and len(text.encode()) < 40:
                tokens_by_position[position] = text.lower()
            position += is_token
        position += 1
    return tokens_by_position


def members(flags):
    return sorted(key for key, value in flags or [] if value)


def normalize_addresses(*address_lists):
    normalized = {
        (addr["email"] or "").strip(" ").lower()
        for addrs in address_lists
        for addr in addrs or []
        if addr
    }
    return normalized - {""}


def rank_top_scores(scores, limit):
    """Return ``(rank, key, score)`` for the top ``limit`` scores."""
    top_keys = sorted(scores, key=lambda key: (-round(scores[key], 6), key))[:limit]
    return [(rank, key, scores[key]) for rank, key in enumerate(top_keys, start=1)]


class Document:
    def __init__(self, record, content):
        self.record = record
        self.content = content
        self.key = (record["account_id"], record["id"])
        self.values = {
            name: [record[name] or ""] for name in ("id", "blob_id", "subject")
        }
        for header in ("from", "to", "cc"):
            for part in ("name", "email"):
                self.values[f"{header}_{part}"] = [
                    addr and addr[part] or ""
                    for addr in record[f"{header}_addrs"] or []
                ]
        self.values |= {"bcc": [], "body": [extract_body(content)]}
        self.tokens = {field: tokens(*self.values[field]) for field in FIELDS}
        self.counts = {field: Counter(self.tokens[field].values()) for field in FIELDS}

    def phrase_count(self, field, phrase, slop, is_prefix):
        """Count the field's matches for ``phrase``, a list of ``(position, term)`` pairs."""

        def matches_at(position, index, remaining_slop):
            term = self.tokens[field].get(position, "")
            is_last = index == len(phrase) - 1
            if not (
                term.startswith(phrase[index][1])
                if is_prefix and is_last
                else term == phrase[index][1]
            ):
                return False
            gap = 0 if is_last else phrase[index + 1][0] - phrase[index][0]
            offsets = range(-remaining_slop, remaining_slop + 1)
            return is_last or any(
                matches_at(
                    position + gap + offset, index + 1, remaining_slop - abs(offset)
                )
                for offset in offsets
            )

        return sum(
            matches_at(position, 0, slop)
            for position, term in self.tokens[field].items()
            if term == phrase[0][1]
        )


class Collection:
    """A corpus of documents that share BM25 statistics."""

    def __init__(self, documents):
        self.documents = documents
        self.df = {
            field: Counter(term for doc in documents for term in doc.counts[field])
            for field in FIELDS
        }
        self.n_tokens = {
            field: sum(len(doc.tokens[field]) for doc in documents) for field in FIELDS
        }

    def idf(self, field, term):
        doc_freq = self.df[field][term]
        return math.log(1 + (len(self.documents) - doc_freq + 0.5) / (doc_freq + 0.5))

    def term_score(self, doc, field, idf, tf):
        relative_length = len(doc.tokens[field]) / (
            self.n_tokens[field] / len(self.documents)
        )
        return idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))

    def occurrences(self, query):
        """Yield ``(document, field, count, idf)`` for each document field that matches a ``Text`` query."""
        phrase = list(tokens(query.text).items())
        is_prefix = query.prefix and len(phrase) > 1
        for field in [query.field] if query.field else ["subject", "body"]:
            idf = sum(
                self.idf(field, term) for _, term in phrase[: -1 if is_prefix else None]
            )
            for doc in self.documents:
                if phrase and phrase[0][1] in doc.counts[field]:
                    if count := doc.phrase_count(field, phrase, query.slop, is_prefix):
                        yield doc, field, count, idf

    def scores(self, query):
        if isinstance(query, Boost):
            return {
                key: score * query.weight
                for key, score in self.scores(query.query).items()
            }
        if isinstance(query, Group):
            must, should, must_not = (
                [*map(self.scores, part)]
                for part in (query.must, query.should, query.must_not)
            )
            matches = (
                set.intersection(*map(set, must)) if must else set().union(*should)
            )
            return {
                key: sum(clause.get(key, 0.0) for clause in must + should)
                for key in matches.difference(*must_not)
            }
        if isinstance(query, MatchAll):
            return {doc.key: 1.0 for doc in self.documents}
        if isinstance(query, (TermRange, TermSet)):
            return {
                doc.key: 1.0
                for doc in self.documents
                if any(_term_in_range(query, t) for t in doc.counts[query.field])
            }
        totals = defaultdict(float)
        for doc, field, count, idf in self.occurrences(query):
            totals[doc.key] += self.term_score(doc, field, idf, count)
        return dict(totals)


def _term_in_range(query, term):
    if isinstance(query, TermSet):
        return term in {member.lower() for member in query.members}
    meets_lower_bound = (
        query.low is None
        or term > query.low.lower()
        or query.include_low
        and term == query.low.lower()
    )
    meets_upper_bound = (
        query.high is None
        or term < query.high.lower()
        or query.include_high
        and term == query.high.lower()
    )
    return meets_lower_bound and meets_upper_bound


class InMemoryMail:
    """An in-memory view of a landing folder."""

    def __init__(self, folder):
        self.folder = folder

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def blobs(self):
        return {
            (row["account_id"], row["blob_id"]): row["content"]
            for row in self.table("blobs")
        }

    @cached_property
    def emails(self):
        newest_first = sorted(self.table("emails"), key=lambda row: -row["record_no"])
        return {
            (row["account_id"], row["id"]): row
            for row in newest_first
            if row["id"] and row["blob_id"]
        }

    @cached_property
    def mailboxes(self):
        oldest_first = sorted(self.table("mailboxes"), key=lambda row: row["record_no"])
        return {(row["account_id"], row["id"]): row for row in oldest_first}

    @cached_property
    def documents(self):
        contents = {
            key: self.blobs.get((key[0], row["blob_id"]))
            for key, row in self.emails.items()
        }
        return {
            key: Document(self.emails[key], content)
            for key, content in contents.items()
            if content is not None
        }

    @cached_property
    def accounts(self):
        """Map each account that has documents to its ``Collection``."""
        docs_by_account = defaultdict(list)
        for (account_id, _), doc in self.documents.items():
            docs_by_account[account_id].append(doc)
        return {
            account_id: Collection(docs) for account_id, docs in docs_by_account.items()
        }

    def account(self, account_id):
        return self.accounts.get(account_id, Collection([]))

    def scores(self, query):
        return {
            key: score
            for collection in self.accounts.values()
            for key, score in collection.scores(query).items()
        }
