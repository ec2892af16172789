"""Example searches for each query type over the landing zone, and batch processing of user search requests.

Search is case-insensitive, and hits are scored with BM25 using per-account statistics. A single search scans the
emails directly, which is far cheaper than indexing them. An ``Index`` returns the same results as a ``Scan``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from mailcellar.functions.records import has_keyword
from mailcellar.functions.times import midnight
from mailcellar.operators.fetching import get_last_fetched
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.versions import current_mailboxes, first_versions
from mailcellar.parallel import run_concurrently
from mailcellar.plans.inputs import read_archived_mail
from mailcellar.schemas import EMAIL_KEY
from mailcellar.search import requests, results, spelling
from mailcellar.search.corpus import Scan
from mailcellar.search.documents import documents, filter_emails_with_blob
from mailcellar.search.index import index_mail, build_partial_index
from mailcellar.search.query import TermRange, TermSet, Text
from mailcellar.search.searcher import (
    DEFAULT_LIMIT,
    DEFAULT_RESULT_FIELDS,
    RESULT_FIELDS,
    search_corpus,
    search_corpus_batch,
    search,
)
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.scratch import materialize, resolve_output_folder, save

_SCORED = (*EMAIL_KEY, "score")
_COUNTED = (*EMAIL_KEY, "n_matches", "score")
_RANKED = (*EMAIL_KEY, "rank", "blob_id", "subject", "score")

_FIELD_SEARCHES = (
    Text("Support", "from_name"),
    Text("team", "cc_name"),
    Text("refund", "subject"),
    Text("team", "bcc"),
)
_RANGE_SEARCHES = (
    TermRange("subject", "flight", "hotel", include_high=False),
    TermRange("subject", "flight", "hotel", include_low=False),
    TermRange("subject", "z"),
)
_SET_SEARCH = TermSet("subject", ("Refund", "receipt", "voucher", "refund"))
_NESTED_SEARCH = '(invoice OR receipt) AND ("payment due" OR from_name:billing^2) AND NOT subject:refund'


def search_top_k(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: str = "the overdue Invoice",
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Write the index to ``<output_dir>/index`` and query it for each account's top-ranked hits."""
    index = index_mail(
        *read_archived_mail(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir)}/index",
    )
    return search(index, query, limit, RESULT_FIELDS).select(*_RANKED)


def search_results(
    spark: SparkSession,
    data_dir: str,
    query: str = "hello",
    limit: int = 10,
    fields: Sequence[str] = DEFAULT_RESULT_FIELDS,
) -> DataFrame:
    """Return each account's first page of results for display: the rank and selected fields, without scores."""
    return search(_build_scan(spark, data_dir), query, limit, fields).drop("score")


def search_all_accounts(
    spark: SparkSession,
    data_dir: str,
    query: str = "contract deadline",
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the top hits across all accounts, scored as a single corpus so that scores are comparable."""
    return search(
        _build_scan(spark, data_dir), query, limit, RESULT_FIELDS, across_accounts=True
    ).select(*_RANKED)


def search_term(spark: SparkSession, data_dir: str, word: str = "Invoice") -> DataFrame:
    """Return emails whose subject or body contains a word. Only whole tokens match."""
    return search_corpus(_build_scan(spark, data_dir), Text(word)).select(*_SCORED)


def search_field(
    spark: SparkSession, data_dir: str, searches: Sequence[Text] = _FIELD_SEARCHES
) -> DataFrame:
    """Run independent single-field searches (e.g. on sender name) and label each hit with the field searched."""
    field = element_at(lit([query.field for query in searches]), col("query_no"))
    return search_corpus_batch(_build_scan(spark, data_dir), searches).select(
        field.alias("field"), *_SCORED
    )


def search_phrase(
    spark: SparkSession, data_dir: str, phrase: str = "payment due"
) -> DataFrame:
    """Return emails containing an exact phrase, with the number of matches."""
    return search_corpus(_build_scan(spark, data_dir), Text(phrase)).select(*_COUNTED)


def search_address(
    spark: SparkSession, data_dir: str, address: str = "team@lists.example"
) -> DataFrame:
    """Return emails with an address in To or Cc. It is matched as a phrase, which never spans two recipients."""
    return search_corpus(
        _build_scan(spark, data_dir), f'to_email:"{address}" cc_email:"{address}"'
    ).select(*_COUNTED)


def search_proximity(
    spark: SparkSession, data_dir: str, phrase: str = "payment due", slop: int = 2
) -> DataFrame:
    """Return emails matching a phrase within ``slop``. An intervening word costs 1 and a transposition costs 2."""
    return search_corpus(_build_scan(spark, data_dir), Text(phrase, slop=slop)).select(
        *_COUNTED
    )


def search_phrase_prefix(
    spark: SparkSession, data_dir: str, phrase: str = "project up"
) -> DataFrame:
    """Return emails matching a phrase whose last word is a prefix, for search-as-you-type."""
    return search_corpus(
        _build_scan(spark, data_dir), Text(phrase, prefix=True)
    ).select(*_COUNTED)


def search_any(
    spark: SparkSession, data_dir: str, query: str = "flight hotel CAFÉ"
) -> DataFrame:
    """Return emails containing any query term, with the number of terms matched. Matching is accent-sensitive."""
    return search_corpus(_build_scan(spark, data_dir), query).selectExpr(
        *EMAIL_KEY, "n_clauses AS n_terms", "score"
    )


def search_all(
    spark: SparkSession, data_dir: str, query: str = "+invoice +payment overdue"
) -> DataFrame:
    """Return emails containing all required (``+``) terms. Optional terms only add to the score."""
    return search_corpus(_build_scan(spark, data_dir), query).select(*_SCORED)


def search_exclude(
    spark: SparkSession, data_dir: str, query: str = "meeting -budget"
) -> DataFrame:
    """Return hits that contain no excluded (``-``) term. Queries with only exclusions are rejected."""
    return search_corpus(_build_scan(spark, data_dir), query).select(*_SCORED)


def search_range(
    spark: SparkSession, data_dir: str, ranges: Sequence[TermRange] = _RANGE_SEARCHES
) -> DataFrame:
    """Return the emails matching each lexicographic term range. Ranges are numbered from 1, and all hits score 1."""
    return search_corpus_batch(_build_scan(spark, data_dir), ranges).selectExpr(
        "query_no AS range_no", *_SCORED
    )


def search_term_set(
    spark: SparkSession, data_dir: str, terms: TermSet = _SET_SEARCH
) -> DataFrame:
    """Return emails where a field contains any term in a set. All hits score 1, so this filters without ranking."""
    return search_corpus(_build_scan(spark, data_dir), terms).select(*_SCORED)


def search_match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all searchable emails (those with a raw message) and their result fields."""
    return search_corpus(_build_scan(spark, data_dir), "*").select(
        "account_id", *RESULT_FIELDS, "score"
    )


def search_boost(
    spark: SparkSession,
    data_dir: str,
    query: str = "subject:invoice^2 payment refund^0.5",
) -> DataFrame:
    """Run a query with boosted (``^``) clauses. Boosts affect scores but not which emails match."""
    return search_corpus(_build_scan(spark, data_dir), query).select(*_SCORED)


def search_nested(
    spark: SparkSession, data_dir: str, query: str = _NESTED_SEARCH
) -> DataFrame:
    """Run a query that combines terms, phrases, fields, boosts and exclusions in nested groups."""
    return search_corpus(_build_scan(spark, data_dir), query).select(*_SCORED)


def search_in_mailbox(
    spark: SparkSession,
    data_dir: str,
    query: str = "invoice",
    role: str = "inbox",
    since: str = "2024-03-01",
    before: str = "2024-07-01",
) -> DataFrame:
    """Return unread hits, filtered by date range and mailbox role. The filters do not affect scores."""
    mailboxes = current_mailboxes(LandingZone(spark, data_dir).mailboxes).filter(
        col("role") == role
    )
    in_date_range = (col("received_at") >= midnight(since)) & (
        col("received_at") < midnight(before)
    )
    corpus = _build_scan(spark, data_dir, "received_at", "keywords", "mailbox_ids")
    unread_hits = search_corpus(corpus, query).filter(
        in_date_range & ~has_keyword("$seen")
    )
    return results.filter_by_mailboxes(unread_hits, mailboxes).select(
        *EMAIL_KEY, "received_at", "subject", "score"
    )


def search_facets(
    spark: SparkSession, data_dir: str, query: str = "invoice"
) -> DataFrame:
    """Count each account's hits by month, sender domain and mailbox, for faceted search."""
    return results.count_facets(
        search_corpus(
            _build_scan(spark, data_dir, "received_at", "from_addrs", "mailbox_ids"),
            query,
        )
    )


def search_snippets(
    spark: SparkSession, data_dir: str, word: str = "refund"
) -> DataFrame:
    """Return a preview snippet around the first occurrence of a word in each email body."""
    return results.build_snippets(*read_archived_mail(spark, data_dir), word)


def similar_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten emails most similar to each account's last fetched email, based on its significant terms."""
    emails, blobs = read_archived_mail(spark, data_dir)
    searchable_emails = materialize(
        filter_emails_with_blob(emails, blobs).select(*EMAIL_KEY, "blob_id", "subject")
    )
    source_emails = materialize(
        get_last_fetched(searchable_emails, LandingZone(spark, data_dir).fetch_requests)
    )
    terms = materialize(results.get_source_terms(source_emails, blobs))
    similar_docs = results.find_similar_documents(
        build_partial_index(searchable_emails, blobs, ["body"], terms), terms
    )
    return similar_docs.select(*EMAIL_KEY, "source_id", "rank", "score")


def suggest_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a "did you mean" correction for each out-of-vocabulary term in users' plain searches.

    Each suggestion is the account's most frequent term one edit away, returned with its hit count.
    """
    vocabulary = materialize(
        spelling.vocabulary(documents(*read_archived_mail(spark, data_dir)))
    )
    return spelling.suggest_corrections(
        LandingZone(spark, data_dir).search_requests, vocabulary
    )


def validate_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each search request against the flat syntax and report the first rejection reason, if any."""
    landing = LandingZone(spark, data_dir)
    validated_requests = requests.validate_requests(
        landing.search_requests, landing.accounts
    )
    return validated_requests.select("request_id", "status", "n_clauses")


def run_search_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all requests as one batch using the flat syntax, each with its own query, limit and result fields.

    Writes the ``index`` for search-enabled accounts, the ``statuses`` of all requests and the ranked
    ``results``, which are also returned. A rejected request does not affect the others.
    """
    landing = LandingZone(spark, data_dir)
    return _answer_and_save(
        landing,
        requests.validate_requests(landing.search_requests, landing.accounts),
        output_dir,
    )


def run_nested_search_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all requests using the full syntax, which adds AND, OR, NOT, groups, ranges, sets and match-all.

    Writes and returns the same tables as ``run_search_requests``.
    """
    landing = LandingZone(spark, data_dir)
    return _answer_and_save(
        landing,
        requests.validate_nested_requests(landing.search_requests, landing.accounts),
        output_dir,
    )


def answer_nested_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the advanced search requests, which use deep nesting, negated groups and limits in the thousands.

    Writes and returns the same tables as ``run_search_requests``.
    """
    landing = LandingZone(spark, data_dir)
    return _answer_and_save(
        landing,
        requests.validate_nested_requests(landing.nested_requests, landing.accounts),
        output_dir,
    )


def _answer_and_save(
    landing: LandingZone, statuses: DataFrame, output_dir: str | None
) -> DataFrame:
    spark = landing.spark
    folder = resolve_output_folder(landing.spark, output_dir)
    searchable_emails = lookup_join(
        landing.emails,
        landing.accounts.filter("search_enabled"),
        ["account_id"],
        "left_semi",
    )
    index, validated_requests = run_concurrently(
        spark,
        lambda: index_mail(
            first_versions(searchable_emails), landing.blobs, f"{folder}/index"
        ),
        lambda: save(statuses, f"{folder}/statuses"),
    )
    return save(
        requests.answer_requests(index, validated_requests), f"{folder}/results"
    )


def _build_scan(spark: SparkSession, data_dir: str, *kept_columns: str) -> Scan:
    return Scan(*read_archived_mail(spark, data_dir), kept_columns)
