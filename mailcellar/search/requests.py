"""Validate tables of user search requests and execute the valid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_remove,
    coalesce,
    col,
    explode,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    trim,
    when,
)

from mailcellar.functions.per_row import apply_scalar_udf
from mailcellar.functions.scoring import score_desc
from mailcellar.operators.ranking import get_window_group_limit_threshold, top_per_group
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.totals import union_by_name
from mailcellar.search.batch import find_batch_hits
from mailcellar.search.corpus import Index
from mailcellar.search.query import FIELDS, QueryError
from mailcellar.search.searcher import (
    DEFAULT_LIMIT,
    DEFAULT_RESULT_FIELDS,
    RESULT_FIELDS,
)
from mailcellar.search.spans import prepare_searches
from mailcellar.search.syntax import FIELD, WEIGHT, WORD, parse

SEARCH_KEY = ["account_id", "query_text"]

# Each match is anchored to the end of the previous one, so a query uses the flat syntax if only spaces remain.
_NEXT_CLAUSE = rf'\G *([+-]?)(?:({FIELD}):)?(?:"[^"]*"(?:\*|~[0-9])?|{WORD})(?:\^{WEIGHT})?(?= |\z)'


def is_plain(query_text: str = "query_text") -> Column:
    """Return whether the query contains only letters, numbers and spaces."""
    return col(query_text).rlike(r"\A[\p{L}\p{N} ]*\z")


def validate_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``status`` and ``n_clauses``, validating against the flat syntax: words and phrases with optional +/-."""
    signs, fields = (
        regexp_extract_all("query_text", lit(_NEXT_CLAUSE), group) for group in (1, 2)
    )
    is_flat = (trim("query_text") != "") & (
        trim(regexp_replace("query_text", _NEXT_CLAUSE, "")) == ""
    )
    syntax_error = (
        when(~is_flat, "unsupported")
        .when(size(array_except(fields, lit(["", *FIELDS]))) > 0, "unknown_field")
        .when(size(array_remove(signs, "-")) == 0, "only_exclusions")
    )
    return _with_status(requests, accounts, syntax_error).withColumn(
        "n_clauses", when(is_flat, size(signs))
    )


def validate_nested_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``status``, validating against the full query syntax."""
    return _with_status(
        requests, accounts, apply_scalar_udf(_syntax_fault, "string", "query_text")
    )


def deduplicate_searches(requests: DataFrame, *aggregations: Column) -> DataFrame:
    """Deduplicate requests by account and query text, using the lowest ``request_id`` as ``search_id``."""
    return requests.groupBy(*SEARCH_KEY).agg(
        F.min("request_id").alias("search_id"), *aggregations
    )


def answer_requests(index: Index, validated_requests: DataFrame) -> DataFrame:
    """Return ranked hits for each request whose ``status`` is ``ok``, applying its limit and result fields."""
    requests = validated_requests.filter("status = 'ok'").select(
        "request_id",
        *SEARCH_KEY,
        coalesce("result_limit", lit(DEFAULT_LIMIT)).alias("result_limit"),
        coalesce("result_fields", lit(list(DEFAULT_RESULT_FIELDS))).alias(
            "result_fields"
        ),
    )
    searches = deduplicate_searches(requests, F.max("result_limit").alias("longest"))

    # Above the window group limit threshold, all hits must be shuffled and ranked, so run those searches separately.
    is_large = col("longest") > get_window_group_limit_threshold(requests.sparkSession)
    limits = requests.selectExpr("result_limit AS longest").groupBy(is_large).max(
        "longest"
    ).collect() or [(False, 1)]
    top_hits = union_by_name(
        *(
            _get_top_hits(index, searches.filter(is_large == flag), limit)
            for flag, limit in limits
        )
    )

    # Requests for the same search can have very different limits. Bucket ranks into tiers (1, 2-3, 4-7, ...) and
    # join each request only to the tiers up to its limit, so it matches at most twice the requested number of hits.
    request_tiers = lookup_join(requests, searches, SEARCH_KEY).drop(*SEARCH_KEY)
    request_tiers = request_tiers.withColumn(
        "tier", explode(sequence(lit(1), length(F.bin("result_limit"))))
    )
    request_hits = top_hits.withColumn("tier", length(F.bin("rank"))).join(
        request_tiers, ["search_id", "tier"]
    )
    result_cols = [
        when(array_contains("result_fields", name), col(name)).alias(name)
        for name in RESULT_FIELDS
    ]
    results = index.with_stored_fields(request_hits.filter("rank <= result_limit"))
    return results.select("request_id", "rank", "account_id", *result_cols, "score")


def _get_top_hits(index: Index, searches: DataFrame, limit: int) -> DataFrame:
    hits = find_batch_hits(
        index, prepare_searches(searches.select("search_id", *SEARCH_KEY))
    )
    return top_per_group(hits, ["search_id"], [score_desc(), "id"], limit)


def _syntax_fault(query_text: str) -> str | None:
    try:
        parse(query_text)
    except QueryError as error:
        return error.reason
    return None


def _with_status(
    requests: DataFrame, accounts: DataFrame, syntax_error: Column
) -> DataFrame:
    fallback_status = (
        when(col("result_limit") < 1, "bad_limit")
        .when(
            size(array_except("result_fields", lit(list(RESULT_FIELDS)))) > 0,
            "bad_output",
        )
        .when(col("search_enabled"), "ok")
        .otherwise("disabled")
    )
    joined = lookup_join(
        requests,
        accounts.select("account_id", "search_enabled"),
        ["account_id"],
        "left",
    )
    return joined.select(
        *requests.columns, coalesce(syntax_error, fallback_status).alias("status")
    )
