"""Check that postings are replicated only for the lookup types used by at least one search."""

import pytest

from mailcellar.search.batch import keyed_postings
from mailcellar.search.spans import prepare_searches
from tests.compare import collect_column


@pytest.mark.parametrize(
    ("query_text", "keys"),
    [
        ("invoice", ["invoice"]),
        ('"late invo"*', ["2:in", "invoice"]),
        ("subject:[ia TO iz]", ["1:i", "invoice"]),
        ("subject:[a TO k]", ["0:105", "invoice"]),
    ],
)
def test_postings_get_join_keys_only_for_lookup_types_in_use(spark, query_text, keys):
    searches_df = spark.createDataFrame(
        [(1, 1, query_text)], "search_id bigint, account_id bigint, query_text string"
    )
    postings_df = spark.createDataFrame(
        [("subject", "invoice")], "field string, term string"
    )

    assert (
        sorted(
            collect_column(
                keyed_postings(postings_df, prepare_searches(searches_df)), "key"
            )
        )
        == keys
    )
