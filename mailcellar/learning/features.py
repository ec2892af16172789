"""Feature extraction for the mail models. Uses the subject, body and addresses, but never keywords or mailboxes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, concat, lit, pmod, transform

from mailcellar.functions.records import distinct_addresses, sender_domain
from mailcellar.functions.text import SUBJECT_AND_BODY, tokenize_without_gaps
from mailcellar.schemas import EMAIL_KEY

N_FEATURES = 1 << 20


def featurize(
    docs: DataFrame, *passthrough_columns: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Return each document's distinct ``features``, hashed into ``n_features`` buckets to bound the model size.

    Hash collisions merge features, so increase ``n_features`` for a large vocabulary. Training and inference must
    use the same value.
    """
    tokens = concat(
        tokenize_without_gaps(SUBJECT_AND_BODY),
        _add_prefix("from:", distinct_addresses("from_addrs")),
        _add_prefix("to:", distinct_addresses("to_addrs", "cc_addrs")),
        _add_prefix("domain:", array(sender_domain())),
    )
    indices = transform(tokens, lambda token: pmod(F.hash(token), lit(n_features)))
    return docs.select(
        *EMAIL_KEY, *passthrough_columns, array_distinct(indices).alias("features")
    )


def _add_prefix(prefix: str, values: Column) -> Column:
    return transform(values, lambda value: concat(lit(prefix), value))
