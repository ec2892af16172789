"""Suggest a user-created folder for new mail, based on how the user filed earlier mail.

Within an account, each feature votes for the folder it is most strongly associated with. Scoring therefore joins one
model row per feature, regardless of the number of folders, and picks the folder with the highest total weight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    expr,
    min_by,
    rint,
    struct,
)

from mailcellar.functions.records import members
from mailcellar.operators.skew import lookup_join
from mailcellar.schemas import EMAIL_KEY
from mailcellar.sources.scratch import materialize

_FEATURE_KEY = ["account_id", "feature"]
_FOLDER_KEY = ["account_id", "mailbox_id"]

# Added to every email. It counts the training examples and casts a zero-weight vote for the most common folder.
_BIAS_FEATURE = -1

# Added to each feature's email count to downweight rare features.
_SMOOTHING = 2


def with_filed_mailbox(emails: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Add ``filed_mailbox``: the lowest id among the email's mailboxes that have no role, if any."""
    user_folders = mailboxes.filter("role IS NULL").selectExpr(
        "account_id", "id AS mailbox_id"
    )
    memberships = emails.select(
        *EMAIL_KEY, explode(members("mailbox_ids")).alias("mailbox_id")
    )
    in_user_folder = lookup_join(memberships, user_folders, _FOLDER_KEY, "left_semi")
    labels = in_user_folder.groupBy(*EMAIL_KEY).agg(
        F.min("mailbox_id").alias("filed_mailbox")
    )
    return emails.join(labels, EMAIL_KEY, "left")


def train_filing_model(examples: DataFrame) -> DataFrame:
    """Learn a ``mailbox_id`` and ``weight`` per account and feature from rows with ``features`` and a ``filed_mailbox``.

    The weight increases with the amount by which P(folder | feature) exceeds the prior P(folder).
    """
    labelled = examples.filter("filed_mailbox IS NOT NULL")
    occurrences = labelled.select(
        "account_id", col("filed_mailbox").alias("mailbox_id"), _explode_features()
    )
    counts = materialize(
        occurrences.groupBy(*_FEATURE_KEY, "mailbox_id").agg(
            count("*").alias("n_emails")
        )
    )
    totals = counts.groupBy(*_FEATURE_KEY).agg(
        F.sum("n_emails").alias("n_with_feature")
    )
    shares = lookup_join(counts, totals, _FEATURE_KEY).withColumn(
        "share", expr("n_emails / n_with_feature")
    )
    priors = shares.filter(col("feature") == _BIAS_FEATURE).selectExpr(
        *_FOLDER_KEY, "share AS usual_share"
    )

    association = expr(
        f"(share - usual_share) * n_with_feature / (n_with_feature + {_SMOOTHING})"
    )
    with_priors = lookup_join(shares, priors, _FOLDER_KEY)
    return with_priors.groupBy(*_FEATURE_KEY).agg(
        min_by(
            "mailbox_id", struct(-association, -col("n_emails"), "mailbox_id")
        ).alias("mailbox_id"),
        F.pow(F.max(association), 2).alias("weight"),
    )


def suggest_folders(emails: DataFrame, model: DataFrame) -> DataFrame:
    """Replace each email's ``features`` with a ``suggested_mailbox``. Accounts missing from the model are dropped."""
    passthrough_columns = emails.drop("features").columns
    votes = lookup_join(
        emails.select(*passthrough_columns, _explode_features()), model, _FEATURE_KEY
    )
    scores = votes.groupBy(*passthrough_columns, "mailbox_id").agg(
        F.sum("weight").alias("weight")
    )
    sort_key = struct(-rint(col("weight") * 1e9), "mailbox_id")
    return scores.groupBy(*passthrough_columns).agg(
        min_by("mailbox_id", sort_key).alias("suggested_mailbox")
    )


def _explode_features() -> Column:
    return explode(array_append("features", _BIAS_FEATURE)).alias("feature")
