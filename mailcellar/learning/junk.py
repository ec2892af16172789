"""A naive Bayes junk filter, trained in one pass on the labels from all users.

The model is a table of ``feature`` and ``weight``, the feature's log-likelihood ratio of junk to non-junk.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    explode_outer,
    log,
    sqrt,
    when,
    zeroifnull,
)

from mailcellar.functions.records import has_keyword
from mailcellar.operators.scans import MAX_BROADCAST_KEYS
from mailcellar.operators.totals import sums
from mailcellar.sources.scratch import materialize

# Class-neutral pseudocount added to every feature, which shrinks the weights of rare features towards zero.
_PRIOR_PSEUDOCOUNT = 10


def junk_label() -> Column:
    """Return 1 for mail marked as junk, 0 for mail marked as not junk, and null for neither or both."""
    junk = has_keyword("$junk")
    not_junk = has_keyword("$notjunk")
    return when(junk != not_junk, junk.cast("int"))


def train_junk_model(examples: DataFrame) -> DataFrame:
    """Train the model on rows with ``features`` and a ``label``. Unlabelled rows are ignored."""
    labelled = examples.filter("label IS NOT NULL")
    occurrences = labelled.selectExpr(
        "explode(features) AS feature", "label AS in_junk", "1 - label AS in_good"
    )
    counts = materialize(
        occurrences.groupBy("feature").agg(*sums("in_junk", "in_good"))
    )
    total_junk, total_good = (
        total + 1 for total in counts.agg(*sums("in_junk", "in_good")).first()
    )
    smoothing = _PRIOR_PSEUDOCOUNT / (total_junk + total_good)
    weight = log(
        (col("in_junk") / total_junk + smoothing)
        / (col("in_good") / total_good + smoothing)
    )
    return counts.select("feature", weight.alias("weight"))


def score_junk(emails: DataFrame, model: DataFrame) -> DataFrame:
    """Replace each email's ``features`` with a ``junk_score`` between 0 and 1 and an ``is_junk`` flag.

    Features are far from independent, so the summed weights are divided by the square root of the feature count.
    """
    passthrough_columns = emails.drop("features").columns
    features = emails.select(
        *passthrough_columns, explode_outer("features").alias("feature")
    )
    weighted = features.join(
        broadcast(model) if model.count() <= MAX_BROADCAST_KEYS else model,
        "feature",
        "left",
    )
    logit = zeroifnull(F.sum("weight")) / sqrt(count("*"))
    scored = weighted.groupBy(*passthrough_columns).agg(
        (1 / (1 + exp(-logit))).alias("junk_score")
    )
    return scored.withColumn("is_junk", col("junk_score") >= 0.5)
