"""Machine learning jobs.

Predictive jobs train on data before ``training_ends``, a UTC date. They save the model to ``<output_dir>/model``
and apply the saved model to data from that date onward. Terms are hashed into ``n_features`` buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailcellar.functions.times import midnight
from mailcellar.learning import filing, junk, search_ranking
from mailcellar.learning.features import N_FEATURES, featurize
from mailcellar.learning.topics import N_DIMENSIONS, TOLERANCE, find_topics
from mailcellar.operators.fetching import filter_requests_by_kind
from mailcellar.operators.versions import current_mailboxes
from mailcellar.plans.inputs import read_archived_mail
from mailcellar.schemas import EMAIL_KEY
from mailcellar.search.documents import documents
from mailcellar.search.index import build_partial_index
from mailcellar.search.requests import is_plain
from mailcellar.sources.landing import LandingZone
from mailcellar.sources.scratch import materialize, resolve_output_folder, save

TRAINING_ENDS = "2024-05-01"


def junk_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_ends: str = TRAINING_ENDS,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train on users' junk labels and score newer mail, so that junk can be excluded from results and restores.

    Each score is returned with the user's own ``label``, if any. These labels are never seen by the model.
    """
    emails, blobs = read_archived_mail(spark, data_dir)
    train_df, test_df = _build_examples(
        emails.withColumn("label", junk.junk_label()),
        blobs,
        "label",
        training_ends,
        n_features,
    )
    return junk.score_junk(
        test_df, _save_model(junk.train_junk_model(train_df), output_dir)
    )


def suggest_mailbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_ends: str = TRAINING_ENDS,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train on each user's filing history and suggest one of their own folders for newer mail.

    Each suggestion is returned with the folder the user chose, if any. Users with no filing history get no suggestions.
    """
    emails, blobs = read_archived_mail(spark, data_dir)
    labelled = filing.with_filed_mailbox(
        emails, current_mailboxes(LandingZone(spark, data_dir).mailboxes)
    )
    train_df, test_df = _build_examples(
        labelled, blobs, "filed_mailbox", training_ends, n_features
    )
    return filing.suggest_folders(
        test_df, _save_model(filing.train_filing_model(train_df), output_dir)
    )


def learn_search_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_ends: str = TRAINING_ENDS,
) -> DataFrame:
    """Train a ranking model on search clicks and use it to rank the hits of newer queries.

    Only plain-text queries that led to an opened message are used. Returns the top ten hits per query.
    """
    landing = LandingZone(spark, data_dir)
    clicks = filter_requests_by_kind(landing.fetch_requests, "blob", "blob_id")
    requests = landing.search_requests.filter(is_plain()).join(
        clicks.select("request_id").distinct(), "request_id"
    )
    query_terms = materialize(search_ranking.explode_request_terms(requests))
    emails, blobs = read_archived_mail(spark, data_dir)
    index = build_partial_index(
        emails, blobs, search_ranking.RANKED_FIELDS, query_terms
    )

    candidates = materialize(
        search_ranking.retrieve_candidates(index, emails, query_terms)
    )
    is_training = col("asked_at") < midnight(training_ends)
    model = _save_model(
        search_ranking.train_ranking_model(candidates.filter(is_training), clicks),
        output_dir,
    )
    top_hits = search_ranking.rank_candidates(candidates.filter(~is_training), model)
    return top_hits.select("request_id", "rank", *EMAIL_KEY, "score")


def mail_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_topics: int = 12,
    n_dimensions: int = N_DIMENSIONS,
    tolerance: float = TOLERANCE,
    max_steps: int | None = None,
) -> DataFrame:
    """Cluster emails into topics, so that mail can be browsed without a search query.

    Each topic's size and top terms are written to ``<output_dir>/topics``. See ``find_topics`` for the parameters.
    """
    topics = find_topics(
        documents(*read_archived_mail(spark, data_dir)),
        n_topics,
        n_dimensions,
        tolerance,
        max_steps,
    )
    save(topics.summary, f"{resolve_output_folder(spark, output_dir)}/topics")
    return topics.documents


def _build_examples(
    emails: DataFrame, blobs: DataFrame, label: str, training_ends: str, n_features: int
) -> tuple[DataFrame, DataFrame]:
    """Featurize messages in one pass and split them into training (labelled older mail) and test (all newer mail)."""
    flagged = emails.withColumn(
        "is_older", col("received_at") < midnight(training_ends)
    )
    eligible = flagged.filter(f"NOT is_older OR {label} IS NOT NULL")
    examples = materialize(
        featurize(documents(eligible, blobs), label, "is_older", n_features=n_features)
    )
    return examples.filter("is_older").drop("is_older"), examples.filter(
        "NOT is_older"
    ).drop("is_older")


def _save_model(model: DataFrame, output_dir: str | None) -> DataFrame:
    return save(model, f"{resolve_output_folder(model.sparkSession, output_dir)}/model")
