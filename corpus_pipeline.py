"""Pipeline from raw documents to training batches: two quality filters, near-deduplication and sequence packing.

Each stage takes the Spark session, the previous stage's output and the input table directory. Both filters are
trained on the labelled documents in that directory, so the second filter still sees negative examples. Rows that
pass are returned unchanged, including any extra columns. Null text is treated as empty, long text is not truncated,
rows without an id are processed normally, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from mailcellar.llm import packing, quality_ranking, quality_rules, simhash
from mailcellar.llm.byte_pairs import BytePairVocabulary
from mailcellar.llm.plans import read_table, training_examples
from mailcellar.sources.scratch import materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lowest-ranked documents, matching the fraction labelled bad. Ties and duplicates are treated alike."""
    return quality_ranking.filter_accepted(
        docs, quality_ranking.train_ranker_from_labels(training_examples(spark, sf_dir))
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, short or repetitive, or that fail the learned rules."""
    return quality_rules.filter_passing(
        docs, quality_rules.QualityRules.fit(training_examples(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into as many sequences as needed and return batches of padded token ids."""
    return packing.pack_documents(docs, BytePairVocabulary.load())


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
