"""Suggest spelling corrections for query words with no hits, using each account's own vocabulary.

Words and terms are never compared pairwise. Each term is keyed by itself and by each variant with one character
replaced by a wildcard, keeping only the most frequent term per key. Each word is then joined on its single-edit
variants, so it matches only a few rows per character regardless of vocabulary size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, explode, expr

from mailcellar.functions.text import SUBJECT_AND_BODY, explode_distinct_terms
from mailcellar.operators.ranking import first_per_group
from mailcellar.operators.skew import lookup_join
from mailcellar.search.requests import is_plain
from mailcellar.sources.scratch import materialize

_WORD_KEY = ["account_id", "word"]
_FORM_KEY = ["account_id", "form"]

# Terms never contain a question mark, so it is safe to use as a single-character wildcard.
_TERM_FORMS_SQL = "array_append(transform(sequence(1, length(term)), place -> overlay(term, '?', place, 1)), term)"

# Generate four edits at each position: insertion, substitution, deletion and transposition.
_WORD_FORMS_SQL = """array_distinct(flatten(transform(sequence(1, length(word) + 1), place -> array(
    overlay(word, '?', place, 0),
    overlay(word, '?', place, 1),
    overlay(word, '', place, 1),
    overlay(word, reverse(substr(word, place, 2)), place, 2)))))"""


def vocabulary(docs: DataFrame) -> DataFrame:
    """Return each account's terms with ``n_hits``, their document frequency across subject and body."""
    doc_terms = docs.select("account_id", explode_distinct_terms(SUBJECT_AND_BODY))
    return doc_terms.groupBy("account_id", "term").agg(count("*").alias("n_hits"))


def suggest_corrections(requests: DataFrame, vocab: DataFrame) -> DataFrame:
    """Return each out-of-vocabulary ``word`` of a plain search with a ``suggestion`` and its ``n_hits``.

    The suggestion is the most frequent ``vocabulary`` term at edit distance 1, or null if there is none. Ties are
    broken by byte order.
    """
    query_terms = requests.filter(is_plain()).select(
        "request_id", "account_id", explode_distinct_terms("query_text")
    )
    unknown = materialize(
        lookup_join(
            query_terms, vocab, ["account_id", "term"], "left_anti"
        ).withColumnRenamed("term", "word")
    )
    corrected = lookup_join(
        unknown,
        _find_nearest_terms(unknown.select(*_WORD_KEY).distinct(), vocab),
        _WORD_KEY,
        "left",
    )
    return corrected.selectExpr(
        "request_id", *_WORD_KEY, "term AS suggestion", "zeroifnull(n_hits) AS n_hits"
    )


def _find_nearest_terms(words: DataFrame, vocab: DataFrame) -> DataFrame:
    frequency_order = [desc("n_hits"), "term"]
    word_variants = words.withColumn("form", explode(expr(_WORD_FORMS_SQL)))
    term_variants = vocab.withColumn("form", explode(expr(_TERM_FORMS_SQL)))
    matched_variants = lookup_join(
        term_variants,
        word_variants.select(*_FORM_KEY).distinct(),
        _FORM_KEY,
        "left_semi",
    )
    candidates = lookup_join(
        word_variants,
        first_per_group(matched_variants, _FORM_KEY, frequency_order),
        _FORM_KEY,
    )
    return first_per_group(candidates, _WORD_KEY, frequency_order).drop("form")
