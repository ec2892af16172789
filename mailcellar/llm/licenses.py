"""Detect license texts in documents using only built-in Spark functions.

Candidate retrieval runs first: MinHash bands over overlapping windows of each text (see ``window_bands``) identify
the templates it may contain. Texts with no band collisions, such as ordinary prose, are filtered out.

Each candidate pair is then verified by exact containment. Templates are grouped by length, and for each group the text
is split into spans with 50% overlap, sized so that any template-length passage fits entirely within one span.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from mailcellar.llm.window_bands import (
    template_bands,
    text_bands,
    window_shapes,
    with_band_settings,
)
from mailcellar.operators.scans import (
    MAX_BROADCAST_KEYS,
    prefilter_by_keys,
    repartition_small_input,
)
from mailcellar.operators.skew import lookup_join
from mailcellar.sources.scratch import materialize

# Treat a number such as 2.1 as a single word, so that version 2.1 does not match version 2.
_WORD = r"[\p{L}\p{N}]++(?:(?<=[0-9])\.[0-9]++)*+"

JoinHint = Callable[[DataFrame], DataFrame]


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    shingle_words: int = 3,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
    max_length_ratio: float = 1.25,
) -> DataFrame:
    """Return one row per ``doc_id`` with the sorted ``licenses`` found in its ``text`` and the supporting ``matches``.

    Templates have the columns ``template_id``, ``license``, ``text`` and optionally ``key_phrases``, which distinguish
    similar templates. Words are lowercased alphanumeric runs. A candidate template matches if a single span of the
    text contains at least ``min_containment`` of its distinct shingles and all of its key phrase shingles. For an
    edited passage that still meets this threshold, the false negative rate of banding is at most ``miss_probability``.
    A passage that insertions have grown to at most ``max_length_ratio`` times the template length always fits in a span.

    Each match holds the ``first_word`` and ``last_word`` (zero-based), ``template_id``, ``license`` and ``containment``
    of the template's best span, with ties going to the earliest. To avoid reporting every close variant of a license,
    a match is dropped if more than half of it overlaps a match with a higher margin (matched minus missing shingles).
    Matches with equal margins are all kept.

    Null and empty texts produce empty lists, and long texts are never truncated. Rows with duplicate or null ids are
    scanned separately and aggregated by id. Templates with a null required field or fewer words than a shingle never
    match. Other columns are ignored, and empty input returns no rows.
    """
    if not (
        0 < min_containment <= 1
        and 0 < miss_probability < 1
        and min(shingle_words, max_length_ratio) >= 1
    ):
        raise ValueError(
            "containment and miss probability must be between 0 and 1, shingle and stretch at least 1"
        )
    patterns = materialize(
        compute_band_settings(
            templates,
            shingle_words,
            min_containment,
            miss_probability,
            max_length_ratio,
        )
    )
    n_keys = patterns.agg(F.sum(col("length") * col("n_bands"))).first()[0] or 0
    join_hint = broadcast if n_keys <= MAX_BROADCAST_KEYS else lambda df: df

    collisions = materialize(
        find_band_collisions(documents, patterns, shingle_words, join_hint)
    )
    candidate_docs = prefilter_by_keys(
        documents.select("doc_id", "text", _text_key()), collisions, ["text_key"]
    )
    candidates = lookup_join(
        find_candidate_spans(candidate_docs, patterns, shingle_words, join_hint),
        collisions,
        ["text_key", "stride"],
    )
    match_criteria = patterns.selectExpr(
        "pattern_no",
        "template_id",
        "license",
        "needed",
        "decisive",
        "shingles AS wanted",
    )
    best_matches = _select_best_matches(
        candidates.join(join_hint(match_criteria), "pattern_no")
    )
    all_docs = documents.select("doc_id").unionByName(
        best_matches, allowMissingColumns=True
    )
    # The collected list is bounded: a document has at most one match per template.
    matches_by_doc = all_docs.groupBy("doc_id").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    filtered = matches_by_doc.select(
        "doc_id", _drop_dominated_matches(col("matches")).alias("matches")
    )
    return filtered.select(
        "doc_id",
        array_sort(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def compute_band_settings(
    templates: DataFrame,
    shingle_words: int,
    min_containment: float,
    miss_probability: float,
    max_length_ratio: float,
) -> DataFrame:
    """Compute each template's distinct ``shingles``, match threshold (``needed``), band settings and group ``stride``."""
    phrases = (
        col("key_phrases")
        if "key_phrases" in templates.columns
        else array().cast("array<string>")
    )
    selected = templates.select(
        "template_id",
        "license",
        "text",
        transform(phrases, _extract_words).alias("phrases"),
    )
    valid = selected.dropna(subset=["template_id", "license", "text"]).distinct()
    shingled = valid.withColumn("words", _extract_words("text")).withColumn(
        "all_shingles", expr(_shingles_sql(shingle_words))
    )
    phrase_shingles_sql = f"flatten(array_compact(transform(ifnull(phrases, array()), words -> {_shingles_sql(shingle_words)})))"
    patterns = shingled.filter("size(all_shingles) > 0").selectExpr(
        "xxhash64(template_id, license, text, phrases) AS pattern_no",
        "template_id",
        "license",
        "words",
        "size(all_shingles) AS length",
        "array_distinct(all_shingles) AS shingles",
        f"{phrase_shingles_sql} AS decisive",
        f"int(pow(2, ceil(log2({float(max_length_ratio)}D * size(all_shingles))))) AS stride",
    )
    containment_threshold = ceil(F.round(size("shingles") * min_containment, 9))
    min_shingles = greatest(
        containment_threshold, size(array_intersect("shingles", "decisive"))
    )
    return with_band_settings(
        patterns.withColumn("needed", min_shingles), shingle_words, miss_probability
    )


def find_band_collisions(
    documents: DataFrame, patterns: DataFrame, shingle_words: int, join_hint: JoinHint
) -> DataFrame:
    """Return ``text_key``, ``pattern_no`` and ``stride`` for each text-template pair whose windows share a band."""
    pattern_bands = materialize(template_bands(patterns, "pattern_no", shingle_words))
    texts = repartition_small_input(documents.select("text")).select(
        _text_key(), _extract_words("text").alias("words")
    )
    bands = text_bands(texts, "text_key", shingle_words, window_shapes(patterns))
    if join_hint is not broadcast:
        # Prefilter so that the join does not shuffle every band in the corpus.
        bands = prefilter_by_keys(bands, pattern_bands, ["band"])
    pairs = (
        bands.join(join_hint(pattern_bands), "band")
        .select("text_key", "pattern_no")
        .distinct()
    )
    return pairs.join(join_hint(patterns.select("pattern_no", "stride")), "pattern_no")


def find_candidate_spans(
    documents: DataFrame, patterns: DataFrame, shingle_words: int, join_hint: JoinHint
) -> DataFrame:
    """Return spans with enough template ``shingles`` for a possible match, each with up to ``2 * stride`` ``hits``."""
    pattern_shingles = patterns.select(
        explode("shingles").alias("shingle"), "stride", "needed"
    )
    vocabulary = join_hint(
        pattern_shingles.groupBy("shingle", "stride").agg(
            F.min("needed").alias("needed")
        )
    )
    texts = documents.select(
        "doc_id", _text_key(), _extract_words("text").alias("words")
    )
    shingles = texts.selectExpr(
        "doc_id",
        "text_key",
        f"posexplode({_shingles_sql(shingle_words)}) AS (at, shingle)",
    )
    if join_hint is not broadcast:
        # Prefilter so that the join does not shuffle every shingle in the corpus.
        shingles = prefilter_by_keys(shingles, pattern_shingles, ["shingle"])
    hits = shingles.join(vocabulary, "shingle").withColumn(
        "stretch_no",
        explode(expr("sequence(greatest(at div stride - 1, 0), at div stride)")),
    )
    hit = struct(
        col("at").alias("first_word"),
        (col("at") + shingle_words - 1).alias("last_word"),
        "shingle",
    )
    spans = hits.groupBy("doc_id", "text_key", "stride", "stretch_no").agg(
        collect_set(hit).alias("hits"),
        sort_array(collect_set("shingle")).alias("shingles"),
        F.min("needed").alias("fewest"),
    )
    return spans.filter("size(shingles) >= fewest").select(
        "doc_id", "text_key", "stride", "hits", "shingles"
    )


def _select_best_matches(candidates: DataFrame) -> DataFrame:
    """Verify spans against the template shingles (``wanted``) and keep the best ``match`` per document and template."""
    counted = candidates.withColumn(
        "n_found", size(array_intersect("shingles", "wanted"))
    )
    verified = counted.filter(
        "n_found >= needed AND size(array_except(decisive, shingles)) = 0"
    ).withColumn(
        "hits", expr("filter(hits, hit -> array_contains(wanted, hit.shingle))")
    )
    match = struct(
        array_min("hits.first_word").alias("first_word"),
        array_max("hits.last_word").alias("last_word"),
        "template_id",
        "license",
        expr("n_found / size(wanted) AS containment"),
        expr("2 * n_found - size(wanted) AS margin"),
    )
    best_match = F.min(struct((-col("n_found")).alias("order"), match.alias("match")))[
        "match"
    ]
    return (
        verified.groupBy("doc_id", "pattern_no")
        .agg(best_match.alias("match"))
        .drop("pattern_no")
    )


def _drop_dominated_matches(matches: Column) -> Column:
    def dominates(other: Column, match: Column) -> Column:
        overlap = (
            least(other.last_word, match.last_word)
            - greatest(other.first_word, match.first_word)
            + 1
        )
        return (other.margin > match.margin) & (
            2 * overlap > match.last_word - match.first_word + 1
        )

    non_dominated = F.filter(
        matches, lambda match: ~exists(matches, lambda other: dominates(other, match))
    )
    return transform(non_dominated, lambda match: match.dropFields("margin"))


def _text_key() -> Column:
    return xxhash64("text").alias("text_key")


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def _shingles_sql(shingle_words: int) -> str:
    """Build a SQL expression for the ordered shingle strings of ``words``, which is null if there are too few words."""
    word_exprs = ", ".join(f"words[at + {offset}]" for offset in range(shingle_words))
    shingles_expr = f"transform(sequence(0, size(words) - {shingle_words}), at -> concat_ws(' ', {word_exprs}))"
    return f"CASE WHEN size(words) >= {shingle_words} THEN {shingles_expr} END"
