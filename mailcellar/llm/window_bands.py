"""MinHash LSH bands over sliding windows of a text, using only built-in Spark functions.

Every shingle in a window is hashed, whether or not any template contains it. Signatures are computed at every offset
of a template and every ``step``-th offset of a text, so a passage's windows align with their source template windows.

An edit breaks at least ``shingle_words - 1`` consecutive shingles. A passage that retains enough of a template thus
has a contiguous run of known length, however its words were replaced, inserted, deleted or moved. That run gives a
lower bound on the similarity of the best window pair, which determines the number of bands.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, inline, least, log1p, shiftleft, when

ROWS_PER_BAND = 3

# Measured in shingles. Templates with shorter runs use the run length as the width and a step of 1.
WINDOW_WIDTH, WINDOW_STEP = 6, 3

# Long texts are split into chunks of this many window starts, so that no window row carries the entire text.
_CHUNK_SIZE = 64 * WINDOW_STEP


def with_band_settings(
    templates: DataFrame, shingle_size: int, miss_probability: float
) -> DataFrame:
    """Add ``width``, ``step`` and ``n_bands`` to templates of ``length`` shingles, of which ``needed`` must match.

    A matching passage has a window with a Jaccard similarity of at least ``least_similarity`` to a template window.
    The probability that it misses every band is at most ``(1 - least_similarity ** ROWS_PER_BAND) ** n_bands``.
    """
    n_runs = (
        f"(length - needed) div {shingle_size - 1} + 1"
        if shingle_size > 1
        else "needed"
    )
    run_length = expr(f"int(ceil(needed / ({n_runs})))")
    fits_full_window = run_length >= WINDOW_WIDTH
    width = when(fits_full_window, WINDOW_WIDTH).otherwise(run_length)
    # In the worst case, a run falls midway between two windows.
    overlap = when(
        fits_full_window,
        least(ceil((run_length + WINDOW_WIDTH - WINDOW_STEP) / 2), width),
    ).otherwise(run_length)
    similarity = overlap / (2 * width - overlap)
    n_bands = ceil(
        math.log(miss_probability) / log1p(-F.pow(similarity, ROWS_PER_BAND))
    )
    return templates.withColumns(
        {
            "width": width,
            "step": when(fits_full_window, WINDOW_STEP).otherwise(1),
            "least_similarity": similarity,
            "n_bands": when(similarity < 1, n_bands).otherwise(1).cast("int"),
        }
    )


def template_bands(templates: DataFrame, key: str, shingle_size: int) -> DataFrame:
    """Return distinct (``key``, ``band``) pairs for the windows over template ``words``. Requires band settings."""
    window_starts = _explode_window_starts(
        templates, [key, "length", "width", "n_bands"], shingle_size
    )
    return _compute_bands(
        window_starts.filter(
            f"chunk_no * {_CHUNK_SIZE} + at <= greatest(length - width, 0)"
        ),
        key,
    ).distinct()


def text_bands(
    texts: DataFrame, key: str, shingle_size: int, shapes: Sequence[Row]
) -> DataFrame:
    """Return a (``key``, ``band``) row per band of each window over ``words``, for each of the ``window_shapes``."""
    shapes_sql = ", ".join(
        f"struct({shape.width}, {shape.step}, {shape.n_bands})" for shape in shapes
    )
    exploded_shapes = inline(
        expr(f"array({shapes_sql})").cast(
            "array<struct<width: int, step: int, n_bands: int>>"
        )
    )
    return _compute_bands(
        _explode_window_starts(texts, [key], shingle_size)
        .select("*", exploded_shapes)
        .filter("at % step = 0"),
        key,
    )


def window_shapes(templates: DataFrame) -> list[Row]:
    """Collect the ``width``, ``step`` and ``n_bands`` that the templates require (at most ``WINDOW_WIDTH`` rows)."""
    return (
        templates.groupBy("width", "step")
        .agg(F.max("n_bands").alias("n_bands"))
        .collect()
    )


def _explode_window_starts(
    df: DataFrame, keep_columns: Sequence[str], shingle_size: int
) -> DataFrame:
    """Return one row per shingle, with its offset ``at`` in a ``chunk`` of hashes that covers its entire window."""
    last_start = f"size(words) - {shingle_size}"
    shingle_sql = ", ".join(f"words[at + {offset}]" for offset in range(shingle_size))
    chunk_sql = f"transform(sequence(start, least(start + {_CHUNK_SIZE + WINDOW_WIDTH - 2}, {last_start})), at -> xxhash64({shingle_sql}))"
    chunks_sql = f"CASE WHEN {last_start} >= 0 THEN transform(sequence(0, {last_start}, {_CHUNK_SIZE}), start -> {chunk_sql}) END"
    chunked = df.selectExpr(
        *keep_columns, f"posexplode({chunks_sql}) AS (chunk_no, chunk)"
    )
    return chunked.withColumn(
        "at", expr(f"explode(sequence(0, least(size(chunk), {_CHUNK_SIZE}) - 1))")
    )


def _compute_bands(windows: DataFrame, key: str) -> DataFrame:
    """Compute each window's band hashes. Shingles are separate columns, not an array, so all hashing uses codegen.

    A narrow window, or one at the end of a text, repeats its last shingle, which does not affect the minimum. Each
    band hashes a shingle once, and its rows order the shingles by different bits of that hash.
    """
    shingle_columns = [f"shingle_{i}" for i in range(WINDOW_WIDTH)]
    shingle_exprs = (
        f"chunk[least(at + {i}, at + width - 1, size(chunk) - 1)] AS {name}"
        for i, name in enumerate(shingle_columns)
    )
    per_band = windows.selectExpr(key, "width", "n_bands", *shingle_exprs).selectExpr(
        "*", "explode(sequence(1, n_bands)) AS band_no"
    )
    hashed = per_band.selectExpr(
        key,
        "width",
        *(f"xxhash64({name} ^ band_no) AS {name}" for name in shingle_columns),
    )
    shifts = (row_no * (64 // ROWS_PER_BAND) for row_no in range(ROWS_PER_BAND))
    minhashes = (
        least(*(shiftleft(name, shift) for name in shingle_columns)) for shift in shifts
    )
    return hashed.select(
        key,
        reduce(
            lambda acc, minhash: acc.bitwiseXOR(minhash), minhashes, col("width")
        ).alias("band"),
    )
