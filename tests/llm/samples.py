"""Synthetic texts and small tables for the tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "ÉCOLE école naïve 日本語 🙂 \x00\x1f end ",
    "a\n\na\n \n \na\r\nb # * $ % & | < > @\na",
    "it's  <|endoftext|>   we'll\n\n\n 12345 x",
]


def table(spark, schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark, texts):
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def generate_prose(seed, n_words=120):
    """Generate sentences of random pseudowords."""
    rng = random.Random(seed)
    syllables = ["ba", "ren", "to", "li", "mon", "ske", "da", "ul", "ver", "ni"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def generate_low_quality_text(seed):
    """Generate prose degraded by symbols, uppercase exclamations or repetition, depending on the seed."""
    words = generate_prose(seed).split()
    return " ".join(
        [
            [f"{word}$$$" for word in words],
            [f"{word.upper()}!!" for word in words],
            words[:1] * 120,
        ][seed % 3]
    )


def unpack_batches(batches, pad_id):
    """Reconstruct each document's token IDs from padded batches, checking the padding."""
    pieces, ids_by_doc = [], {}
    for batch in batches:
        for *piece_key, length, ids in zip(
            *map(batch.get, ("piece_nos", "doc_ids", "lengths", "input_ids")),
            strict=True,
        ):
            assert ids[length:] == [pad_id] * (batch["padded_length"] - length)
            pieces.append((*piece_key, ids[:length]))
    for _, doc_id, ids in sorted(pieces, key=lambda piece: piece[0]):
        ids_by_doc.setdefault(doc_id, []).extend(ids)
    return ids_by_doc


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(statement, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        )
        return connection.sql(statement).fetchall()
