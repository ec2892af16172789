"""BM25 (Robertson and Zaragoza, 2009) as SQL over columns or expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Term frequency saturation and length normalisation.
K1 = 1.2
B = 0.75


def idf_sql(doc_freq: str = "df", n_docs: str = "n_docs") -> str:
    """Build SQL for the inverse document frequency of a term found in ``doc_freq`` of ``n_docs`` documents."""
    return f"ln(1 + ({n_docs} - {doc_freq} + 0.5D) / ({doc_freq} + 0.5D))"


def bm25_sql(
    idf: str = "idf",
    tf: str = "tf",
    field_len: str = "field_len",
    avg_len: str = "avg_len",
) -> str:
    """Build SQL for a term's BM25 score in one field. Term frequency saturates, and longer fields score lower."""
    return f"({idf}) * ({K1}D + 1) * {tf} / ({tf} + {K1}D * (1 - {B}D + {B}D * {field_len} / ({avg_len})))"


def score_desc(score: str = "score") -> Column:
    """Sort by descending score, rounded to six decimals so that floating-point summation order cannot break ties."""
    return expr(f"rint({score} * 1e6)").desc()
