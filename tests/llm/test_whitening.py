"""Test whitening against a dense eigendecomposition of the covariance matrix."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from mailcellar.llm.jacobi_davidson import largest_eigenpairs, minres
from mailcellar.llm.plans import whitened_embeddings
from mailcellar.llm.whitening import fit_whitening, whiten
from tests.compare import assert_rows, rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"

SPECTRA = {
    "flat": np.linspace(2, 1, 400),
    "falling": 1 / np.arange(1, 501),
    "steep": np.logspace(10, -6, 200),
    "repeated": np.repeat([5.0, 3.0, 1.0], [7, 12, 281]),
    "nearly_repeated": np.append(
        1 + 1e-9 * np.arange(40)[::-1], np.linspace(0.9, 0, 260)
    ),
    "low_rank": np.append([3.0, 2.0, 1.0], np.zeros(197)),
    "zero": np.zeros(30),
    "small": np.array([2.0, 1.0]),
}


def make_symmetric_matrix(eigenvalues):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(3).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    return eigenvectors * eigenvalues @ eigenvectors.T


def assert_job_matches_reference(spark, data_dir, input_rows):
    ids, vectors = zip(*sorted(input_rows))
    x = np.floor(np.array(vectors, float) * 64).astype(np.int64) + 1_000_000
    unique_vectors = np.unique(x, axis=0)
    n = len(unique_vectors)
    sums = unique_vectors.sum(axis=0)
    centred = (n * unique_vectors - sums) / n
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / n)
    )
    expected = (n * x - sums) / n @ eigenvectors[:, :16] / np.sqrt(eigenvalues[:16])

    result_df = whitened_embeddings(spark, data_dir)

    assert [data_type for _, data_type in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        *["double"] * 3,
    ]
    sorted_table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: sorted_table[name].to_numpy().reshape(len(ids), 16)
        for name in result_df.columns
    }
    assert (
        (actual["vec_id"].T == ids).all()
        and (actual["component"] == range(1, 17)).all()
        and (actual["n"] == n).all()
    )
    assert (actual["deviation"].T == ((n * x - sums) ** 2).sum(axis=1)).all()
    assert np.allclose(
        actual["explained"], eigenvalues[:16] / eigenvalues.sum(), rtol=1e-7, atol=0
    )
    assert np.allclose(
        actual["whitened"] * np.sign((actual["whitened"] * expected).sum(axis=0)),
        expected,
        atol=1e-6,
    )
    assert 0 < actual["identity_error"].min() == actual["identity_error"].max() < 1e-7


def test_job_matches_dense_eigendecomposition(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    assert_job_matches_reference(spark, sample_dir, zip(*table.to_pydict().values()))


def test_job_deduplicates_before_fitting_and_drops_invalid_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    valid_rows = [
        (
            n,
            (
                (rng.normal(size=20) * np.logspace(3, 0, 20)).tolist()
                if n % 3
                else [9.0] * 20
            ),
        )
        for n in range(90)
    ]
    invalid_rows = [
        (-1, None),
        (-2, [None] * 20),
        (-3, [math.nan] * 20),
        (-4, [-math.inf] * 20),
    ]
    spark.createDataFrame(valid_rows + invalid_rows, VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_job_matches_reference(spark, str(tmp_path), valid_rows)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision_with_bounded_block_size(name):
    eigenvalues = SPECTRA[name]
    matrix = make_symmetric_matrix(SPECTRA[name])
    block_sizes = []

    def multiply_block(block):
        block_sizes.append(block.shape[1])
        return matrix @ block

    eigenpairs = largest_eigenpairs(multiply_block, len(eigenvalues), 16)

    assert max(block_sizes) <= 44
    assert np.abs(eigenpairs.values - eigenvalues[:16]).max() <= 1e-13 * eigenvalues[0]
    assert (
        np.abs(
            eigenpairs.vectors.T @ eigenpairs.vectors - np.eye(len(eigenpairs.values))
        ).max()
        < 1e-13
    )
    assert (
        np.linalg.norm(
            matrix @ eigenpairs.vectors - eigenpairs.vectors * eigenpairs.values, axis=0
        ).max()
        <= 2e-13 * eigenvalues[0]
    )


def test_minres_solves_batched_indefinite_systems():
    matrix = make_symmetric_matrix(np.arange(1.0, 13))
    shifts = np.array([0.0, 4.5, 20.0])
    rhs = np.random.default_rng(0).normal(size=(12, 3)) * [1, 1, 0]
    solution = minres(
        lambda block: matrix @ block - block * shifts, rhs, 50, reduction=1e-12
    )
    assert np.allclose(matrix @ solution - solution * shifts, rhs, atol=1e-10)


def test_whitening_handles_edge_case_rows_and_conflicting_column_names(spark):
    input_rows = [
        *[(1, [1e9 + 1, 5.0])] * 2,
        (None, [1e9 - 1, 5.0, 0.0]),
        (2, [1e9 - 1, 5.0, -0.0]),
        (3, None),
    ]
    source_df = spark.createDataFrame(input_rows, VECTOR_SCHEMA).selectExpr(
        "*", "'x' AS whitened", "7 AS vector"
    )

    model = fit_whitening(source_df)

    assert (model.n_vectors, model.total_variance, len(model.variances)) == (2, 1.0, 1)
    result_df = whiten(source_df, model).selectExpr(
        "vec_id", "vector", "explode(whitened)"
    )
    assert_rows(result_df, [(1, 7, 1.0), (1, 7, 1.0), (None, 7, -1.0), (2, 7, -1.0)])


@pytest.mark.parametrize(
    "given", [[], [(1, None)], [(1, [])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]]
)
def test_empty_or_zero_variance_input_produces_no_components(spark, tmp_path, given):
    spark.createDataFrame(given, VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert not rows(whitened_embeddings(spark, str(tmp_path)))


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    spark.createDataFrame([(1, [0.0]), (2, [1e9])], VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = whitened_embeddings(spark, str(tmp_path)).select(
        "vec_id", "deviation", "whitened"
    )
    assert_rows(result_df, [(1, None, -1.0), (2, None, 1.0)])
