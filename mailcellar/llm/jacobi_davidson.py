"""Matrix-free solver for the largest eigenpairs of a symmetric positive semidefinite operator.

Implements block Jacobi-Davidson (Sleijpen and van der Vorst, 1996). Rayleigh-Ritz finds the best approximations in a
search space. For each Ritz pair ``(value, u)``, MINRES approximately solves ``P (A - value) P t = -residual``, where
``P`` projects out all approximations, and the corrections ``t`` expand the space. Converged pairs are locked.

Each matrix product scans a table, so it is shared by all equations. Memory use is limited to a few blocks.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

EPSILON = np.finfo(float).eps

# Extra Ritz vectors, so that a small gap to the next eigenvalue does not slow convergence of the last requested pair.
_N_GUARD_VECTORS = 6
_BLOCKS_BEFORE_RESTART = 6

# Early approximations are too inaccurate to justify exact corrections, so MINRES gets one more step per iteration.
_FIRST_INNER_STEPS, _MOST_INNER_STEPS = 2, 20
_INNER_REDUCTION = 1e-2
_MAX_ITERATIONS = 500

MatrixProduct = Callable[[np.ndarray], np.ndarray]


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, unit eigenvectors as columns, and the residual norm of each pair."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def rounding_tolerance(size: int) -> float:
    """Return the rounding error expected in an exact eigenvector's residual, relative to the largest eigenvalue."""
    return 16 * np.sqrt(size) * EPSILON


def largest_eigenpairs(matmul: MatrixProduct, size: int, n_pairs: int) -> Eigenpairs:
    """Return the ``n_pairs`` largest pairs, or all if there are fewer. ``matmul`` multiplies a matrix of ``size`` rows.

    A pair is locked once its residual, with previously locked vectors projected out, is within ``rounding_tolerance``.
    """
    n_pairs = min(n_pairs, size)
    rng = np.random.default_rng(0)
    locked = locked_images = basis = images = np.empty((size, 0))
    corrections = rng.standard_normal((size, min(n_pairs + _N_GUARD_VECTORS, size)))
    max_eigenvalue = 0.0
    for iteration in range(_MAX_ITERATIONS):
        existing_basis = np.hstack([locked, basis])
        if (
            new_vectors := _orthonormalize(
                corrections[:, : size - existing_basis.shape[1]], existing_basis, rng
            )
        ).size:
            basis = np.hstack([basis, new_vectors])
            images = np.hstack([images, matmul(new_vectors)])
        values, basis, images = _rayleigh_ritz(basis, images)
        max_eigenvalue = max(max_eigenvalue, values[0])
        residuals = _project_out(locked, images - basis * values)

        is_unconverged = (
            np.linalg.norm(residuals, axis=0)
            > rounding_tolerance(size) * max_eigenvalue
        )
        n_to_lock = min(
            np.append(is_unconverged, True).argmax(), n_pairs - locked.shape[1]
        )
        locked = np.hstack([locked, basis[:, :n_to_lock]])
        locked_images = np.hstack([locked_images, images[:, :n_to_lock]])
        if locked.shape[1] == n_pairs:
            values, vectors, images = _rayleigh_ritz(locked, locked_images)
            return Eigenpairs(
                values, vectors, np.linalg.norm(images - vectors * values, axis=0)
            )

        block_size = n_pairs - locked.shape[1] + _N_GUARD_VECTORS
        block = slice(n_to_lock, n_to_lock + block_size)
        n_steps = min(_FIRST_INNER_STEPS + iteration, _MOST_INNER_STEPS)
        ritz_vectors = np.hstack([locked, basis[:, block]])
        corrections = _solve_correction_equations(
            matmul, ritz_vectors, values[block], residuals[:, block], n_steps
        )
        needs_restart = basis.shape[1] >= _BLOCKS_BEFORE_RESTART * (
            n_pairs + _N_GUARD_VECTORS
        )
        active_columns = slice(
            n_to_lock, n_to_lock + 2 * block_size if needs_restart else None
        )
        basis = basis[:, active_columns]
        images = images[:, active_columns]
        if needs_restart:
            # A restart also clears the rounding error accumulated in the basis and its images.
            basis = np.linalg.qr(_project_out(locked, basis)).Q
            images = matmul(basis)
    raise ArithmeticError(
        f"only {locked.shape[1]} of {n_pairs} eigenpairs have converged"
    )


def minres(
    matmul: MatrixProduct,
    rhs: np.ndarray,
    max_steps: int,
    reduction: float = _INNER_REDUCTION,
) -> np.ndarray:
    """Run MINRES (Paige and Saunders, 1975) on every column of ``rhs``, each with its own symmetric operator.

    All columns iterate in lockstep until every relative residual is at most ``reduction`` or ``max_steps`` is reached.
    """
    rhs_norms = np.linalg.norm(rhs, axis=0)
    vector = _safe_divide(rhs, rhs_norms)
    residuals = rhs_norms
    solution = prev_vector = direction = prev_direction = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(rhs_norms)
    cosine = prev_cosine = np.ones_like(rhs_norms)
    for _ in range(max_steps):
        if (np.abs(residuals) <= reduction * rhs_norms).all():
            break
        next_vector = matmul(vector) - beta * prev_vector
        alpha = (vector * next_vector).sum(axis=0)
        next_vector = next_vector - alpha * vector
        next_beta = np.linalg.norm(next_vector, axis=0)

        # Apply the last two Givens rotations to the Lanczos column (beta, alpha, next_beta). A third zeroes next_beta.
        second_superdiag = prev_sine * beta
        rotated_beta = prev_cosine * beta
        superdiag = cosine * rotated_beta + sine * alpha
        rotated_alpha = cosine * alpha - sine * rotated_beta
        diagonal = np.hypot(rotated_alpha, next_beta)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(rotated_alpha, diagonal)
        sine = _safe_divide(next_beta, diagonal)

        next_direction = _safe_divide(
            vector - superdiag * direction - second_superdiag * prev_direction, diagonal
        )
        solution = solution + cosine * residuals * next_direction
        residuals = -sine * residuals
        prev_direction = direction
        direction = next_direction
        prev_vector = vector
        vector = _safe_divide(next_vector, next_beta)
        beta = next_beta
    return solution


def _solve_correction_equations(
    matmul: MatrixProduct,
    ritz_vectors: np.ndarray,
    ritz_values: np.ndarray,
    residuals: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    def apply_projected_operator(columns: np.ndarray) -> np.ndarray:
        projected = _project_out(ritz_vectors, columns)
        return _project_out(ritz_vectors, matmul(projected) - projected * ritz_values)

    return minres(
        apply_projected_operator, -_project_out(ritz_vectors, residuals), n_steps
    )


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, the Ritz vectors, and their images under the operator."""
    projected_matrix = basis.T @ images
    values, rotation = np.linalg.eigh((projected_matrix + projected_matrix.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]


def _orthonormalize(
    columns: np.ndarray, existing_basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalize columns against each other and ``existing_basis``, replacing dependent ones with random vectors."""
    basis = existing_basis
    for column in columns.T:
        residual = _project_out(basis, column)
        if np.linalg.norm(residual) <= np.sqrt(EPSILON) * np.linalg.norm(column):
            residual = _project_out(basis, rng.standard_normal(len(column)))
        residual = _project_out(basis, residual)
        basis = np.column_stack([basis, residual / np.linalg.norm(residual)])
    return basis[:, existing_basis.shape[1] :]


def _project_out(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return columns - basis @ (basis.T @ columns)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning zero for the zero divisors of equations that are already solved."""
    return values / np.where(divisors > 0, divisors, np.inf)
