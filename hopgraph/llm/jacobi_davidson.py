"""Matrix-free block Jacobi-Davidson solver for the largest eigenpairs of a symmetric matrix.

See Sleijpen and van der Vorst, "A Jacobi-Davidson iteration method for linear eigenvalue problems", 1996, and Paige and
Saunders, "Solution of sparse indefinite systems of linear equations", 1975. Each matrix product is a table scan, so all
unconverged pairs are updated as one block to share the scan. Vectors are stored as matrix columns throughout.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]

# Extra pairs to refine, so that a small eigengap after the last requested pair does not slow convergence.
GUARD_PAIRS = 4
# Restart with half of the search space once it reaches this many blocks of vectors.
MAX_BLOCKS = 8
_EPSILON = np.finfo(float).eps


def largest_eigenpairs(
    matmul: LinearOperator,
    size: int,
    n_pairs: int,
    inner_steps: int = 6,
    max_iterations: int = 200,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `n_pairs` largest eigenvalues in descending order, with orthonormal eigenvectors.

    The matrix must be positive semidefinite. A pair is locked once all larger pairs are locked and its residual is
    within rounding error relative to the largest eigenvalue. The search then continues in the orthogonal complement
    (deflation). Raises ArithmeticError if the solver does not converge within `max_iterations`.
    """
    rng = np.random.default_rng(seed)
    block_size = min(n_pairs + GUARD_PAIRS, size)
    tolerance = 32 * _EPSILON * np.sqrt(size)
    values, locked = np.empty(0), np.empty((size, 0))
    basis = _orthonormalise(rng.normal(size=(size, block_size)), locked)
    products = matmul(basis)
    for iteration in range(1, max_iterations + 1):
        ritz_values, basis, products = _rayleigh_ritz(basis, products)
        residuals = _project_out(locked, products - basis * ritz_values)
        residual_norms = np.linalg.norm(residuals, axis=0)
        n_converged = int(
            np.cumprod(
                residual_norms <= tolerance * np.abs([*values, *ritz_values]).max()
            ).sum()
        )
        values = np.append(values, ritz_values[:n_converged])
        locked = np.hstack([locked, basis[:, :n_converged]])
        if len(values) >= n_pairs:
            order = np.argsort(-values, kind="stable")[:n_pairs]
            return values[order], locked[:, order]

        active = slice(n_converged, n_converged + block_size - len(values))
        # Add the residual norm to each Ritz value so that early corrections do not target a smaller eigenvalue.
        shifts = ritz_values[active] + residual_norms[active]
        correction_op = _correction_operator(
            matmul, np.hstack([locked, basis[:, active]]), shifts
        )
        # Early Ritz vectors are inaccurate, so solve their correction equations loosely to save table scans.
        corrections = minres(
            correction_op,
            -residuals[:, active],
            min(iteration + 1, inner_steps),
            0.5**iteration,
        )

        retained = slice(
            n_converged,
            (
                n_converged + MAX_BLOCKS * block_size // 2
                if len(ritz_values) >= MAX_BLOCKS * block_size
                else None
            ),
        )
        existing_basis = np.hstack([locked, basis[:, retained]])
        new_vectors = _orthonormalise(corrections, existing_basis)
        if not new_vectors.size:
            new_vectors = _orthonormalise(rng.normal(size=(size, 1)), existing_basis)
        basis = np.hstack([basis[:, retained], new_vectors])
        # If the basis spans the whole space, only rounding error in the products remains, so recompute them.
        products = (
            np.hstack([products[:, retained], matmul(new_vectors)])
            if new_vectors.size
            else matmul(basis)
        )
    raise ArithmeticError(
        f"only {len(values)} of {n_pairs} eigenpairs converged in {max_iterations} iterations"
    )


def minres(
    matmul: LinearOperator, rhs: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Solve a symmetric system for each column of `rhs`, stopping once all relative residuals are within `tolerance`.

    `matmul` may apply a different matrix to each column. Lanczos iteration reduces the system to tridiagonal form, and
    Givens rotations incrementally update its least-squares solution.
    """
    rhs_norms = np.linalg.norm(rhs, axis=0)
    solution = prev_vector = direction = prev_direction = np.zeros_like(rhs)
    vector = _safe_divide(rhs, rhs_norms)
    beta = 0.0
    residual = rhs_norms
    cos, sin, prev_cos, prev_sin = 1.0, 0.0, 1.0, 0.0
    for _ in range(max_steps):
        next_vector = matmul(vector) - beta * prev_vector
        alpha = np.sum(vector * next_vector, axis=0)
        next_vector -= alpha * vector
        next_beta = np.linalg.norm(next_vector, axis=0)

        second_superdiag = prev_sin * beta
        superdiag = cos * prev_cos * beta + sin * alpha
        pivot = cos * alpha - sin * prev_cos * beta
        gamma = np.hypot(pivot, next_beta)
        prev_cos = cos
        prev_sin = sin
        cos = _safe_divide(pivot, gamma)
        sin = _safe_divide(next_beta, gamma)
        next_direction = (
            vector - superdiag * direction - second_superdiag * prev_direction
        )
        prev_direction = direction
        direction = _safe_divide(next_direction, gamma)
        solution = solution + cos * residual * direction
        residual = -sin * residual
        if np.all(np.abs(residual) <= tolerance * rhs_norms):
            break
        prev_vector = vector
        vector = _safe_divide(next_vector, next_beta)
        beta = next_beta
    return solution


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, the Ritz vectors, and their products with the matrix."""
    projected = basis.T @ products
    values, rotation = np.linalg.eigh(-(projected + projected.T) / 2)
    return -values, basis @ rotation, products @ rotation


def _correction_operator(
    matmul: LinearOperator, deflation_basis: np.ndarray, shifts: np.ndarray
) -> LinearOperator:
    """Return the operator P (A - shift * I) P, with one shift per column, where P projects out `deflation_basis`."""

    def apply(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(deflation_basis, vectors)
        return _project_out(deflation_basis, matmul(vectors) - vectors * shifts)

    return apply


def _orthonormalise(vectors: np.ndarray, existing_basis: np.ndarray) -> np.ndarray:
    """Orthonormalise `vectors` against the orthonormal `existing_basis`, dropping linearly dependent ones."""
    basis = existing_basis
    for vector in _safe_divide(vectors, np.linalg.norm(vectors, axis=0)).T:
        residual = _project_out(basis, _project_out(basis, vector))
        if (norm := np.linalg.norm(residual)) > np.sqrt(_EPSILON):
            basis = np.column_stack([basis, residual / norm])
    return basis[:, existing_basis.shape[1] :]


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)
