"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of A - sI has the eigenvectors of A, with eigenvalue 1 for
those above s and -1 for those below, so half of its sum with the identity projects
onto the upper ones.  Their subspace and its complement are each split again until
every part is one eigenvector.  The polar factor comes from the dynamically weighted
Halley iteration in QR form, which needs no inverse and at most about seven steps.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the symmetric matrix ``a``."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = EPS  # singular values lie between this and 1
    while True:
        # The weights that lift singular values from [low, 1] closest to 1.
        root = (4 * max(1 - low**2, 0) / low**4) ** (1 / 3)
        first = np.sqrt(1 + root)
        weight = first + np.sqrt(max(8 - 4 * root + 8 * (2 - low**2) / (low**2 * first), 0)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        step = b / c * x + (weight - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        step = (step + step.T) / 2
        low = min(low * (weight + b * low**2) / (1 + c * low**2), 1)
        change = np.linalg.norm(step - x)
        x = step
        if low > 1 - 10 * EPS and change <= (5 * EPS) ** (1 / 3):
            return x


def range_of(projector: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis of the subspace that ``projector`` keeps."""
    start = np.random.default_rng(0).standard_normal((len(projector), rank))
    basis, _ = np.linalg.qr(projector @ start)
    return np.linalg.qr(projector @ basis)[0]


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of ``a``, falling, and their unit eigenvectors as columns.

    All of them if there are fewer.  Eigenvalues that rounding cannot tell apart may
    share any orthonormal basis of their subspace.
    """
    size, tolerance = len(a), 4 * EPS * np.linalg.norm(a)
    found: list[np.ndarray] = []
    parts = [np.eye(size)]
    while parts and len(found) < count:
        basis = parts.pop()
        held = basis.T @ a @ basis
        held = (held + held.T) / 2
        one, middle = np.eye(len(held)), np.trace(held) / len(held)
        spread = np.linalg.norm(held - middle * one)
        if len(held) == 1 or spread <= tolerance * len(held):
            found.extend(basis.T)
            continue
        # The mean lies between the smallest and the largest eigenvalue.  Should it be
        # one of them itself, to rounding, another point nearby parts them.
        for move in (0, 1, -1, 3, -3):
            shift = middle + move * spread / (1000 * len(held))
            upper = (polar_factor(held - shift * one) + one) / 2
            rank = round(np.trace(upper))
            if 0 < rank < len(held) and np.linalg.norm(upper @ upper - upper) < 1e-10 * len(held):
                break
        else:
            raise ArithmeticError("no point parts the eigenvalues")
        parts.append(basis @ range_of(one - upper, len(held) - rank))
        parts.append(basis @ range_of(upper, rank))
    vectors = np.array(found[:count]).reshape(-1, size).T
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
