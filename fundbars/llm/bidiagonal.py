"""Singular values and right singular vectors of a small square matrix by qd transforms.

1. Householder reflections from both sides make the matrix upper bidiagonal.
2. The dqds iteration (Fernando and Parlett, 1994) finds the squares of its singular
   values, the small ones as accurately as the large.
3. For each, a twisted factorisation (Dhillon and Parlett, 2004) of the shifted
   tridiagonal matrix gives the singular vector.  Within a tight cluster the vectors are
   made orthogonal to those found before.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal, and the orthogonal v with a = u b v.T for some orthogonal u."""
    a, n = a.copy(), len(a)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(w)
        return w / length if length else w

    for k in range(n):
        w = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < n - 2:
            w = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], bool]:
    """One differential qd step with a shift; it fails if the shift is above the smallest value."""
    new_q, new_e = [], []
    d = q[0] - shift
    for below, beside in zip(q[1:], e, strict=True):
        if d < 0:
            return q, e, False
        total = d + beside
        ratio = below / total if total else 1.0
        new_q.append(total)
        new_e.append(beside * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, d >= 0


def squared_singular_values(diagonal: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, in descending order."""
    largest = max(np.abs(diagonal).max(initial=0), np.abs(beside).max(initial=0))
    if not largest:
        return np.zeros(len(diagonal))
    # A zero on the diagonal would end the recurrence; this much is far below any rounding.
    q = [max(x * x, 1e-60) for x in (diagonal / largest).tolist()]
    e = [x * x for x in (beside / largest).tolist()]
    found: list[float] = []
    open_parts = [(q, e, 0.0)]
    while open_parts:
        q, e, passed = open_parts.pop()
        shift = 0.0
        while len(q) > 1:
            weak = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= _EPS * _EPS * (passed + q[i + 1]) or e[i] < 1e-120), None)
            if weak is not None:
                open_parts.append((q[: weak + 1], e[:weak], passed))
                q, e = q[weak + 1 :], e[weak + 1 :]
                continue
            new_q, new_e, done = _transform(q, e, shift)
            if not done:
                # A shift of 0 never fails.
                shift = shift / 4 if shift > _EPS * (passed + min(q)) else 0.0
                continue
            passed, q, e = passed + shift, new_q, new_e
            # The smallest value is at most the last one, and at least that less what is beside it.
            shift = max(0.0, q[-1] - np.sqrt(e[-1] * q[-1])) if e else 0.0
        found += [passed + x for x in q]
    return np.sort(np.maximum(found, 0))[::-1] * largest**2


def _twisted(diagonal: np.ndarray, beside: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from above and below of b.T b less ``value``, and the mismatch where they meet."""
    n, tiny = len(diagonal), _EPS * _EPS * max(value, 1e-300)
    pivots, squares = diagonal**2, beside**2
    above, below, mismatch = np.zeros(n - 1), np.zeros(n - 1), np.empty(n)
    s = -value
    for i in range(n - 1):
        mismatch[i] = s
        pivot = pivots[i] + s
        pivot = pivot if abs(pivot) > tiny else tiny
        above[i] = diagonal[i] * beside[i] / pivot
        s = squares[i] * s / pivot - value
    mismatch[n - 1] = s
    p = pivots[n - 1] - value
    for i in range(n - 2, -1, -1):
        mismatch[i + 1] += p + value
        pivot = squares[i] + p
        pivot = pivot if abs(pivot) > tiny else tiny
        below[i] = diagonal[i] * beside[i] / pivot
        # Without anything beside it, the part below doesn't count.
        p = pivots[i] * (p / pivot if squares[i] else 1.0) - value
    mismatch[0] += p + value
    return above, below, mismatch


def right_singular_vectors(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, descending, and as columns the vectors of the first ``count`` above zero."""
    diagonal, beside, v = bidiagonalise(a)
    values = squared_singular_values(diagonal, beside)
    count = min(count, int(np.count_nonzero(values > len(a) * _EPS * values.max(initial=0))))
    vectors = np.zeros((len(a), 0))
    for k in range(count):
        above, below, mismatch = _twisted(diagonal, beside, values[k])
        close = vectors[:, np.abs(values[:k] - values[k]) < 1e-3 * values[k]]
        best, best_length = None, 0.0
        for twist in np.argsort(np.abs(mismatch)):
            z = np.zeros(len(a))
            z[twist] = 1
            for i in range(twist - 1, -1, -1):
                z[i] = -above[i] * z[i + 1]
            for i in range(twist, len(a) - 1):
                z[i + 1] = -below[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= close @ (close.T @ z)
            length = np.linalg.norm(z)
            if length > best_length:
                best, best_length = z / length, length
            if length > 0.1:
                break
        vectors = np.column_stack([vectors, best])
    return values, v @ vectors
