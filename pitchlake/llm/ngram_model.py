"""Hashed character n-grams and a small logistic regression over sparse features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MULTIPLIER, SPREAD = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def gram_buckets(text: bytes, sizes: tuple[int, ...], bits: int, block: int = 1 << 20) -> Iterator[np.ndarray]:
    """Buckets below 2**bits of every run of ``sizes`` bytes, in blocks that cover the whole text."""
    longest = max(sizes)
    for at in range(0, max(1, len(text)), block):
        data = np.frombuffer(text[at : at + block + longest - 1], np.uint8).astype(np.uint32)
        code = np.zeros(data.size, np.uint32)
        for n in range(1, longest + 1):
            if data.size < n:
                break
            code = code[: data.size - n + 1] * MULTIPLIER + data[n - 1 :] + np.uint32(1)
            if n in sizes:
                yield ((code ^ (code >> np.uint32(15))) * SPREAD) >> np.uint32(32 - bits)


def fit_logistic(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, weights: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on presence features scaled by ``scale``; returns weights that
    already contain the scale, and the intercept.  ``weights`` are the rows' own."""
    sizes = np.array([r.size for r in rows])
    feature, row = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64), np.repeat(np.arange(len(rows)), sizes)
    value, w, b = scale[feature], np.zeros(scale.size), 0.0
    total, (m, v), (mb, vb) = weights.sum(), np.zeros((2, scale.size)), (0.0, 0.0)
    for step in range(1, steps + 1):
        score = np.bincount(row, value * w[feature], len(rows)) + b
        error = weights * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / total
        grad, grad_b = np.bincount(feature, value * error[row], scale.size) + penalty * w, error.sum()
        m, v, mb, vb = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2, 0.9 * mb + 0.1 * grad_b, 0.99 * vb + 0.01 * grad_b**2
        rate = 0.1 / (1 + step / 100)
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        b -= rate * (mb / (1 - 0.9**step)) / (np.sqrt(vb / (1 - 0.99**step)) + 1e-9)
    return w * scale, float(b)
