"""Per-cluster partial aggregates over a block of points, and functions to merge them."""

import numpy as np

# Row indices of a moments matrix, which has one column per cluster.
SIZE, MEAN, SQUARES, LOWEST, HIGHEST = range(5)


def empty_moments(k: int) -> np.ndarray:
    """Return the moments matrix for `k` empty clusters."""
    return np.repeat([[0.0], [0.0], [0.0], [np.inf], [-np.inf]], k, axis=1)


def compute_score_moments(labels: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Aggregate scores by cluster; `SQUARES` is the sum of squared deviations from the mean."""
    moments = empty_moments(k)
    moments[SIZE] = np.bincount(labels, minlength=k)
    moments[MEAN] = np.bincount(labels, scores, k) / np.maximum(moments[SIZE], 1)
    moments[SQUARES] = np.bincount(labels, np.square(scores - moments[MEAN][labels]), k)
    np.minimum.at(moments[LOWEST], labels, scores)
    np.maximum.at(moments[HIGHEST], labels, scores)
    return moments


def merge_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the moments of two disjoint sets of scores (Chan, Golub and LeVeque, 1979)."""
    count = a[SIZE] + b[SIZE]
    delta = b[MEAN] - a[MEAN]
    weight_b = b[SIZE] / np.maximum(count, 1)
    mean = a[MEAN] + delta * weight_b
    sum_squares = a[SQUARES] + b[SQUARES] + delta * delta * a[SIZE] * weight_b
    min_max = np.minimum(a[LOWEST], b[LOWEST]), np.maximum(a[HIGHEST], b[HIGHEST])
    return np.array([count, mean, sum_squares, *min_max])


def mean_and_std(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return means and sample standard deviations: exact for constant scores, NaN if undefined."""
    count = moments[SIZE]
    is_constant = moments[LOWEST] == moments[HIGHEST]
    mean = np.clip(moments[MEAN], moments[LOWEST], moments[HIGHEST])
    std = np.where(
        is_constant, 0.0, np.sqrt(moments[SQUARES] / np.maximum(count - 1, 1))
    )
    return np.where(count > 0, mean, np.nan), np.where(count > 1, std, np.nan)


def exact_sums(
    labels: np.ndarray, values: np.ndarray, k: int, total_rows: int
) -> np.ndarray:
    """Sum the rows of `values` per cluster, in precision layers whose sums are order-independent.

    Each value in [-1, 1] is split into components with few enough bits that `total_rows` of them
    sum exactly in a double; the last layer holds the remainder below machine epsilon. The result
    has shape (layers, k, axes). Sum across layers only as the final step.
    """
    bits = 52 - total_rows.bit_length()
    remainder, layers = values.T.copy(), []
    for shift in range(bits, 52 + bits, bits):
        layers.append(np.rint(remainder * 2.0**shift) * 2.0**-shift)
        remainder -= layers[-1]
    sums = [
        [np.bincount(labels, axis, k) for axis in layer]
        for layer in [*layers, remainder]
    ]
    return np.array(sums, float).transpose(0, 2, 1)
