"""Dense-matrix reference implementation of implicit ALS."""

import numpy as np


def dense_counts(ratings, keys=None):
    """Return the sorted users, the sorted recordings and their matrix of listen counts."""
    users, keys = sorted({row[0] for row in ratings}), sorted(
        keys or {row[1] for row in ratings}
    )
    user_index, item_index = (
        {value: index for index, value in enumerate(values)} for values in (users, keys)
    )
    counts = np.zeros((len(users), len(keys)))
    for user, key, count in ratings:
        counts[user_index[user], item_index[key]] = count
    return users, keys, counts


def dense_solve(counts, fixed_factors, reg=0.001, alpha=1.0):
    """Solve for the factor vector of each row of ``counts``, holding the column factors fixed."""
    factors = []
    for row in counts:
        weighted = fixed_factors.T * (1 + alpha * row)
        ridge = reg * np.count_nonzero(row) * np.eye(fixed_factors.shape[1])
        factors.append(
            np.linalg.solve(weighted @ fixed_factors + ridge, weighted @ (row > 0))
        )
    return np.array(factors)


def dense_loss(counts, user_factors, item_factors, reg=0.001, alpha=1.0):
    """Return the weighted squared error over all cells, plus the regularization term."""
    observed = counts > 0
    penalty = observed.sum(axis=1) @ np.square(user_factors).sum(axis=1) + observed.sum(
        axis=0
    ) @ np.square(item_factors).sum(axis=1)
    return (
        (1 + alpha * counts) * np.square(observed - user_factors @ item_factors.T)
    ).sum() + reg * penalty
