"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process (CRP).

In CRP terminology, a restaurant is a context, a dish is a token type and a customer is one observation of it.

The total weight of all partitions of ``c`` customers into ``t`` tables is ``S(c, t)``, the generalized Stirling number
for the discount. Conditioned on the rest of the model, each table contributes a factor of ``rate``, so ``p(t)`` is
proportional to ``S(c, t) * rate ** t``. Predictions depend on the partition only through ``t``, so each dish is
resampled in a single draw, using memory independent of its customer count.
"""

from __future__ import annotations

import numpy as np

from lapsekit.llm.arrays import slice_by_weight

MAX_TABULATED_CUSTOMERS = 512
"""Largest customer count with precomputed Stirling numbers. Larger counts use a saddle-point approximation."""
CELLS_PER_BATCH = 1 << 19


def log_stirling(
    discount: float, max_customers: int = MAX_TABULATED_CUSTOMERS
) -> np.ndarray:
    """Compute ``log S(c, t)`` for all ``c`` and ``t`` up to ``max_customers``."""
    lookup = np.full((max_customers + 1, max_customers + 1), -np.inf)
    lookup[0, 0] = 0.0
    for n_customers in range(max_customers):
        table_counts = np.arange(1, n_customers + 1)
        existing_table_term = lookup[n_customers, table_counts] + np.log(
            n_customers - discount * table_counts
        )
        lookup[n_customers + 1, table_counts] = np.logaddexp(
            existing_table_term, lookup[n_customers, table_counts - 1]
        )
        lookup[n_customers + 1, n_customers + 1] = 0.0
    return lookup


def draw_table_rates(
    table_counts: np.ndarray | int,
    discount: float,
    strength: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each restaurant's auxiliary gamma variable, which makes its dishes conditionally independent."""
    return discount * rng.gamma(strength / discount + table_counts)


def draw_tables(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    stirling: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count. Customer counts must be positive; ``stirling`` is ``log_stirling(discount)``."""
    table_counts = np.ones(len(customer_counts), np.int64)
    rates = np.maximum(rates, 1e-30)
    widths = 1 << np.ceil(np.log2(customer_counts)).astype(np.int64)
    for width in 1 << np.arange(1, MAX_TABULATED_CUSTOMERS.bit_length()):
        bucket_indices = np.flatnonzero(widths == width)
        for batch in slice_by_weight(widths[bucket_indices], CELLS_PER_BATCH):
            indices = bucket_indices[batch]
            log_weights = stirling[customer_counts[indices], 1 : width + 1] + np.outer(
                np.log(rates[indices]), np.arange(width)
            )
            cum_weights = np.cumsum(
                np.exp(log_weights - log_weights.max(axis=1, keepdims=True)), axis=1
            )
            table_counts[indices] += (
                cum_weights < cum_weights[:, -1:] * rng.random((len(indices), 1))
            ).sum(axis=1)
    is_large = widths > MAX_TABULATED_CUSTOMERS
    table_counts[is_large] = _draw_approximate_tables(
        customer_counts[is_large], rates[is_large], discount, rng
    )
    return table_counts


def _draw_approximate_tables(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample from a binomial matching the generating function's mean and variance at its saddle point ``1 - gap``."""
    low = np.full(len(customer_counts), -200.0)
    high = np.zeros(len(customer_counts))
    for _ in range(60):
        middle = (low + high) / 2
        too_small = np.log(rates) + np.log(-np.expm1(middle)) + (
            discount - 1
        ) * middle > np.log(customer_counts)
        low = np.where(too_small, middle, low)
        high = np.where(too_small, high, middle)
    gap = np.exp(low)
    mean = -rates * np.expm1(discount * low) / discount
    slope = 1 - discount * (1 - gap)
    mean_extra_tables = np.maximum(
        mean - 1 + np.minimum((1 - gap) * (1 - discount) / (2 * slope**2), 1), 0
    )
    n_trials = (
        np.floor(
            mean_extra_tables / np.clip(customer_counts * gap / slope / mean, 1e-4, 1)
        ).astype(np.int64)
        + 1
    )
    return np.minimum(
        1 + rng.binomial(n_trials, mean_extra_tables / n_trials), customer_counts
    )
