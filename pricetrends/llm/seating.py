"""How many tables serve the customers of one dish in a Chinese restaurant.

Given the totals of all restaurants, a dish with n customers has t tables with
a chance in proportion to ``S(n, t) * pull ** t``, where S are generalised
Stirling numbers (they count seatings) and ``pull`` weighs a new table.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Up to so many customers, tables are drawn from the exact distribution.
EXACT = 1024


@lru_cache(maxsize=2)
def log_seatings(discount: float) -> np.ndarray:
    """Logarithms of S(n, t), each n up to a common factor, by the rule for one more customer."""
    found = np.full((EXACT + 1, EXACT + 1), -np.inf)
    found[1, 1] = 0
    tables = np.arange(EXACT + 1)
    for n in range(1, EXACT):
        with np.errstate(divide="ignore"):
            joins = found[n] + np.log(np.maximum(n - discount * tables, 0))
        found[n + 1] = np.logaddexp(joins, np.append(-np.inf, found[n, :-1])) - np.log(n)
    return found


def mean_of_many(customers: np.ndarray, pull: np.ndarray, discount: float) -> np.ndarray:
    """The mean number of tables for more than EXACT customers, to about one part in a hundred.

    One table is taken as given; the sizes of the others follow a power series
    in x, and x is where they and the first one's growth make up all customers.
    """
    low, high = np.full(len(customers), -60.0), np.full(len(customers), 60.0)
    for _ in range(60):
        middle = (low + high) / 2
        x, rest = 1 / (1 + np.exp(-middle)), 1 / (1 + np.exp(middle))
        few = pull * x * rest ** (discount - 1) + (1 - discount) * x / rest + 1 < customers
        low, high = np.where(few, middle, low), np.where(few, high, middle)
    return 1 + pull * (1 - rest ** discount) / discount


def seated(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator, draws: int = 1) -> np.ndarray:
    """The mean over ``draws`` independent draws of the tables that each dish's customers take up."""
    tables = np.minimum(customers, 1).astype(float)
    order = np.argsort(customers, kind="stable")
    sizes, starts = np.unique(customers[order], return_index=True)
    for n, start, end in zip(sizes.tolist(), starts, np.append(starts[1:], len(order))):
        if 1 < n <= EXACT:
            for rows in np.array_split(order[start:end], -(-(end - start) * n // 2_000_000)):
                log = log_seatings(discount)[n, 1:n + 1] + np.log(pull[rows])[:, None] * np.arange(1, n + 1)
                below = np.cumsum(np.exp(log - log.max(axis=1, keepdims=True)), axis=1)
                chance = rng.random((draws, len(rows), 1)) * below[:, -1:]
                tables[rows] = 1 + sum((below < c).sum(axis=1) for c in chance) / draws
    many = np.flatnonzero(customers > EXACT)
    if len(many):
        mean = mean_of_many(customers[many], pull[many], discount) - 1
        tables[many] = np.minimum(1 + rng.poisson(mean, (draws, len(many))).mean(axis=0), customers[many])
    return tables
