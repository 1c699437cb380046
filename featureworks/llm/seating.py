"""Sampling of seating arrangements for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through each dish's table count. With discount d
and strength s, seating a dish's c customers at t tables has weight ``S(c, t) * p^t``, where p is
the dish's probability in the parent restaurant and S is a generalised Stirling number. The dishes
are coupled by a factor ``d^T * Gamma(s / d + T)``, where T is the total table count (Teh, 2006).
Given an auxiliary variable ``z ~ Gamma(s / d + T)``, that factor becomes ``(d * z)^T``. The dishes
are then conditionally independent, so one Gibbs step can resample them all, under any sharding.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Table counts are sampled from the exact distribution for dishes with at most this many customers.
EXACT_CUSTOMERS = 256

# Finite-difference step for derivatives with respect to the log weight.
_NUDGE = 0.01


class PitmanYorProcess(NamedTuple):
    """Parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def draw_appetite(
        self, table_counts: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's new-table weight ``d * z``, given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + table_counts)

    def draw_tables(
        self, customer_counts: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count t in proportion to ``S(c, t) * weight^t``."""
        table_counts = np.minimum(customer_counts, 1)
        to_sample = np.flatnonzero(customer_counts > 1)
        widths = 2 ** np.frexp(customer_counts[to_sample] - 1)[1].astype(np.int64)
        log_stirling = self.log_stirling(EXACT_CUSTOMERS).T.astype(
            np.float32, order="C"
        )
        for width in (1 << bits for bits in range(1, EXACT_CUSTOMERS.bit_length())):
            dishes = to_sample[widths == width]
            logits = log_stirling[1 : width + 1].take(customer_counts[dishes], axis=1)
            logits += np.outer(
                np.arange(width, dtype="f4"), np.log(weights[dishes], dtype="f4")
            )
            cum_weights = np.exp(np.maximum(logits - logits.max(axis=0), -60)).cumsum(
                axis=0
            )
            draws = rng.random(len(dishes), "f4") * cum_weights[-1]
            table_counts[dishes] = 1 + (cum_weights < draws).sum(axis=0)
        frequent = to_sample[widths > EXACT_CUSTOMERS]
        table_counts[frequent] = 1 + self._further_tables(
            customer_counts[frequent], weights[frequent], rng
        )
        return table_counts

    def predict(
        self,
        dish_counts: tuple[np.ndarray, ...],
        total_counts: tuple[np.ndarray, ...],
        parent_prob: np.ndarray,
    ) -> np.ndarray:
        """Return a dish's predictive probability from ``(customers, tables)`` count pairs."""
        existing_table_mass = dish_counts[0] - self.discount * dish_counts[1]
        new_table_mass = (self.strength + self.discount * total_counts[1]) * parent_prob
        return (existing_table_mass + new_table_mass) / (
            self.strength + total_counts[0]
        )

    def log_stirling(self, max_customers: int) -> np.ndarray:
        """Compute ``log S(c, t)`` for up to ``max_customers`` customers."""
        log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
        log_s[0, 0] = 0
        for c in range(max_customers):
            t = np.arange(1, c + 1)
            existing_table_term = log_s[c, t] + np.log(c - self.discount * t)
            log_s[c + 1, 1:] = log_s[c, :-1]
            log_s[c + 1, t] = np.logaddexp(log_s[c + 1, t], existing_table_term)
        return log_s

    def _further_tables(
        self, customer_counts: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the number of tables beyond the first, in constant time per frequent dish.

        The count is a Poisson number of tables with heavy-tailed sizes, conditioned on the sizes
        summing to the customer count. A saddle-point approximation of that sum gives the count's
        mean and variance, and it is sampled from a moment-matched binomial or negative binomial.
        """
        perturbed_weights = weights * np.exp([[-_NUDGE], [0.0], [_NUDGE]])
        (_, mean, _), (_, variance, _), (lower, mid, upper) = self._saddle(
            customer_counts, perturbed_weights
        )
        # Both moments are derivatives of the log total weight, which includes a saddle-width term.
        mean = np.clip(
            mean - (upper - lower) / (2 * _NUDGE), 1e-30, customer_counts - 1
        )
        variance = np.maximum(variance - (upper - 2 * mid + lower) / _NUDGE**2, 0)

        overdispersion = variance / mean - 1
        trials = np.minimum(
            np.ceil(mean / np.maximum(-overdispersion, 1e-9)), customer_counts - 1
        )
        binom_draws = rng.binomial(
            trials.astype(np.int64), np.minimum(mean / trials, 1)
        )
        scale = np.maximum(overdispersion, 1e-9)
        nbinom_draws = rng.poisson(rng.gamma(mean / scale, scale))
        return np.minimum(
            np.where(overdispersion > 0, nbinom_draws, binom_draws), customer_counts - 1
        )

    def _saddle(
        self, customer_counts: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the table count's leading-order mean and variance, and the saddle's log width."""
        d = self.discount
        log_odds = np.zeros(weights.shape)
        for step in 40 * 0.5 ** np.arange(52):
            odds = np.exp(log_odds)
            first_table_term = (1 - d) * odds
            extra_tables_term = weights * odds * (1 + odds) ** -d
            log_odds += np.where(
                first_table_term + extra_tables_term > customer_counts - 1, -step, step
            )
        mean = weights / d * -np.expm1(-d * np.log1p(odds))
        curvature = first_table_term * (1 + odds) + extra_tables_term * (
            1 + first_table_term
        )
        return mean, mean - extra_tables_term**2 / curvature, np.log(curvature) / 2
