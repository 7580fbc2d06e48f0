"""Conditional distributions of a blocked Gibbs sampler for the Pitman-Yor Chinese restaurant process.

With discount d and strength s, the seating arrangements with c customers of each dish at t tables have
weight d^T Gamma(s/d + T) * product of S(c, t) p^t, where T is the total table count, S is the generalised
Stirling number and p is the dish's probability under the parent (Teh, 2006). Writing that Gamma function
as an integral introduces a per-restaurant auxiliary variable g ~ Gamma(s/d + T), called ``appetite`` in
method names. Given g, the dishes are conditionally independent with weight S(c, t) (d g p)^t, so one
restaurant can be partitioned across many tasks.
"""

import math
from dataclasses import dataclass

import numpy as np

# Stirling numbers are tabulated up to this many customers. Larger counts use an asymptotic approximation.
MAX_TABULATED_CUSTOMERS = 512

_MAX_CELLS_PER_CHUNK = 2**18
_EPSILON = 1e-15


@dataclass(frozen=True)
class PitmanYorPrior:
    """The prior shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0."
            )

    def parent_mass(self, tables):
        """Return the unnormalized backoff weight; each dish's own weight is ``customers - discount * tables``."""
        return self.strength + self.discount * tables

    def draw_appetite(self, tables, rng: np.random.Generator):
        return rng.gamma(self.strength / self.discount + tables)

    def rescale_appetite(
        self,
        auxiliary: float,
        weight_sum: float,
        customers: int,
        rng: np.random.Generator,
    ) -> float:
        """Rescale the auxiliary variable: it is coupled to the dish weight sum, which must track the customer count."""
        return (
            auxiliary
            * (rng.gamma(self.strength + customers) / weight_sum) ** self.discount
        )

    def draw_tables(
        self, customers: np.ndarray, scaled_probs: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Resample each dish's table count. ``scaled_probs`` is the auxiliary variable times the parent probability."""
        tables = np.minimum(customers, 1)
        rates = np.maximum(self.discount * scaled_probs, np.finfo(float).tiny)
        stirling = log_stirling(
            self.discount, min(customers.max(initial=1), MAX_TABULATED_CUSTOMERS)
        )

        for width in 2 ** np.arange(1, MAX_TABULATED_CUSTOMERS.bit_length()):
            dishes = np.flatnonzero((customers > width // 2) & (customers <= width))
            for start in range(0, len(dishes), _MAX_CELLS_PER_CHUNK // width):
                chunk = dishes[start : start + _MAX_CELLS_PER_CHUNK // width]
                tables[chunk] = _sample_tabulated_table_counts(
                    stirling[1 : width + 1, customers[chunk]], rates[chunk], rng
                )

        is_large = customers > MAX_TABULATED_CUSTOMERS
        if is_large.any():
            tables[is_large] = self._draw_crowded(
                customers[is_large], rates[is_large], rng
            )
        return tables

    def draw_dish_weights(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        scaled_prob: float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample a restaurant's unnormalized distribution given its seating, assuming a uniform parent.

        Each dish's weight is the mass of its occupied tables plus its share of the unoccupied tables' mass.
        """
        return rng.gamma(customers - self.discount * tables) + self._draw_empty(
            len(customers), scaled_prob, rng
        )

    def _draw_crowded(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts from a beta-binomial moment-matched to the Stirling saddle-point approximation."""
        d = self.discount
        max_trials = customers - 1.0
        low = np.full(len(max_trials), -700.0)
        high = np.full(len(max_trials), 700.0)
        for _ in range(60):
            log_odds = (low + high) / 2
            log_point = -np.logaddexp(0, -log_odds)
            log_complement = -np.logaddexp(0, log_odds)
            is_above_root = np.log(rates) + log_point + (
                d - 1
            ) * log_complement > np.log(max_trials)
            low = np.where(is_above_root, low, log_odds)
            high = np.where(is_above_root, log_odds, high)
        mean = -rates / d * np.expm1(d * log_complement)
        variance = mean - max_trials / (1 + (1 - d) * np.exp(log_odds))
        trials = np.ceil(
            mean / np.maximum(1 - variance / mean, mean / max_trials)
        ).clip(1, max_trials)
        mean_prob = (mean / trials).clip(_EPSILON, 1 - _EPSILON)
        correlation = (
            (variance / (trials * mean_prob * (1 - mean_prob)) - 1) / trials
        ).clip(_EPSILON, 1 - _EPSILON)
        success_prob = rng.beta(
            mean_prob * (1 / correlation - 1), (1 - mean_prob) * (1 / correlation - 1)
        )
        return 1 + rng.binomial(trials.astype(np.int64), success_prob)

    def _draw_empty(
        self, num_dishes: int, scaled_prob: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample exponentially tilted stable variables using Kanter's formula and rejection sampling.

        Each variable is drawn as a sum of smaller terms to keep the acceptance rate high.
        """
        d = self.discount
        num_terms = max(math.ceil(scaled_prob), 1)
        masses = np.empty(num_dishes * num_terms)
        pending = np.arange(len(masses))
        while len(pending):
            angle = np.pi * (1 - rng.random(len(pending)))
            scale = (np.sin((1 - d) * angle) / rng.exponential(size=len(pending))) ** (
                1 / d - 1
            )
            masses[pending] = (
                (scaled_prob / num_terms / np.sin(angle)) ** (1 / d)
                * np.sin(d * angle)
                * scale
            )
            pending = pending[masses[pending] > rng.exponential(size=len(pending))]
        return masses.reshape(num_dishes, num_terms).sum(axis=1)


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Tabulate log generalised Stirling numbers: [t, c] covers all seatings of c customers at t tables."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0.0
    for c in range(1, max_customers):
        existing_table_term = log_s[1 : c + 1, c] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[1 : c + 2, c + 1] = np.logaddexp(
            np.append(existing_table_term, -np.inf), log_s[: c + 1, c]
        )
    return log_s


def _sample_tabulated_table_counts(
    stirling: np.ndarray, rates: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample table counts by inverse CDF. ``stirling`` has a column per dish and a row per table count, from 1."""
    log_weights = stirling + np.arange(len(stirling))[:, None] * np.log(rates)
    cumulative_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
    return 1 + (
        cumulative_weights < rng.random(len(rates)) * cumulative_weights[-1]
    ).sum(axis=0)
