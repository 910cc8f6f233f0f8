"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process (after Teh, 2006).

Predictions depend on a seating arrangement only through the number of tables per dish. Given one auxiliary
gamma variable per restaurant (the *pull*, or `aux_weights`), its dishes are conditionally independent. Each
step therefore resamples all customers of a dish as a block, and all dishes can be sampled in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from readspark.errors import OptionError
from readspark.llm import stirling
from readspark.llm.batches import group_indices_by_key

# Up to this size, enumerating all table count probabilities is fastest. It does not affect the distribution.
MAX_TABULATED_CUSTOMERS = 512

# Smaller weights are negligible relative to the maximum and would only trigger the slow underflow path in `exp`.
_MIN_LOG_WEIGHT = -80


@dataclass(frozen=True)
class PitmanYorParams:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise OptionError(
                "the discount must lie between 0 and 1, and the strength must be positive"
            )

    def new_table_weight(self, tables: np.ndarray) -> np.ndarray:
        """Return the unnormalized probability of opening a new table, i.e. backing off to the parent restaurant."""
        return self.strength + self.discount * tables

    def draw_pull(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary gamma variable, given its table count."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + tables
        )

    def log_seatings(self, max_customers: int) -> np.ndarray:
        """Return log generalized Stirling numbers: the total weight of all seatings of c customers at t tables."""
        return stirling.compute_log_stirling_table(max_customers, self.discount)

    def draw_tables(
        self, customers: np.ndarray, aux_weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count of each dish in each chain, given `customers` and one row of `aux_weights` per chain.

        A dish's weight is its restaurant's auxiliary variable times the dish's probability in the parent. For any
        customer count c, the probability of t tables is proportional to `weight ** t` times the Stirling number S(c, t).
        """
        tables = np.tile(
            np.minimum(customers, 1).astype(np.int64), (len(aux_weights), 1)
        )
        log_stirling = self.log_seatings(
            min(int(customers.max(initial=0)), MAX_TABULATED_CUSTOMERS)
        )
        for n, dishes in group_indices_by_key(
            np.minimum(customers.astype(np.int64), MAX_TABULATED_CUSTOMERS + 1)
        ):
            if n < 2:
                continue
            weights = np.maximum(
                aux_weights[:, dishes], np.finfo(np.float32).tiny, dtype=np.float64
            )
            if n > MAX_TABULATED_CUSTOMERS:
                counts = np.broadcast_to(customers[dishes], weights.shape).astype(
                    np.int64
                )
                tables[:, dishes] = self._draw_by_rejection(
                    counts.ravel(), weights.ravel(), rng
                ).reshape(weights.shape)
                continue
            logits = np.arange(float(n))[:, None, None] * np.log(weights, order="C")
            logits += log_stirling[n, 1 : n + 1, None, None]
            logits -= logits.max(axis=0)
            cum_weights = np.exp(
                np.maximum(logits, _MIN_LOG_WEIGHT, dtype=np.float32)
            ).cumsum(axis=0)
            uniform = rng.random(weights.shape).astype(np.float32)
            tables[:, dishes] = 1 + (cum_weights < uniform * cum_weights[-1]).sum(
                axis=0, dtype=np.int16
            )
        return tables

    def _draw_by_rejection(
        self, customers: np.ndarray, aux_weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Draw from the `draw_tables` distribution by rejection sampling, evaluating about five weights per dish.

        The log weights are concave in the table count, so a secant is an upper bound outside its two points. Three
        points around the mode give two secants and an envelope of four geometric pieces, with about 50% acceptance.
        """

        def log_weight(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
            return stirling.compute_log_coefficients(
                customers[dishes], tables, self.discount
            ) + tables * np.log(aux_weights[dishes])

        pending, samples = np.arange(len(aux_weights)), np.zeros(
            len(aux_weights), np.int64
        )
        mode, std = self._locate_peak(customers - 1.0, aux_weights)
        mode = np.clip(mode, 2, customers - 1)
        low = np.maximum(mode - std - 2, 1)
        high = np.minimum(mode + std + 2, customers)
        log_w_low, log_w_mode, log_w_high = (
            log_weight(pending, tables) for tables in (low, mode, high)
        )
        slope = np.array(
            [
                (log_w_mode - log_w_low) / (mode - low),
                (log_w_high - log_w_mode) / (high - mode),
            ]
            * 2
        )

        # Each envelope piece decays at `rate` from its `argmax` over `size` table counts. The third may be empty.
        piece_ends = np.array([low, mode, high - 1, customers])
        size = np.diff(piece_ends, axis=0, prepend=0)
        argmax = np.where(slope > 0, piece_ends, piece_ends - size + 1)
        rate = np.maximum(np.abs(slope), np.finfo(np.float32).tiny)
        with np.errstate(divide="ignore"):
            log_mass = slope * (argmax - mode) + np.log(
                np.expm1(-rate * size) / np.expm1(-rate)
            )
        cum_mass = np.exp(log_mass - log_mass.max(axis=0)).cumsum(axis=0)
        while len(pending):
            u_piece, u_offset = rng.random((2, len(pending)))
            piece = (cum_mass[:-1, pending] <= u_piece * cum_mass[-1, pending]).sum(
                axis=0
            ), pending
            offsets = np.minimum(
                -np.log1p(u_offset * np.expm1(-rate[piece] * size[piece]))
                // rate[piece],
                size[piece] - 1,
            )
            tables = samples[pending] = argmax[piece] + np.where(
                slope[piece] > 0, -offsets, offsets
            ).astype(np.int64)
            envelope_gap = (
                log_w_mode[pending]
                + slope[piece] * (tables - mode[pending])
                - log_weight(pending, tables)
            )
            pending = pending[rng.standard_exponential(len(pending)) < envelope_gap]
        return samples

    def _locate_peak(
        self, other_customers: np.ndarray, aux_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the mode and standard deviation of the table count. Errors only raise the rejection rate."""
        d = self.discount
        low = np.full(aux_weights.shape, -60.0)
        high = np.full(aux_weights.shape, 600.0)
        for _ in range(50):
            log_odds = (low + high) / 2
            too_high = np.log(aux_weights) + log_odds - d * np.logaddexp(
                0, log_odds
            ) > np.log(other_customers)
            low = np.where(too_high, low, log_odds)
            high = np.where(too_high, log_odds, high)
        mean = np.minimum(
            -aux_weights / d * np.expm1(-d * np.logaddexp(0, log_odds)), other_customers
        )
        trials = np.clip(
            mean**2 / other_customers * (1 + (1 - d) * np.exp(log_odds)),
            mean,
            other_customers,
        )
        return np.minimum(1 + mean, other_customers).astype(np.int64), np.sqrt(
            mean * (1 - mean / trials)
        ).astype(np.int64)
