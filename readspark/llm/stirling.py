"""Generalized Stirling numbers: the total weight of all seatings of c customers at t tables, given a discount d.

The recurrence requires computing a full triangular table. A single value of any size is a power series coefficient,

    S(c, t) / (c - 1)! = [z^(c - 1)] w(z)^(t - 1) (1 - z)^(d - 1) / (t - 1)!,  where w(z) = (1 - (1 - z)^d) / d,

so it can be evaluated as a Cauchy integral, at a cost independent of the number of customers.
"""

from __future__ import annotations

import math

import numpy as np

# The trapezoidal rule converges geometrically on the contour, whose nodes are placed at the sinh of these values.
_QUADRATURE_STEP = 0.09
_QUADRATURE_NODES = _QUADRATURE_STEP * (np.arange(56) + 0.5)


def compute_log_stirling_table(max_customers: int, discount: float) -> np.ndarray:
    """Compute log S(c, t) for all c and t up to `max_customers`."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for c in range(max_customers):
        log_stirling[c + 1, 1:] = log_stirling[c, :-1]
        tables = np.arange(1, c + 1)
        existing_table_term = log_stirling[c, tables] + np.log(c - discount * tables)
        log_stirling[c + 1, tables] = np.logaddexp(
            log_stirling[c + 1, tables], existing_table_term
        )
    return log_stirling


def compute_log_coefficients(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute log(S(c, t) / (c - 1)!) elementwise, for 1 <= t <= c and c in the hundreds or more.

    Any contour around zero gives the same integral. On the parabola that follows the steepest descent from
    the saddle point, the integrand barely oscillates, which avoids catastrophic cancellation.
    """
    d = discount
    c = customers[:, None].astype(np.float64)
    t_minus_1 = tables[:, None] - 1.0
    z, one_minus_z = _find_saddle_point(c, t_minus_1, d)
    scale, curvature = _compute_contour_shape(z, one_minus_z, c, t_minus_1, d)
    imag_offset = scale * np.sinh(_QUADRATURE_NODES)
    offset = imag_offset * (1j + curvature * imag_offset)
    log_z, log_one_minus_z = _log_complementary_pair(z + offset, one_minus_z - offset)
    power = np.exp(d * log_one_minus_z)
    log_w, _ = _log_complementary_pair(-np.expm1(d * log_one_minus_z), power)
    log_integrand = t_minus_1 * log_w + (d - 1) * log_one_minus_z - c * log_z
    log_peak = log_integrand[:, :1].real
    terms = (
        np.exp(log_integrand - log_peak)
        * (1j + 2 * curvature * imag_offset)
        * scale
        * np.cosh(_QUADRATURE_NODES)
    )
    log_factorials = np.fromiter(
        map(math.lgamma, tables.tolist()), np.float64, len(tables)
    )
    return (
        log_peak[:, 0]
        + np.log(terms.imag.sum(axis=1) * _QUADRATURE_STEP / np.pi)
        - (tables - 1) * math.log(d)
        - log_factorials
    )


def _log_complementary_pair(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logarithms of two complex numbers that sum to one, preserving precision when either is tiny."""
    first_is_smaller = first.real < second.real
    small = np.where(first_is_smaller, first, second)
    x, y = small.real, small.imag
    log_small = np.log(x * x + y * y) / 2 + 1j * np.arctan2(y, x)
    log_large = np.log1p(x * (x - 2) + y * y) / 2 + 1j * np.arctan2(-y, 1 - x)
    return np.where(first_is_smaller, log_small, log_large), np.where(
        first_is_smaller, log_large, log_small
    )


def _find_saddle_point(
    c: np.ndarray, t_minus_1: np.ndarray, d: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find the z in (0, 1) that minimizes the integrand by bisection on its log odds, and return z and 1 - z."""
    log_odds, step = np.zeros_like(c), 32.0
    while step > 1e-8:
        log_one_minus_z = -np.log1p(np.exp(log_odds))
        is_increasing = (
            np.exp(log_odds) * (t_minus_1 * d / np.expm1(-d * log_one_minus_z) + 1 - d)
            > c
        )
        log_odds = log_odds + np.where(is_increasing, -step, step)
        step = step / 2
    return 1 / (1 + np.exp(-log_odds)), 1 / (1 + np.exp(log_odds))


def _compute_contour_shape(
    z: np.ndarray,
    one_minus_z: np.ndarray,
    c: np.ndarray,
    t_minus_1: np.ndarray,
    d: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the contour's scale and curvature from the derivatives of the log integrand."""
    dlog_w = d / np.expm1(d * np.log1p(z / one_minus_z)) / one_minus_z
    pole_term = (1 - d) / one_minus_z
    second_deriv = (
        t_minus_1 * dlog_w * (pole_term - dlog_w) + pole_term / one_minus_z + c / z**2
    )
    third_deriv = (
        t_minus_1
        * dlog_w
        * (pole_term * (2 - d) / one_minus_z - 3 * dlog_w * pole_term + 2 * dlog_w**2)
    )
    third_deriv += 2 * pole_term / one_minus_z**2 - 2 * c / z**3
    return np.minimum(second_deriv**-0.5, 3 * one_minus_z), third_deriv / (
        6 * second_deriv
    )
