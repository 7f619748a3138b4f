"""Additive trend + seasonality model for one daily series (NumPy).

The model follows the decomposable time-series form of Taylor and Letham,
"Forecasting at Scale" (2018): y(t) = g(t) + s(t) + e, with

* g: a piecewise-linear trend whose slope may change at up to 25 candidate
  changepoints spread over the first 80% of the history; changes carry a
  Laplace prior (scale 0.05), which makes most of them zero;
* s: weekly (Fourier order 3, given two weeks of data) and yearly (order 10,
  given two years) seasonality with a Normal prior (scale 10);
* time scaled to [0, 1] over the fitted history and y by its largest magnitude.

It is fitted as a MAP estimate by iteratively reweighted ridge regression (the
Laplace prior becomes a reweighted quadratic), a fixed number of rounds, so the
same input always gives the same numbers. The uncertainty band is closed-form:
the empirical quantile of the absolute residuals (the observation noise)
combined with the variance of future slope changes drawn at the historical
changepoint rate with the fitted mean change size.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASONALITY_SCALE = 10.0
TREND_SCALE = 5.0
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
IRLS_ROUNDS = 20


@dataclass
class Fit:
    start: float
    span: float
    scale: float
    changepoints: np.ndarray
    weekly: bool
    yearly: bool
    beta: np.ndarray
    sigma: float
    delta_rate: float
    delta_size: float
    abs_resid: np.ndarray


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    x = 2.0 * np.pi * np.outer(days, k) / period
    return np.hstack([np.sin(x), np.cos(x)])


def _design(fit: Fit, days: np.ndarray) -> np.ndarray:
    t = (days - fit.start) / fit.span
    parts = [np.ones((t.size, 1)), t[:, None]]
    if fit.changepoints.size:
        parts.append(np.maximum(t[:, None] - fit.changepoints[None, :], 0.0))
    if fit.weekly:
        parts.append(_fourier(days, 7.0, WEEKLY_ORDER))
    if fit.yearly:
        parts.append(_fourier(days, 365.25, YEARLY_ORDER))
    return np.hstack(parts)


def fit_series(days: np.ndarray, y: np.ndarray) -> Fit:
    """Fit the model on day numbers ``days`` (sorted, unique) and values ``y``."""
    days = np.asarray(days, dtype=float)
    y = np.asarray(y, dtype=float)
    n = days.size
    start = days[0]
    span = max(days[-1] - days[0], 1.0)
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    t = (days - start) / span

    n_cp = min(N_CHANGEPOINTS, max(0, int(np.floor(n * CHANGEPOINT_RANGE)) - 1))
    if n_cp > 0:
        hist = t[: int(np.ceil(n * CHANGEPOINT_RANGE))]
        idx = np.linspace(0, hist.size - 1, n_cp + 1).round().astype(int)[1:]
        changepoints = np.unique(hist[idx])
        changepoints = changepoints[changepoints > 0.0]
    else:
        changepoints = np.empty(0)
    total_days = days[-1] - days[0]
    fit = Fit(start, span, scale, changepoints, total_days >= 14, total_days >= 730,
              np.empty(0), 0.0, 0.0, 0.0, np.empty(0))
    x = _design(fit, days)
    p = x.shape[1]
    n_delta = changepoints.size
    delta_slice = slice(2, 2 + n_delta)
    prior = np.full(p, 1.0 / SEASONALITY_SCALE ** 2)
    prior[:2] = 1.0 / TREND_SCALE ** 2

    xtx = x.T @ x
    xty = x.T @ ys
    sigma2 = max(float(np.var(ys)), 1e-6)
    weights = np.full(n_delta, 1.0 / CHANGEPOINT_SCALE ** 2)
    beta = np.zeros(p)
    for _ in range(IRLS_ROUNDS):
        pen = prior.copy()
        pen[delta_slice] = weights
        a = xtx / sigma2 + np.diag(pen)
        beta = np.linalg.solve(a + 1e-10 * np.eye(p), xty / sigma2)
        resid = ys - x @ beta
        sigma2 = max(float(resid @ resid) / max(n, 1), 1e-8)
        if n_delta:
            weights = 1.0 / (CHANGEPOINT_SCALE * np.maximum(np.abs(beta[delta_slice]), 1e-4))
    fit.beta = beta
    fit.sigma = float(np.sqrt(sigma2))
    fit.abs_resid = np.abs(ys - x @ beta)
    deltas = beta[delta_slice]
    fit.delta_rate = float(n_delta)  # changepoints per unit of scaled time
    fit.delta_size = float(np.mean(np.abs(deltas))) if n_delta else 0.0
    return fit


def predict(fit: Fit, days: np.ndarray, width: float = 0.8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """yhat and the ``width`` band at day numbers ``days`` (original units)."""
    days = np.asarray(days, dtype=float)
    x = _design(fit, days)
    yhat = x @ fit.beta
    ahead = np.maximum((days - (fit.start + fit.span)) / fit.span, 0.0)
    # Laplace(b) changes have variance 2 b^2; a change at s adds delta * (h - s)
    trend_var = fit.delta_rate * 2.0 * fit.delta_size ** 2 * ahead ** 3 / 3.0
    z = NormalDist().inv_cdf(0.5 + width / 2.0)
    # noise half-width: the empirical ``width`` quantile of absolute residuals, so
    # the in-sample band covers that share of the fitted closes
    noise = float(np.quantile(fit.abs_resid, width)) if fit.abs_resid.size else z * fit.sigma
    half = np.sqrt(noise ** 2 + z ** 2 * trend_var)
    return yhat * fit.scale, (yhat - half) * fit.scale, (yhat + half) * fit.scale


def business_days_after(last: np.datetime64, periods: int) -> np.ndarray:
    """The ``periods`` Monday-to-Friday dates strictly after ``last``."""
    return np.busday_offset(np.datetime64(last, "D"), np.arange(1, periods + 1), roll="backward")
