"""Monthly score forecasting with damped-trend Holt-Winters, every series in one Spark job.

Spark first reduces readings to one point per series and month and
hash-partitions the points by series, so every series lies whole in one task.
Each task then fits all of its series together: series of equal length are
stacked and the smoothing recursion runs over (series x parameter grid) arrays
at once, keeping per series the parameters with the least one-step squared
error (a coarse grid, then a finer grid around each series' best point).
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelens.session import ship_with_tasks

ship_with_tasks(__name__)

SEASON = 12
MIN_POINTS = 6
SEASONAL_MIN = 24

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("month", T.DateType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("method", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

BACKTEST_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.LongType()),
        T.StructField("folds", T.IntegerType()),
        T.StructField("seasonal_folds", T.IntegerType()),
        T.StructField("model_mape", T.DoubleType()),
        T.StructField("naive_mape", T.DoubleType()),
        T.StructField("beats_naive", T.BooleanType()),
    ]
)


def _grid(alphas, betas, phis, gammas):
    a, b, p, g = np.meshgrid(alphas, betas, phis, gammas, indexing="ij")
    return a.ravel(), b.ravel(), p.ravel(), g.ravel()


# Coarse smoothing grid (level, trend, damping, season); a finer grid follows around the best point.
COARSE = {
    "alpha": np.array([0.1, 0.3, 0.5, 0.7, 0.9]),
    "beta": np.array([0.02, 0.1, 0.3]),
    "phi": np.array([0.8, 0.9, 0.98]),
    "gamma": np.array([0.05, 0.2, 0.5]),
}
FINE_STEP = {"alpha": (0.1, 0.01, 0.99), "beta": (0.05, 0.001, 0.99), "phi": (0.04, 0.7, 0.995), "gamma": (0.1, 0.01, 0.99)}


def _recurse(y: np.ndarray, alpha, beta, phi, gamma, seasonal: bool):
    """Damped additive (optionally seasonal) recursion for S series and P parameter sets at once.

    ``y`` is (S, n); parameters are (S, P) or broadcastable.  Returns one-step
    predictions (S, P, n), final level and trend (S, P), seasonal state (S, P, m)
    and the first time index counted as in-sample error.
    """
    s_count, n = y.shape
    shape = np.broadcast(alpha, beta, phi, gamma, np.empty((s_count, 1))).shape
    if seasonal:
        m = SEASON
        first = y[:, :m].mean(axis=1, keepdims=True)
        level = np.broadcast_to(first, shape).copy()
        trend = np.broadcast_to((y[:, m : 2 * m].mean(axis=1, keepdims=True) - first) / m, shape).copy()
        season = np.broadcast_to((y[:, :m] - first)[:, None, :], shape + (m,)).copy()
        start = 0
    else:
        m = 1
        level = np.broadcast_to(y[:, :1], shape).copy()
        trend = np.broadcast_to(y[:, 1:2] - y[:, :1], shape).copy()
        season = np.zeros(shape + (1,))
        start = 1
    preds = np.full(shape + (n,), np.nan)
    for t in range(start, n):
        idx = t % m
        yt = y[:, t : t + 1]
        s_old = season[:, :, idx] if seasonal else 0.0
        pred = level + phi * trend + s_old
        preds[:, :, t] = pred
        new_level = alpha * (yt - s_old) + (1 - alpha) * (level + phi * trend)
        trend = beta * (new_level - level) + (1 - beta) * phi * trend
        if seasonal:
            season[:, :, idx] = gamma * (yt - new_level) + (1 - gamma) * s_old
        level = new_level
    return preds, level, trend, season, start


def _fit(y: np.ndarray, params, seasonal: bool):
    preds, level, trend, season, start = _recurse(y, *params, seasonal)
    err = y[:, None, start:] - preds[:, :, start:]
    return np.nansum(err * err, axis=2), err, level, trend, season


def fit_batch(y: np.ndarray, horizon: int):
    """Fit every row of ``y`` (S series of equal length) and forecast ``horizon`` steps.

    Returns forecasts (S, horizon), residual population standard deviations (S,)
    and the method name.
    """
    s_count, n = y.shape
    seasonal = n >= SEASONAL_MIN
    gammas = COARSE["gamma"] if seasonal else np.array([0.0])
    coarse = [v[None, :] for v in _grid(COARSE["alpha"], COARSE["beta"], COARSE["phi"], gammas)]
    sse = _fit(y, coarse, seasonal)[0]
    best = np.argmin(sse, axis=1)
    offsets = _grid(np.array([-1.0, 0.0, 1.0]), np.array([-1.0, 0.0, 1.0]), np.array([-1.0, 0.0, 1.0]),
                    np.array([-1.0, 0.0, 1.0]) if seasonal else np.array([0.0]))
    fine = []
    for name, base, off in zip(("alpha", "beta", "phi", "gamma"), coarse, offsets):
        step, lo, hi = FINE_STEP[name]
        centre = base[0, best][:, None]
        values = centre + off[None, :] * step
        fine.append(np.clip(values, lo, hi) if name != "gamma" or seasonal else np.zeros_like(values))
    sse, err, level, trend, season = _fit(y, fine, seasonal)
    pick = np.argmin(sse, axis=1)
    rows = np.arange(s_count)
    phi = fine[2][rows, pick]
    steps = np.arange(1, horizon + 1)
    damp = np.cumsum(phi[:, None] ** steps[None, :], axis=1)
    out = level[rows, pick][:, None] + damp * trend[rows, pick][:, None]
    if seasonal:
        idx = (n + np.arange(horizon)) % SEASON
        out = out + season[rows, pick][:, idx]
    resid = err[rows, pick]
    return out, np.nanstd(resid, axis=1), "seasonal" if seasonal else "trend"


def fit_predict(y: np.ndarray, horizon: int):
    """Fit one series and forecast ``horizon`` steps; returns (forecasts, residual std, method)."""
    out, sd, method = fit_batch(np.asarray(y, dtype=float)[None, :], horizon)
    return out[0], float(sd[0]), method


def series_points(pdf: pd.DataFrame) -> tuple[np.ndarray, int]:
    """Monthly points from first to last month, missing months linearly interpolated.

    Returns the points and the last month as a month index (year * 12 + month - 1).
    """
    idx = np.array([d.year * 12 + d.month - 1 for d in pdf["month"]], dtype=np.int64)
    vals = pdf["mean_score"].to_numpy(dtype=float)
    order = np.argsort(idx)
    idx, vals = idx[order], vals[order]
    full = np.arange(idx[0], idx[-1] + 1)
    return np.interp(full, idx, vals), int(idx[-1])


def _month(index: int) -> dt.date:
    return dt.date(index // 12, index % 12 + 1, 1)


def _round2(x):
    return np.floor(np.asarray(x) * 100 + 0.5) / 100


def _key(value):
    return None if pd.isna(value) else int(value)


def _by_length(items):
    """Group (key, points) pairs by series length so equal lengths are fitted together."""
    groups: dict[int, list] = {}
    for key, y in items:
        groups.setdefault(len(y), []).append((key, y))
    return groups


def forecast_frame(pdf: pd.DataFrame, horizon: int = 6) -> pd.DataFrame:
    """Forecast rows for every series in ``pdf`` (columns vendor_id, month, mean_score)."""
    series = []
    for key, part in pdf.groupby("vendor_id", dropna=False, sort=False):
        y, last = series_points(part)
        series.append((_key(key), y, last))
    out = {f.name: [] for f in FORECAST_SCHEMA.fields}
    short = [(k, y, last) for k, y, last in series if len(y) < MIN_POINTS]
    for k, _, _ in short:
        for name, value in (("vendor_id", k), ("step", 0), ("month", None), ("forecast", None), ("lower", None),
                            ("upper", None), ("method", None), ("status", "too_short")):
            out[name].append(value)
    lasts = {k: last for k, _, last in series}
    fit = [(k, y) for k, y, _ in series if len(y) >= MIN_POINTS]
    for _, group in _by_length(fit).items():
        keys = [k for k, _ in group]
        fc, sd, method = fit_batch(np.stack([y for _, y in group]), horizon)
        lower, upper = fc - 1.96 * sd[:, None], fc + 1.96 * sd[:, None]
        fc, lower, upper = (_round2(np.clip(v, 0, 100)) for v in (fc, lower, upper))
        for i, k in enumerate(keys):
            for h in range(horizon):
                out["vendor_id"].append(k)
                out["step"].append(h + 1)
                out["month"].append(_month(lasts[k] + h + 1))
                out["forecast"].append(float(fc[i, h]))
                out["lower"].append(float(lower[i, h]))
                out["upper"].append(float(upper[i, h]))
                out["method"].append(method)
                out["status"].append("ok")
    return pd.DataFrame(out)


def backtest_frame(pdf: pd.DataFrame, folds: int = 6) -> pd.DataFrame:
    """One-step rolling-origin backtest rows for every series in ``pdf``."""
    jobs = []
    for key, part in pdf.groupby("vendor_id", dropna=False, sort=False):
        y, _ = series_points(part)
        for i in range(max(0, len(y) - folds), len(y)):
            if i >= MIN_POINTS:
                jobs.append((_key(key), i, y))
    preds: dict[tuple, float] = {}
    for length, group in _by_length([((k, i, y), y[:i]) for k, i, y in jobs]).items():
        train = np.stack([t for _, t in group])
        try:
            fc = fit_batch(train, 1)[0][:, 0]
        except (ValueError, FloatingPointError):
            fc = np.full(len(group), np.nan)
        for (job, t), value in zip(group, fc):
            key, i, _ = job
            # A fit that fails predicts the previous point.
            preds[(key, i)] = float(value) if np.isfinite(value) else float(t[-1])
    stats: dict = {}
    for key, i, y in jobs:
        st = stats.setdefault(key, {"folds": 0, "seasonal": 0, "model": [], "naive": []})
        st["folds"] += 1
        st["seasonal"] += int(i >= SEASONAL_MIN)
        actual = y[i]
        if actual != 0:
            st["model"].append(abs(actual - preds[(key, i)]) / abs(actual) * 100)
            st["naive"].append(abs(actual - y[i - 1]) / abs(actual) * 100)
    rows = []
    for key, st in stats.items():
        mm = float(_round2(np.mean(st["model"]))) if st["model"] else None
        nm = float(_round2(np.mean(st["naive"]))) if st["naive"] else None
        beats = None if mm is None or nm is None else bool(mm < nm)
        rows.append({"vendor_id": key, "folds": st["folds"], "seasonal_folds": st["seasonal"], "model_mape": mm,
                     "naive_mape": nm, "beats_naive": beats})
    return pd.DataFrame(rows, columns=[f.name for f in BACKTEST_SCHEMA.fields])


#: Series fitted together; bounds the arrays of a task.
SERIES_PER_FIT = 512


def _spread(series: DataFrame) -> DataFrame:
    """Hash-partition the monthly points by series, each series whole and in one piece.

    The points are tiny after aggregation and adaptive execution would otherwise
    coalesce them into one task; an explicit partition count is kept as is.
    """
    parts = max(int(series.sparkSession.sparkContext.defaultParallelism), 1) * 2
    points = series.select("vendor_id", "month", "mean_score").repartition(parts, "vendor_id")
    return points.sortWithinPartitions("vendor_id")


def _in_groups(fn, arg, size: int = SERIES_PER_FIT):
    """Apply ``fn`` to ``size`` whole series at a time; the rows arrive sorted by series."""

    def run(batches):
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True) if len(held) else batch
            number = pd.factorize(held["vendor_id"], use_na_sentinel=False)[0]
            # The last series may go on in the next batch.
            ready = int(number[-1]) // size * size if len(held) else 0
            for first in range(0, ready, size):
                yield fn(held[(number >= first) & (number < first + size)].reset_index(drop=True), arg)
            held = held[number >= ready].reset_index(drop=True) if len(held) else held
        if len(held):
            yield fn(held, arg)

    return run


def forecast_scores(series: DataFrame, horizon: int = 6) -> DataFrame:
    """Six-month forecasts with an error band for every series of ``(vendor_id, month, mean_score)``."""
    return _spread(series).mapInPandas(_in_groups(forecast_frame, horizon), schema=FORECAST_SCHEMA)


def forecast_backtest(series: DataFrame, folds: int = 6) -> DataFrame:
    """One-step rolling-origin backtest over each series' last ``folds`` points against last value."""
    return _spread(series).mapInPandas(_in_groups(backtest_frame, folds), schema=BACKTEST_SCHEMA)
