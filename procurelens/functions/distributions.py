"""Upper-tail probabilities of the chi-squared, Student t and F distributions.

Spark has no distribution functions, and the tests only need a p-value per test
row, so these are small numeric helpers evaluated over the already-aggregated
one-row statistics (vectorised through Arrow), never per input reading.

The densities are integrated numerically after a change of variable that makes
them smooth at their ends.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from procurelens.session import ship_with_tasks

ship_with_tasks(__name__)

#: Points and weights of the 24-point Gauss-Legendre rule on (-1, 1).
_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(24)


def _area(log_density, low: float, high: float, peak: float) -> float:
    """The integral of exp(log_density) over (low, high).

    The panels halve in width towards ``peak``, so a narrow peak is resolved
    wherever it lies; the logarithm keeps far tails exact.
    """
    centre = min(max(peak, low), high)
    widths = 0.5 ** np.arange(50)
    edges = np.concatenate([centre - (centre - low) * widths, [centre], centre + (high - centre) * widths[::-1]])
    half = np.diff(edges)[:, None] / 2
    x = edges[:-1, None] + half * (1 + _POINTS)
    with np.errstate(divide="ignore", invalid="ignore"):
        values = np.where(half > 0, np.exp(log_density(x)), 0.0)
    return float((values * half * _WEIGHTS).sum())


def chi2_sf(x: float, dof: float) -> float:
    """P(X > x) for X ~ chi-squared(dof), integrated over s = sqrt(X / 2)."""
    if x <= 0:
        return 1.0
    low, peak = math.sqrt(x / 2), math.sqrt(max(dof - 1, 0) / 2)
    scale = math.log(2) - math.lgamma(dof / 2)
    return min(1.0, _area(lambda s: scale + (dof - 1) * np.log(s) - s * s, low, max(low, peak) + 12, peak))


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(X > f) for X ~ F(d1, d2), integrated over the angle whose squared tangent is d2 / (d1 X)."""
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    high = math.atan(math.sqrt(d2 / (d1 * f)))
    peak = math.atan2(math.sqrt(max(d2 - 1, 0)), math.sqrt(max(d1 - 1, 0)))
    scale = math.log(2) + math.lgamma((d1 + d2) / 2) - math.lgamma(d1 / 2) - math.lgamma(d2 / 2)
    return min(1.0, _area(lambda a: scale + (d2 - 1) * np.log(np.sin(a)) + (d1 - 1) * np.log(np.cos(a)), 0.0, high, peak))


def t_two_sided(t: float, dof: float) -> float:
    """P(|T| > |t|) for T ~ Student t(dof): T squared follows F(1, dof)."""
    return f_sf(t * t, 1, dof)


def _apply(fn, *series: pd.Series) -> pd.Series:
    out = []
    for values in zip(*series):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            out.append(None)
        else:
            out.append(fn(*[float(v) for v in values]))
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return _apply(chi2_sf, x, dof)


@pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return _apply(t_two_sided, t, dof)


@pandas_udf(DoubleType())
def _f_sf_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _apply(f_sf, f, d1, d2)


def chi2_pvalue(x: Column, dof: Column) -> Column:
    return _chi2_sf_udf(x.cast("double"), dof.cast("double"))


def t_pvalue(t: Column, dof: Column) -> Column:
    return _t_two_sided_udf(t.cast("double"), dof.cast("double"))


def f_pvalue(f: Column, d1: Column, d2: Column) -> Column:
    return _f_sf_udf(f.cast("double"), d1.cast("double"), d2.cast("double"))


def chi2_table(cells: list[tuple[str, str, int]], row_levels: list[str] | None = None) -> dict:
    """Chi-squared test of independence from (row, column, count) cells; empty cells count as 0.

    Yates' continuity correction (each |O - E| reduced by 0.5, not below 0) applies
    to 2x2 tables.  Statistics are None when a margin is empty or dof is 0.
    """
    rows = list(row_levels) if row_levels is not None else sorted({r for r, _, _ in cells})
    cols = sorted({c for _, c, _ in cells})
    counts = {(r, c): 0 for r in rows for c in cols}
    for r, c, o in cells:
        if r in set(rows):
            counts[(r, c)] += int(o)
    n = sum(counts.values())
    out = {"n": n, "r": len(rows), "c": len(cols), "chi2": None, "dof": None, "p_value": None, "cramers_v": None}
    row_tot = {r: sum(counts[(r, c)] for c in cols) for r in rows}
    col_tot = {c: sum(counts[(r, c)] for r in rows) for c in cols}
    dof = (len(rows) - 1) * (len(cols) - 1)
    if n == 0 or dof <= 0 or min(row_tot.values(), default=0) == 0 or min(col_tot.values(), default=0) == 0:
        return out
    yates = len(rows) == 2 and len(cols) == 2
    chi2 = 0.0
    for r in rows:
        for c in cols:
            e = row_tot[r] * col_tot[c] / n
            d = abs(counts[(r, c)] - e)
            if yates:
                d = max(d - 0.5, 0.0)
            chi2 += d * d / e
    k = min(len(rows), len(cols)) - 1
    out.update(chi2=chi2, dof=dof, p_value=chi2_sf(chi2, dof), cramers_v=math.sqrt(chi2 / (n * k)))
    return out


CHI2_SCHEMA = StructType(
    [
        StructField("n", LongType()),
        StructField("r", IntegerType()),
        StructField("c", IntegerType()),
        StructField("chi2", DoubleType()),
        StructField("dof", IntegerType()),
        StructField("p_value", DoubleType()),
        StructField("cramers_v", DoubleType()),
    ]
)


def chi2_from_cells(cells: Column, row_levels: list[str] | None = None) -> Column:
    """Column expression: the chi-squared test of an array<struct<r, c, o>> of contingency cells."""

    @pandas_udf(CHI2_SCHEMA)
    def _test(series: pd.Series) -> pd.DataFrame:
        results = []
        for value in series:
            items = [] if value is None else [(d["r"], d["c"], d["o"]) for d in value]
            results.append(chi2_table(items, row_levels))
        return pd.DataFrame(results, columns=[f.name for f in CHI2_SCHEMA.fields])

    return _test(cells)
