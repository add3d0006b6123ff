"""Upper-tail probabilities of the chi-square and F distributions.

Spark has no distribution functions in SQL, so these are small pandas UDFs over
(statistic, degrees of freedom) columns. They run on already aggregated rows (one
per outcome code, or one per test), never on events. Degrees of freedom are whole
numbers, as group and subject counts give them.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDFs, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chi2_upper_tail(statistic: float, df: int) -> float:
    """P(X >= statistic) for X chi-square distributed with ``df`` degrees of freedom.

    With h = statistic / 2 this is the sum of e^-h h^s / Gamma(s + 1) over
    s = df/2 - 1, df/2 - 2, ... down to 0 for even ``df``; for odd ``df`` it stops
    at 1/2 and erfc(sqrt(h)), the tail for one degree, is added.
    """
    if math.isnan(statistic) or df <= 0:
        return math.nan
    if statistic <= 0:
        return 1.0
    h = statistic / 2
    powers = np.arange(df % 2 / 2, df / 2)
    tail = math.erfc(math.sqrt(h)) if df % 2 else 0.0
    return min(1.0, tail + sum(math.exp(s * math.log(h) - h - math.lgamma(s + 1)) for s in powers))


def f_upper_tail(f: float, df1: int, df2: int) -> float:
    """P(X >= f) for X F-distributed with (df1, df2) degrees of freedom.

    X = df2/df1 tan(t)^2 turns the density into c sin(t)^(df1-1) cos(t)^(df2-1) on
    0..pi/2, which is smooth for whole degrees of freedom. It is integrated by Gauss
    quadrature from the angle of ``f`` to where the density is below e^-50 of its top.
    """
    if math.isnan(f) or df1 <= 0 or df2 <= 0:
        return math.nan
    if f <= 0:
        return 1.0

    def log_density(t):
        return (df1 - 1) * np.log(np.sin(t)) + (df2 - 1) * np.log(np.cos(t))

    low = math.atan(math.sqrt(df1 * f / df2))
    top = max(low, math.atan2(math.sqrt(df1 - 1), math.sqrt(df2 - 1)) if df1 + df2 > 2 else low)
    ends = top + (math.pi / 2 - top) * np.geomspace(1e-12, 1, 400)
    with np.errstate(divide="ignore"):
        faded = log_density(ends) < log_density(top) - 50
    high = float(ends[np.argmax(faded)]) if faded.any() else math.pi / 2
    nodes, weights = np.polynomial.legendre.leggauss(200)
    angles = low + (high - low) * (nodes + 1) / 2
    log_scale = math.log(2) + math.lgamma((df1 + df2) / 2) - math.lgamma(df1 / 2) - math.lgamma(df2 / 2)
    return min(1.0, float(np.sum(weights * np.exp(log_density(angles) + log_scale))) * (high - low) / 2)


@F.pandas_udf(T.DoubleType())
def _chi2_tails(statistic: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([chi2_upper_tail(s, int(k)) for s, k in zip(statistic, df.fillna(0))], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _f_tails(f: pd.Series, df1: pd.Series, df2: pd.Series) -> pd.Series:
    rows = zip(f, df1.fillna(0), df2.fillna(0))
    return pd.Series([f_upper_tail(v, int(a), int(b)) for v, a, b in rows], dtype="float64")


def chi2_p_value(statistic: Column, df: Column) -> Column:
    """Upper-tail p-value of a chi-square statistic (NULL when undefined)."""
    return F.when(statistic.isNotNull() & (df > 0), _chi2_tails(statistic.cast("double"), df.cast("double")))


def f_p_value(f: Column, df1: Column, df2: Column) -> Column:
    """Upper-tail p-value of an F statistic (NULL when undefined)."""
    return F.when(f.isNotNull() & (df1 > 0) & (df2 > 0), _f_tails(f.cast("double"), df1.cast("double"), df2.cast("double")))
