"""Tail probabilities of the normal, Student t and chi-square distributions.

They turn a handful of test statistics into p-values, so they run on the few
result rows of a test: as plain functions on scalars and as Arrow-batched
pandas UDFs over a result DataFrame.

Chi-square and t tails are integrals of their densities. In the logarithm of a
gamma variable, and in ``asinh`` of a scaled t variable, both densities are smooth
and log-concave, so Gauss-Legendre quadrature over the stretch where they fall by
e^45 gives the tail to about 1e-12 for any degrees of freedom, without a series.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ratescope.functions.special import norm_cdf

# Ship these helpers by value with the UDFs, so Python workers need no install
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(20)
_PANELS = 32
_NEGLIGIBLE = 45.0


def _decay_integral(fall: Callable[[np.ndarray], np.ndarray]) -> float:
    """Integral of exp(-fall(d)) over d >= 0, for a convex rising ``fall`` with fall(0) = 0."""
    with np.errstate(over="ignore"):
        end = 1.0
        while fall(end) > _NEGLIGIBLE:
            end /= 2.0
        while fall(end) < _NEGLIGIBLE:
            end *= 2.0
        half = end / (2 * _PANELS)
        centres = half * (2 * np.arange(_PANELS) + 1)
        return half * float(np.sum(np.exp(-fall(centres[:, None] + half * _NODES)) @ _WEIGHTS))


def _stirling_rest(a: float) -> float:
    """ln Gamma(a) minus Stirling's (a - 1/2) ln a - a + ln(2 pi) / 2."""
    if a < 20.0:
        return math.lgamma(a) - ((a - 0.5) * math.log(a) - a + 0.5 * math.log(2.0 * math.pi))
    return 1.0 / (12.0 * a) - 1.0 / (360.0 * a ** 3) + 1.0 / (1260.0 * a ** 5) - 1.0 / (1680.0 * a ** 7)


def chi2_sf(x: float | None, df: float | None) -> float | None:
    """Upper tail P(X > x) of a chi-square variable with ``df`` degrees of freedom."""
    if x is None or df is None or df <= 0 or math.isnan(x):
        return None
    if x <= 0:
        return 1.0
    if math.isinf(x):
        return 0.0
    a, g = df / 2.0, x / 2.0
    gap = (g - a) / a
    log_ratio = math.log1p(gap) if abs(gap) < 0.5 else math.log(g) - math.log(a)
    # Density of the logarithm of a gamma(a) variable at ln g.
    density = math.sqrt(a / (2.0 * math.pi)) * math.exp(a * (log_ratio - gap) - _stirling_rest(a))
    if g >= a:
        return density * _decay_integral(lambda d: g * np.expm1(d) - a * d)
    return 1.0 - density * _decay_integral(lambda d: g * np.expm1(-d) + a * d)


def t_two_sided(t: float | None, df: float | None) -> float | None:
    """Two-sided tail P(|T| > |t|) of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    # With t = sqrt(df) sinh(u), the density of u is proportional to cosh(u)^-df.
    scaled = abs(t) / math.sqrt(df)
    slope = scaled / math.hypot(1.0, scaled)
    log_cosh = 0.5 * math.log1p(scaled * scaled) if scaled < 1.0 else math.log(math.hypot(1.0, scaled))
    a = df / 2.0
    log_gammas = (a * math.log1p(0.5 / a) + 0.5 * math.log(a) - 0.5
                  + _stirling_rest(a + 0.5) - _stirling_rest(a))
    height = math.exp(log_gammas - df * log_cosh) / math.sqrt(math.pi)
    return 2.0 * height * _decay_integral(
        lambda d: df * (d + np.log1p(0.5 * (1.0 - slope) * np.expm1(-2.0 * d))))


def norm_two_sided(z: float | None) -> float | None:
    """Two-sided normal tail P(|Z| > |z|)."""
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def _vectorize(fn, *series: pd.Series) -> pd.Series:
    out = [fn(*[None if (v is None or (isinstance(v, float) and math.isnan(v))) else float(v)
                for v in vals]) for vals in zip(*series)]
    return pd.Series(np.array([np.nan if o is None else o for o in out], dtype="float64"))


@F.pandas_udf(DoubleType())
def _chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorize(chi2_sf, x, df)


@F.pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorize(t_two_sided, t, df)


def chi2_sf_col(x: Column, df: Column) -> Column:
    """Chi-square upper tail as a column (applied to a few result rows)."""
    return _chi2_sf_udf(x.cast("double"), df.cast("double"))


def t_two_sided_col(t: Column, df: Column) -> Column:
    """Two-sided Student t tail as a column (applied to a few result rows)."""
    return _t_two_sided_udf(t.cast("double"), df.cast("double"))


def norm_two_sided_col(z: Column) -> Column:
    """Two-sided normal tail as a JVM column expression: 2 * Phi(-|z|)."""
    return 2.0 * norm_cdf(-F.abs(z))
