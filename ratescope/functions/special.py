"""Special functions as Spark column expressions.

Spark SQL has no normal CDF, inverse normal, log-gamma, digamma or trigamma.
These are built here from arithmetic, ``exp`` and ``log`` so that per-row
statistics (normality tests) stay in the JVM under whole-stage code
generation instead of calling Python per row. NumPy versions of the
Gamma-family functions serve the per-partition model likelihood sums.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit(x: float) -> Column:
    return F.lit(float(x))


def _horner(x: Column, coeffs: list[float]) -> Column:
    """Polynomial with ``coeffs`` from the highest power down, by Horner's rule."""
    acc = _lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + _lit(c)
    return acc


# Hart (1968) double-precision rational approximation of the normal tail, as
# published by West (2005), "Better approximations to cumulative normal
# functions". Numerator and denominator coefficients, highest power first.
_CDF_NUM = [
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
]
_CDF_DEN = [
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
]


def norm_cdf(x: Column) -> Column:
    """Standard normal CDF, accurate to about 1e-14 absolute."""
    ax = F.abs(x)
    expo = F.exp(-ax * ax / 2.0)
    near = expo * _horner(ax, _CDF_NUM) / _horner(ax, _CDF_DEN)
    frac = ax + _lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = ax + _lit(k) / frac
    far = expo / frac / _lit(math.sqrt(2.0 * math.pi))
    tail = F.when(ax > 37.0, _lit(0.0)).when(ax < 7.07106781186547, near).otherwise(far)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x > 0, 1.0 - tail).otherwise(tail)


def log_norm_cdf(x: Column) -> Column:
    """Logarithm of the standard normal CDF, finite also where the CDF itself is 0 in a double."""
    far = x < -30.0
    inv = 1.0 / F.when(far, x * x)
    tail = (-x * x / 2.0 - F.log(-x) - _lit(0.5 * math.log(2.0 * math.pi))
            + F.log1p(inv * (-1.0 + inv * (3.0 - 15.0 * inv))))
    return F.when(far, tail).otherwise(F.log(norm_cdf(x)))


# Wichura (1988), algorithm AS241 (PPND16): coefficients of the three rational
# approximations of the normal quantile, lowest power first (a/b central region,
# c/d intermediate tail, e/f far tail).
_PPF_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
          1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
          3.3430575583588128105e4, 2.5090809287301226727e3]
_PPF_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
          2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
          5.2264952788528545610e3]
_PPF_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
          3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
          2.27238449892691845833e-2, 7.74545014278341407640e-4]
_PPF_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
          1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
          1.05075007164441684324e-9]
_PPF_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
          2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
          2.71155556874348757815e-5, 2.01033439929228813265e-7]
_PPF_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
          7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
          2.04426310338993978564e-15]


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1), by AS241 (about 1e-16 relative)."""
    q = p - 0.5
    r_mid = _lit(0.180625) - q * q
    central = q * _horner(r_mid, _PPF_A[::-1]) / _horner(r_mid, _PPF_B[::-1])
    r = F.sqrt(-F.log(F.when(q <= 0, p).otherwise(1.0 - p)))
    r1 = r - 1.6
    r2 = r - 5.0
    mid_tail = _horner(r1, _PPF_C[::-1]) / _horner(r1, _PPF_D[::-1])
    far_tail = _horner(r2, _PPF_E[::-1]) / _horner(r2, _PPF_F[::-1])
    tail = F.when(r <= 5.0, mid_tail).otherwise(far_tail)
    signed = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(signed)


# Shift used before the asymptotic series: Gamma-family values at x are
# recurred up to x + _SHIFT, where the series below are accurate to ~1e-16.
_SHIFT = 10


def lgamma(x: Column) -> Column:
    """ln Gamma(x) for x > 0: recurrence to x + 10, then Stirling's series."""
    z = x + float(_SHIFT)
    log_prod = F.log(x)
    for j in range(1, _SHIFT):
        log_prod = log_prod + F.log(x + float(j))
    inv = 1.0 / z
    inv2 = inv * inv
    # Stirling series terms B_2k / (2k (2k-1) z^(2k-1)).
    series = inv * _horner(inv2, [
        1.0 / 156.0, -691.0 / 360360.0, 1.0 / 1188.0, -1.0 / 1680.0,
        1.0 / 1260.0, -1.0 / 360.0, 1.0 / 12.0,
    ])
    stirling = (z - 0.5) * F.log(z) - z + _lit(0.5 * math.log(2.0 * math.pi)) + series
    return stirling - log_prod


def digamma(x: Column) -> Column:
    """psi(x) for x > 0: recurrence to x + 10, then the asymptotic series."""
    z = x + float(_SHIFT)
    recur = 1.0 / x
    for j in range(1, _SHIFT):
        recur = recur + 1.0 / (x + float(j))
    inv2 = 1.0 / (z * z)
    # Series terms B_2k / (2k z^(2k)).
    series = inv2 * _horner(inv2, [
        -1.0 / 12.0, 691.0 / 32760.0, -1.0 / 132.0, 1.0 / 240.0, -1.0 / 252.0, 1.0 / 120.0, -1.0 / 12.0,
    ])
    return F.log(z) - 0.5 / z + series - recur


def trigamma(x: Column) -> Column:
    """psi'(x) for x > 0: recurrence to x + 10, then the asymptotic series."""
    z = x + float(_SHIFT)
    recur = 1.0 / (x * x)
    for j in range(1, _SHIFT):
        recur = recur + 1.0 / ((x + float(j)) * (x + float(j)))
    inv = 1.0 / z
    inv2 = inv * inv
    # 1/z + 1/(2z^2) + sum B_2k / z^(2k+1).
    series = inv * inv2 * _horner(inv2, [
        7.0 / 6.0, -691.0 / 2730.0, 5.0 / 66.0, -1.0 / 30.0, 1.0 / 42.0, -1.0 / 30.0, 1.0 / 6.0,
    ])
    return inv + 0.5 * inv2 + series + recur


def digamma_scalar(x: float) -> float:
    """psi(x) for a Python float x > 0 (same recurrence and series as :func:`digamma`)."""
    acc = 0.0
    while x < _SHIFT:
        acc -= 1.0 / x
        x += 1.0
    inv2 = 1.0 / (x * x)
    series = inv2 * (-1.0 / 12.0 + inv2 * (1.0 / 120.0 + inv2 * (-1.0 / 252.0 + inv2 * (
        1.0 / 240.0 + inv2 * (-1.0 / 132.0 + inv2 * (691.0 / 32760.0 - inv2 / 12.0))))))
    return acc + math.log(x) - 0.5 / x + series


def trigamma_scalar(x: float) -> float:
    """psi'(x) for a Python float x > 0 (same recurrence and series as :func:`trigamma`)."""
    acc = 0.0
    while x < _SHIFT:
        acc += 1.0 / (x * x)
        x += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv * inv2 * (1.0 / 6.0 + inv2 * (-1.0 / 30.0 + inv2 * (1.0 / 42.0 + inv2 * (
        -1.0 / 30.0 + inv2 * (5.0 / 66.0 + inv2 * (-691.0 / 2730.0 + inv2 * 7.0 / 6.0))))))
    return acc + inv + 0.5 * inv2 + series


def _shift_up(x: np.ndarray, step) -> tuple[np.ndarray, np.ndarray]:
    """Recur every element of ``x`` up to at least ``_SHIFT``; ``step`` accumulates."""
    x = np.array(x, dtype=float, copy=True)
    acc = np.zeros_like(x)
    low = x < _SHIFT
    while low.any():
        acc[low] += step(x[low])
        x[low] += 1.0
        low = x < _SHIFT
    return x, acc


def lgamma_np(x: np.ndarray) -> np.ndarray:
    """ln Gamma(x) for an array of x > 0 (same recurrence and series as :func:`lgamma`)."""
    z, log_prod = _shift_up(x, np.log)
    inv = 1.0 / z
    inv2 = inv * inv
    series = inv * (1.0 / 12.0 + inv2 * (-1.0 / 360.0 + inv2 * (1.0 / 1260.0 + inv2 * (
        -1.0 / 1680.0 + inv2 * (1.0 / 1188.0 + inv2 * (-691.0 / 360360.0 + inv2 / 156.0))))))
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2.0 * math.pi) + series - log_prod


def digamma_np(x: np.ndarray) -> np.ndarray:
    """psi(x) for an array of x > 0 (same recurrence and series as :func:`digamma_scalar`)."""
    z, recur = _shift_up(x, lambda v: 1.0 / v)
    inv2 = 1.0 / (z * z)
    series = inv2 * (-1.0 / 12.0 + inv2 * (1.0 / 120.0 + inv2 * (-1.0 / 252.0 + inv2 * (
        1.0 / 240.0 + inv2 * (-1.0 / 132.0 + inv2 * (691.0 / 32760.0 - inv2 / 12.0))))))
    return np.log(z) - 0.5 / z + series - recur


def trigamma_np(x: np.ndarray) -> np.ndarray:
    """psi'(x) for an array of x > 0 (same recurrence and series as :func:`trigamma_scalar`)."""
    z, recur = _shift_up(x, lambda v: 1.0 / (v * v))
    inv = 1.0 / z
    inv2 = inv * inv
    series = inv * inv2 * (1.0 / 6.0 + inv2 * (-1.0 / 30.0 + inv2 * (1.0 / 42.0 + inv2 * (
        -1.0 / 30.0 + inv2 * (5.0 / 66.0 + inv2 * (-691.0 / 2730.0 + inv2 * 7.0 / 6.0))))))
    return inv + 0.5 * inv2 + series + recur


def _stirling_rest(x: np.ndarray) -> np.ndarray:
    """ln Gamma(x + 1) less Stirling's formula for it, for an array of x > 0."""
    few = np.minimum(x, 100.0)
    exact = lgamma_np(few + 1.0) - (few + 0.5) * np.log(few) + few - 0.5 * math.log(2.0 * math.pi)
    return np.where(x > 100.0, (1.0 / 12.0 - (1.0 / 360.0 - 1.0 / (1260.0 * x * x)) / (x * x)) / x, exact)


def _surprise(x: np.ndarray, above: np.ndarray) -> np.ndarray:
    """``x ln(x / m) + m - x`` for an expectation ``m = x - above``, without cancellation where both are close."""
    m = x - above
    v = above / (x + m)
    square = np.minimum(v * v, 0.01)
    series = sum(square**j / (2 * j + 1) for j in range(1, 9))
    return np.where(np.abs(v) < 0.1, v * (above + 2.0 * x * series), x * np.log(x / m) - above)


def log_poisson_np(y: np.ndarray, mu: np.ndarray) -> np.ndarray:
    """Log probability of counts ``y`` with means ``mu``.

    Loader's saddle-point form (2000): large terms never cancel, so that counts of many millions lose no digits.
    """
    some = np.where(y > 0, y, 1.0)
    seen = -_stirling_rest(some) - _surprise(some, some - mu) - 0.5 * np.log(2.0 * math.pi * some)
    return np.where(y > 0, seen, -mu)


def log_negbin_np(y: np.ndarray, mu: np.ndarray, alpha: float) -> np.ndarray:
    """Log probability of counts ``y`` with means ``mu`` and variances ``mu + alpha mu^2``, in the same form."""
    r = np.full(len(y), 1.0 / alpha)
    some = np.where(y > 0, y, 1.0)
    n, above = some + r, (some - mu) * (r / (r + mu))
    seen = (_stirling_rest(n) - _stirling_rest(r) - _stirling_rest(some) - _surprise(r, -above) - _surprise(some, above)
            - 0.5 * np.log(2.0 * math.pi * some * (n / r)))
    return np.where(y > 0, seen, -r * np.log1p(mu / r))
