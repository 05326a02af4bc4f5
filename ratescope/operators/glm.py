"""Count regression with a log link and an exposure offset: Poisson and NB2.

MLlib has Poisson GLMs but no negative binomial, and its GLM summary does not
give the observed-information standard errors of a joint (beta, alpha) fit. Both
families are fitted here by Newton's method with step halving, where each
iteration is ONE Spark job over the model table returning the
log-likelihood, the score vector and the Hessian (a (p+1) x (p+1) matrix).
Every partition sums its own rows with NumPy (Spark has no log-gamma,
digamma or trigamma) and only those fixed-size sums are combined and reach
the driver, so the fit scales with the number of rows like any aggregate.

NB2: Var(y) = mu + alpha * mu^2, r = 1/alpha, s = 1 + alpha * mu,
ll = sum[lnG(y+r) - lnG(r) - lnG(y+1) + y ln(alpha mu) - (y+r) ln s].
Newton runs in (beta, ln alpha); standard errors come from the inverse
observed information in (beta, alpha) at the maximum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.functions.distributions import norm_two_sided
from ratescope.functions.special import (digamma_np, digamma_scalar, log_negbin_np, log_poisson_np, trigamma_np,
                                         trigamma_scalar)
from ratescope.operators.collinearity import DependentPredictors, dependent_predictors
from ratescope.operators.ranks import present

Z95 = 1.959964
# Overdispersion that doubles can tell from none, and from counts without a mean.
LEAST_ALPHA, LARGEST_ALPHA = 1e-10, 1e6


@dataclass
class CountFit:
    """A fitted count model; its reports and scores are DataFrames or column expressions."""

    family: str
    y: str
    xs: list[str]
    offset: str | None
    beta: np.ndarray
    alpha: float | None
    cov: np.ndarray
    loglik: float
    n: int
    iterations: int
    converged: bool
    boundary: bool = False
    notes: list[str] = field(default_factory=list)

    @property
    def terms(self) -> list[str]:
        return ["intercept", *self.xs]

    @property
    def p(self) -> int:
        return len(self.terms)

    @property
    def k(self) -> int:
        """Estimated parameters: coefficients, plus alpha for NB2."""
        return self.p + (1 if self.family == "negbin" else 0)

    @property
    def aic(self) -> float:
        return -2.0 * self.loglik + 2.0 * self.k

    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))

    def estimate(self, term: str) -> tuple[float, float]:
        """(estimate, standard error) of a term, ``alpha`` included for NB2."""
        se = self.std_errors()
        if term == "alpha":
            return float(self.alpha or 0.0), float(se[self.p]) if self.family == "negbin" else 0.0
        i = self.terms.index(term)
        return float(self.beta[i]), float(se[i])

    def linear_predictor(self) -> Column:
        eta = F.lit(float(self.beta[0]))
        for b, x in zip(self.beta[1:], self.xs):
            eta = eta + F.lit(float(b)) * F.col(x).cast("double")
        if self.offset:
            eta = eta + F.col(self.offset)
        return eta

    def mean(self) -> Column:
        """Expected count ``exp(x.b + offset)`` as a column expression."""
        return F.exp(self.linear_predictor())

    def coefficient_rows(self, include_alpha: bool = True) -> list[tuple]:
        se = self.std_errors()
        names = list(self.terms)
        ests = [float(b) for b in self.beta]
        if include_alpha and self.family == "negbin":
            names.append("alpha")
            ests.append(float(self.alpha))
        rows = []
        for i, (name, est) in enumerate(zip(names, ests)):
            s = float(se[i])
            z = est / s if s > 0 else None
            rows.append((name, est, s, z, norm_two_sided(z), est - Z95 * s, est + Z95 * s))
        return rows


def _design(df: DataFrame, y: str, xs: Sequence[str], offset: str | None) -> DataFrame:
    """Columns ``_y``, ``_x<i>`` and ``_off`` over rows with y and the offset present.

    Rows with a missing predictor are kept; each fit counts only rows where all
    of its own predictors are present.
    """
    cols = [F.col(y).cast("double").alias("_y")]
    cols += [F.col(x).cast("double").alias(f"_x{i}") for i, x in enumerate(xs)]
    cols.append((F.col(offset).cast("double") if offset else F.lit(0.0)).alias("_off"))
    return df.select(*cols).where(present(F.col("_y")) & present(F.col("_off")))


def _partition_stats(family: str, points: dict[int, tuple[tuple[int, ...], np.ndarray, float | None]],
                     pdf: pd.DataFrame) -> dict[int, np.ndarray]:
    """Log-likelihood, score and Hessian sums of each spec over one batch of design rows.

    Returns per spec the vector ``[n, ll, g..., H (row-major)...]`` in the
    (beta[, alpha]) parametrisation.
    """
    y = pdf["_y"].to_numpy(dtype=float)
    off = pdf["_off"].to_numpy(dtype=float)
    out = {}
    for k, (idx, beta, alpha) in points.items():
        ok = np.ones(len(y), dtype=bool)
        cols = [np.ones(len(y))]
        for j in idx:
            xj = pdf[f"_x{j}"].to_numpy(dtype=float)
            ok &= ~np.isnan(xj)
            cols.append(xj)
        X = np.column_stack(cols)[ok]
        yk = y[ok]
        eta = X @ np.asarray(beta, dtype=float) + off[ok]
        mu = np.exp(eta)
        if family == "poisson":
            ll = float(np.sum(log_poisson_np(yk, mu)))
            g = X.T @ (yk - mu)
            h = -(X.T * mu) @ X
        else:
            a = float(alpha)
            r = 1.0 / a
            s_ = 1.0 + a * mu
            yr = yk + r
            G = np.log(s_) - (digamma_np(yr) - digamma_scalar(r))
            dtri = trigamma_np(yr) - trigamma_scalar(r)
            ll = float(np.sum(log_negbin_np(yk, mu, a)))
            p = X.shape[1]
            g = np.empty(p + 1)
            g[:p] = X.T @ ((yk - mu) / s_)
            g[p] = np.sum(G / (a * a) + (yk - mu) / (a * s_))
            h = np.empty((p + 1, p + 1))
            h[:p, :p] = -(X.T * (mu * (1.0 + a * yk) / (s_ * s_))) @ X
            h[:p, p] = h[p, :p] = -(X.T @ (mu * (yk - mu) / (s_ * s_)))
            h[p, p] = np.sum(mu / (a * a * s_) + dtri / a ** 4 - 2.0 * G / a ** 3
                             - (yk - mu) * (1.0 + 2.0 * a * mu) / ((a * s_) ** 2))
        out[k] = np.concatenate([[float(ok.sum()), ll], g, h.ravel()])
    return out


def _evaluate(d: DataFrame, family: str, points: dict[int, tuple[tuple[int, ...], np.ndarray, float | None]]):
    """Log-likelihood, score and Hessian of several specs at their points: ONE job.

    Every partition of the design table sums its rows' contributions with
    NumPy (``mapInPandas``, Arrow batches) and emits one small vector per spec;
    a grouped sum adds the partition vectors, so only
    ``specs x (1 + (p+1) + (p+1)^2)`` numbers reach the driver whatever the
    number of rows. The plan is the same at every iteration, so no large
    expression is re-planned or re-compiled. ``points`` maps spec number to
    (design indices, beta, alpha). Returns ``{k: (ll, g, h, n)}``.
    """
    pts = {k: (tuple(idx), np.asarray(b, dtype=float), a) for k, (idx, b, a) in points.items()}

    def partials(batches):
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            for k, vec in _partition_stats(family, pts, pdf).items():
                acc[k] = vec if k not in acc else acc[k] + vec
        for k, vec in acc.items():
            yield pd.DataFrame({"k": np.full(len(vec), k, dtype=np.int32),
                                "i": np.arange(len(vec), dtype=np.int32), "v": vec})

    rows = (d.mapInPandas(partials, "k int, i int, v double")
            .groupBy("k", "i").agg(F.sum("v").alias("v")).collect())
    sums: dict[int, dict[int, float]] = {}
    for row in rows:
        sums.setdefault(row["k"], {})[row["i"]] = row["v"]
    out = {}
    for k, (idx, beta, _) in pts.items():
        size = len(beta) + (1 if family == "negbin" else 0)
        got = sums.get(k, {})
        vec = np.array([got.get(i, 0.0) for i in range(2 + size + size * size)])
        out[k] = (float(vec[1]), vec[2:2 + size], vec[2 + size:].reshape(size, size), int(vec[0]))
    return out


def _newton_direction(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Ascent direction from the Hessian, regularised until the information is positive."""
    info = -h
    ridge = 0.0
    scale = max(1e-12, float(np.max(np.abs(np.diag(info)))))
    for _ in range(60):
        try:
            chol = np.linalg.cholesky(info + ridge * np.eye(len(g)))
            return np.linalg.solve(chol.T, np.linalg.solve(chol, g))
        except np.linalg.LinAlgError:
            ridge = scale * 1e-8 if ridge == 0.0 else ridge * 10.0
    raise np.linalg.LinAlgError("information matrix is singular")


class Newton:
    """Newton ascent with step halving for one spec; the caller evaluates candidates.

    Where a likelihood has no finite maximum, it stops rising while the steps stay long; such a fit
    ends without having converged.
    """

    def __init__(self, theta: np.ndarray, max_iter: int, tol: float):
        self.theta, self.max_iter, self.tol = theta, max_iter, tol
        self.ll = None
        self.g = self.h = None
        self.step = None
        self.t = 1.0
        self.iterations = 0
        self.done = False
        self.converged = False
        self.runaway = 0

    def direction(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return _newton_direction(g, h)

    def candidate(self) -> np.ndarray:
        return self.theta if self.step is None else self.theta + self.t * self.step

    def update(self, ll: float, g: np.ndarray, h: np.ndarray) -> None:
        if self.step is not None and not (np.isfinite(ll) and ll >= self.ll - 1e-12 * abs(self.ll)):
            if self.t > 1e-6:
                self.t /= 2.0
                return
            self.done = True
            return
        if self.step is not None:
            self.theta = self.theta + self.t * self.step
            self.iterations += 1
        step = self.direction(g, h)
        self.ll, self.g, self.h = ll, g, h
        decrement = float(g @ step)
        largest = float(np.max(np.abs(step)))
        # The decrement bounds the log-likelihood error; the step bound keeps weakly
        # identified coefficients (few events) accurate too.
        if (decrement < self.tol * (1.0 + abs(ll)) and largest < math.sqrt(self.tol)) \
                or largest < self.tol:
            self.converged, self.done = True, True
            return
        self.runaway = self.runaway + 1 if decrement < self.tol * (1.0 + abs(ll)) and largest > 0.1 else 0
        if self.iterations >= self.max_iter or self.runaway == 5:
            self.done = True
            return
        self.step, self.t = step, 1.0


class QuasiNewton(Newton):
    """Ascent that learns the curvature from the change of the gradient (Broyden, Fletcher, Goldfarb, Shanno).

    Second derivatives are used at the first point only, so it checks ``Newton`` independently.
    """

    def __init__(self, theta: np.ndarray, max_iter: int, tol: float):
        super().__init__(theta, max_iter, tol)
        self.inverse = None

    def direction(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        if self.inverse is None:
            values, vectors = np.linalg.eigh(-h)
            values = np.maximum(np.abs(values), 1e-8 * np.abs(values).max() or 1.0)
            self.inverse = vectors / values @ vectors.T
        else:
            moved, turned = self.t * self.step, self.g - g
            along = float(moved @ turned)
            if along > 1e-14 * np.linalg.norm(moved) * np.linalg.norm(turned):
                keep = np.eye(len(g)) - np.outer(moved, turned) / along
                self.inverse = keep @ self.inverse @ keep.T + np.outer(moved, moved) / along
        return self.inverse @ g


def _covariance(info: np.ndarray) -> np.ndarray:
    """Inverse of the information; without one, nothing is known about the spread."""
    try:
        return np.linalg.inv(info)
    except np.linalg.LinAlgError:
        return np.full(info.shape, np.nan)


def _without_dependent(family: str, df: DataFrame, y: str, specs: dict[str, Sequence[str]], offset: str | None,
                       strict: bool) -> tuple[dict[str, Sequence[str]], dict[str, CountFit]]:
    """Specs whose predictors are independent, and empty fits for the others (an error if ``strict``)."""
    used = df.where(present(F.col(y).cast("double")))
    used = used.where(present(F.col(offset).cast("double"))) if offset else used
    found = dependent_predictors(used, specs)
    if found and strict:
        raise DependentPredictors(found)
    none = {}
    for name, cols in found.items():
        complete = used
        for x in specs[name]:
            complete = complete.where(present(F.col(x).cast("double")))
        p = len(specs[name]) + 1
        none[name] = CountFit(family, y, list(specs[name]), offset, np.full(p, np.nan), None, np.full((p + 1, p + 1), np.nan),
                              math.nan, complete.count(), 0, False, notes=[f"dependent predictors: {', '.join(cols)}"])
    return {name: xs for name, xs in specs.items() if name not in found}, none


def _require_converged(fits: dict[str, CountFit]) -> None:
    """Raise an error that names the specifications without a finite maximum or whose fit stopped early."""
    early = [f"{name} ({fit.iterations} iterations)" for name, fit in fits.items() if not fit.converged]
    if early:
        raise RuntimeError(f"fits that did not converge: {', '.join(early)}")


def fit_poisson_many(df: DataFrame, y: str, specs: dict[str, Sequence[str]],
                     offset: str | None = None, max_iter: int = 100,
                     tol: float = 1e-12, strict: bool = True, solver: type[Newton] = Newton,
                     checked: bool = False) -> dict[str, CountFit]:
    """Poisson fits of several predictor sets, all iterating in the same aggregates.

    Dependent predictors and fits that don't converge raise an error; with ``strict`` off, such fits are
    returned with ``converged`` false. ``checked`` says that the predictors are known to be independent.
    """
    asked, none = list(specs), {}
    if not checked:
        specs, none = _without_dependent("poisson", df, y, specs, offset, strict)
    if not specs:
        return none
    all_xs = sorted({x for xs in specs.values() for x in xs})
    d = _design(df, y, all_xs, offset)
    names = list(specs)
    idx = {k: tuple(all_xs.index(x) for x in specs[n]) for k, n in enumerate(names)}
    tot = d.agg(F.sum("_y").alias("sy"), F.sum(F.exp("_off")).alias("se")).first()
    if not tot["se"]:
        raise ValueError("no usable rows to fit")
    b0 = math.log(max(tot["sy"], 1e-10) / tot["se"])
    solvers = {}
    for k in idx:
        theta = np.zeros(len(idx[k]) + 1)
        theta[0] = b0
        solvers[k] = solver(theta, max_iter, tol)
    n_rows = {}
    while True:
        active = {k: s for k, s in solvers.items() if not s.done}
        if not active:
            break
        res = _evaluate(d, "poisson", {k: (idx[k], s.candidate(), None) for k, s in active.items()})
        for k, s in active.items():
            ll, g, h, n = res[k]
            n_rows[k] = n
            s.update(ll, g, h)
    out = {}
    for k, name in enumerate(names):
        s = solvers[k]
        out[name] = CountFit("poisson", y, list(specs[name]), offset, s.theta, None,
                             _covariance(-s.h), s.ll, n_rows[k], s.iterations, s.converged)
    if strict:
        _require_converged(out)
    out |= none
    return {name: out[name] for name in asked}


def fit_negbin_many(df: DataFrame, y: str, specs: dict[str, Sequence[str]],
                    offset: str | None = None, max_iter: int = 200,
                    tol: float = 1e-12, start_tol: float = 1e-8, strict: bool = True, solver: type[Newton] = Newton,
                    start_alpha: float | None = None) -> dict[str, CountFit]:
    """NB2 fits of several predictor sets; each iteration is one aggregate for all of them.

    Each spec starts from its Poisson fit and the moment estimate of alpha and
    runs Newton in (beta, ln alpha). The Poisson fit is only a starting point, so
    it stops at ``start_tol``; the NB2 iterations then run to ``tol``. A spec
    whose data show no overdispersion at the Poisson fit is returned on the
    boundary: Poisson estimates (fitted to ``tol``), ``alpha = 0``. Steps that leave
    the range of alpha are halved; a fit that can't stay inside it raises an error, as do dependent
    predictors. With ``strict`` off, such fits are returned with ``converged`` false. With
    ``start_alpha``, the search starts there and without any effect of the predictors instead.
    """
    asked = list(specs)
    specs, none = _without_dependent("negbin", df, y, specs, offset, strict)
    if not specs:
        return none
    pois = fit_poisson_many(df, y, specs, offset, tol=start_tol, strict=False, solver=solver, checked=True)
    all_xs = sorted({x for xs in specs.values() for x in xs})
    d = _design(df, y, all_xs, offset)
    names = list(specs)
    idx = {k: tuple(all_xs.index(x) for x in specs[n]) for k, n in enumerate(names)}
    moments = []
    for k, name in enumerate(names):
        fit = pois[name]
        mu = F.exp(F.lit(float(fit.beta[0])) + F.col("_off") + sum(
            (F.lit(float(b)) * F.col(f"_x{j}") for b, j in zip(fit.beta[1:], idx[k])), F.lit(0.0)))
        ok = F.lit(True)
        for j in idx[k]:
            ok = ok & present(F.col(f"_x{j}"))
        moments += [F.sum(F.when(ok, (F.col("_y") - mu) ** 2 - F.col("_y"))).alias(f"num{k}"),
                    F.sum(F.when(ok, mu * mu)).alias(f"den{k}")]
    mom = d.agg(F.log(F.greatest(F.sum("_y"), F.lit(1e-10)) / F.sum(F.exp("_off"))).alias("common"), *moments).first()
    common = mom["common"]
    out: dict[str, CountFit] = {}
    solvers = {}
    boundary = [name for k, name in enumerate(names)
                if mom[f"num{k}"] is None or mom[f"num{k}"] <= LEAST_ALPHA * mom[f"den{k}"]]
    if boundary and start_tol != tol:
        pois.update(fit_poisson_many(df, y, {n: specs[n] for n in boundary}, offset, tol=tol, strict=strict, solver=solver,
                                     checked=True))
    for k, name in enumerate(names):
        num, den = mom[f"num{k}"], mom[f"den{k}"]
        if name in boundary:
            fit = pois[name]
            p = len(fit.beta)
            cov = np.zeros((p + 1, p + 1))
            cov[:p, :p] = fit.cov
            out[name] = CountFit("negbin", y, list(specs[name]), offset, fit.beta, 0.0, cov,
                                 fit.loglik, fit.n, 0, fit.converged, boundary=True,
                                 notes=["no overdispersion at the Poisson fit; alpha on the boundary 0"])
            continue
        theta = np.append(pois[name].beta, math.log(min(num / den, LARGEST_ALPHA)))
        if start_alpha is not None:
            theta = np.array([common] + [0.0] * len(idx[k]) + [math.log(start_alpha)])
        solvers[k] = solver(theta, max_iter, tol)
    raw: dict[int, tuple] = {}
    while True:
        active = {k: s for k, s in solvers.items() if not s.done}
        if not active:
            break
        points = {}
        for k, s in active.items():
            cand = s.candidate()
            while not s.done and s.step is not None and not math.log(LEAST_ALPHA) <= cand[-1] <= math.log(LARGEST_ALPHA):
                s.update(-math.inf, s.g, s.h)
                cand = s.candidate()
            if s.done:
                continue
            points[k] = (idx[k], cand[:-1], math.exp(cand[-1]))
        res = _evaluate(d, "negbin", points) if points else {}
        for k in points:
            s = solvers[k]
            ll, g, h, n = res[k]
            a = points[k][2]
            p = len(points[k][1])
            # Chain rule from alpha to ln(alpha) for the Newton step.
            gl, hl = g.copy(), h.copy()
            gl[p] = a * g[p]
            hl[p, :p] = hl[:p, p] = a * h[p, :p]
            hl[p, p] = a * a * h[p, p] + a * g[p]
            s.update(ll, gl, hl)
            if s.ll == ll:
                raw[k] = (ll, g, h, n, a)
    for k, s in solvers.items():
        ll, g, h, n, a = raw[k]
        notes = [] if s.converged else [f"not converged after {s.iterations} iterations"]
        out[names[k]] = CountFit("negbin", y, list(specs[names[k]]), offset, s.theta[:-1], a,
                                 _covariance(-h), ll, n, s.iterations, s.converged,
                                 notes=notes)
    if strict:
        _require_converged(out)
    out |= none
    return {name: out[name] for name in asked}


def fit_poisson(df: DataFrame, y: str, xs: Sequence[str], offset: str | None = None,
                max_iter: int = 100, tol: float = 1e-12) -> CountFit:
    """Poisson log-link regression by Newton's method (one aggregate per iteration)."""
    return fit_poisson_many(df, y, {"fit": xs}, offset, max_iter, tol)["fit"]


def fit_negbin(df: DataFrame, y: str, xs: Sequence[str], offset: str | None = None,
               max_iter: int = 200, tol: float = 1e-12) -> CountFit:
    """NB2 regression: coefficients and alpha by joint maximum likelihood."""
    return fit_negbin_many(df, y, {"fit": xs}, offset, max_iter, tol)["fit"]


def coefficient_table(spark: SparkSession, fit: CountFit, include_alpha: bool = True) -> DataFrame:
    """Estimate, standard error, Wald z, two-sided p and 95% interval per term."""
    return spark.createDataFrame(
        fit.coefficient_rows(include_alpha),
        "term string, estimate double, std_error double, z double, p_value double, "
        "ci_low double, ci_high double")


def score(df: DataFrame, fit: CountFit) -> DataFrame:
    """Add ``predicted``, ``pearson_resid``, ``deviance_resid`` and ``excess`` columns.

    All four are column expressions with the fitted coefficients as literals.
    """
    y = F.col(fit.y).cast("double")
    alpha = float(fit.alpha or 0.0)
    out = df.withColumn("predicted", fit.mean())
    mu = F.col("predicted")
    var = mu + F.lit(alpha) * mu * mu
    ylogy = F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0))
    if fit.family == "negbin" and alpha > 0:
        r = F.lit(1.0 / alpha)
        dev = 2.0 * (ylogy - (y + r) * F.log((y + r) / (mu + r)))
    else:
        dev = 2.0 * (ylogy - (y - mu))
    return (out.withColumn("pearson_resid", (y - mu) / F.sqrt(var))
            .withColumn("_dev", dev)
            .withColumn("deviance_resid", F.signum(y - mu) * F.sqrt(F.greatest(F.col("_dev"),
                                                                              F.lit(0.0))))
            .withColumn("excess", y - mu).drop("_dev"))


def goodness_of_fit(df: DataFrame, fit: CountFit) -> dict:
    """Deviance and Pearson chi-square with their ratios to residual df (n - p)."""
    scored = score(_usable(df, fit), fit)
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.col("deviance_resid") ** 2).alias("deviance"),
                     F.sum(F.col("pearson_resid") ** 2).alias("pearson")).first()
    dof = row["n"] - fit.p
    return {"n": int(row["n"]), "p": fit.p, "deviance": row["deviance"], "pearson": row["pearson"],
            "deviance_df": row["deviance"] / dof if dof > 0 else None,
            "pearson_df": row["pearson"] / dof if dof > 0 else None}


def _usable(df: DataFrame, fit: CountFit) -> DataFrame:
    cond = present(F.col(fit.y).cast("double"))
    for x in fit.xs:
        cond = cond & present(F.col(x).cast("double"))
    if fit.offset:
        cond = cond & present(F.col(fit.offset).cast("double"))
    return df.where(cond)
