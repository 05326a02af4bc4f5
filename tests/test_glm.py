import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratescope.operators import glm


def test_poisson_known_answer(spark):
    df = spark.createDataFrame([(10.0, 100.0, 0), (20.0, 200.0, 0), (30.0, 100.0, 1),
                                (30.0, 200.0, 1)], "y double, e double, lv int") \
        .withColumn("off", F.log("e"))
    fit = glm.fit_poisson(df, "y", ["lv"], "off")
    assert fit.beta[0] == pytest.approx(math.log(0.1)) and math.exp(fit.beta[1]) == pytest.approx(2.0)


def _nb_data(spark, n=300, alpha=0.4, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.uniform(size=n)
    e = rng.uniform(1e4, 1e5, size=n)
    mu = np.exp(-6 + 1.5 * x) * e
    lam = rng.gamma(1 / alpha, alpha * mu)
    y = rng.poisson(lam)
    return spark.createDataFrame([(float(a), float(b), int(c)) for a, b, c in zip(x, e, y)],
                                 "x double, e double, y long").withColumn("off", F.log("e"))


def _nb_loglik(y, X, off, beta, alpha):
    mu = np.exp(X @ beta + off)
    r = 1 / alpha
    return sum(math.lgamma(a + r) - math.lgamma(r) - math.lgamma(a + 1) + a * math.log(alpha * m)
               - (a + r) * math.log(1 + alpha * m) for a, m in zip(y, mu))


def test_negbin_is_a_maximum_and_scaling_moves_only_intercept(spark):
    df = _nb_data(spark)
    fit = glm.fit_negbin(df, "y", ["x"], "off")
    assert fit.converged and 0.2 < fit.alpha < 0.7
    pdf = df.toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf.x])
    ll = _nb_loglik(pdf.y.values, X, pdf.off.values, fit.beta, fit.alpha)
    assert ll == pytest.approx(fit.loglik, rel=1e-10)
    for i in range(2):
        for s in (1e-4, -1e-4):
            b = fit.beta.copy()
            b[i] += s
            assert _nb_loglik(pdf.y.values, X, pdf.off.values, b, fit.alpha) < ll
    for s in (1e-4, -1e-4):
        assert _nb_loglik(pdf.y.values, X, pdf.off.values, fit.beta, fit.alpha + s) < ll
    scaled = glm.fit_negbin(df.withColumn("off", F.col("off") + math.log(10.0)), "y", ["x"], "off")
    assert scaled.beta[1] == pytest.approx(fit.beta[1], abs=1e-6)
    assert scaled.beta[0] == pytest.approx(fit.beta[0] - math.log(10.0), abs=1e-6)


def test_residual_known_values(spark):
    fit = glm.CountFit("negbin", "y", [], None, np.array([math.log(2.0)]), 0.5,
                       np.eye(2), 0.0, 1, 0, True)
    r = glm.score(spark.createDataFrame([(0.0,)], "y double"), fit).first()
    assert r.pearson_resid == pytest.approx(-1.0) and r.deviance_resid == pytest.approx(-1.665109, abs=1e-6)


def test_equidispersed_data_hits_the_boundary(spark):
    df = spark.createDataFrame([(float(v), 0.0) for v in [3, 4, 4, 5, 4, 3, 5, 4]], "y double, off double")
    fit = glm.fit_negbin(df, "y", [], "off")
    assert fit.boundary and fit.alpha == 0.0


def test_fit_does_not_depend_on_partitioning(spark):
    df = _nb_data(spark, n=200, seed=3)
    # A row with a missing predictor is left out of the fit, wherever it lands.
    odd = spark.createDataFrame([(None, 5e4, 7)], "x double, e double, y long") \
        .withColumn("off", F.log("e"))
    whole = df.unionByName(odd)
    one = glm.fit_negbin(whole.coalesce(1), "y", ["x"], "off")
    # More partitions than rows in some of them: several are empty.
    many = glm.fit_negbin(whole.repartition(37), "y", ["x"], "off")
    assert one.n == many.n == 200
    assert np.allclose(one.beta, many.beta, rtol=1e-9, atol=1e-12)
    assert one.alpha == pytest.approx(many.alpha, rel=1e-9)
    assert one.loglik == pytest.approx(many.loglik, rel=1e-12)
    assert np.allclose(one.cov, many.cov, rtol=1e-7)
    pois_one = glm.fit_poisson(whole.coalesce(1), "y", ["x"], "off")
    pois_many = glm.fit_poisson(whole.repartition(37), "y", ["x"], "off")
    assert np.allclose(pois_one.beta, pois_many.beta, rtol=1e-9)


def test_fits_converge_on_counts_of_many_millions(spark):
    """Made-up units with up to 10^8 events, where rounding of large terms must not hide the maximum."""
    rng = np.random.default_rng(3)
    x = rng.uniform(size=(300, 8))
    mu = np.exp(rng.uniform(8.0, 18.0, size=300) + 0.5 * x[:, 0])
    y = rng.poisson(rng.gamma(4.0, mu / 4.0))
    names = [f"x{i}" for i in range(8)]
    df = spark.createDataFrame([(int(c), float(m), *map(float, row)) for c, m, row in zip(y, np.log(mu), x)],
                               "y long, off double, " + ", ".join(f"{n} double" for n in names)).coalesce(1)
    fits = glm.fit_negbin_many(df, "y", {n: [n] for n in names} | {"none": []}, "off")
    assert all(fit.converged and 0.15 < fit.alpha < 0.4 for fit in fits.values())
