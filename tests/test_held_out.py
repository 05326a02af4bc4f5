import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratescope.operators import glm
from ratescope.plans import inputs, models


def test_provinces_are_predicted_from_the_others(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(120):
        shares, kind = rng.random(4), i % 3
        mu = 20 * np.exp(shares[0] + 0.5 * (kind == 2)) * rng.gamma(2.0, 0.5)
        rows.append(("abc"[i % 7 % 3], int(rng.poisson(mu)), *map(float, shares), float(kind == 1), float(kind == 2), 3.0))
    columns = ["careless_share", "residential_share", "winter_share", "forest_share", "is_city", "is_county"]
    df = spark.createDataFrame(rows, ["province", "event_count", *columns, "log_exposure"])
    monkeypatch.setattr(inputs, "model_inputs", lambda *_, **__: df)
    got = {(r.spec, r.province): r for r in models.held_out_provinces(spark, "").collect()}
    assert set(got) == {(s, p) for s in models.SPECS for p in "abc"}
    fit = glm.fit_negbin(df.where("province <> 'b'"), "event_count", models.SPECS["C"], "log_exposure")
    own = glm.score(df.where("province = 'b'"), fit).toPandas()
    r, row = 1 / fit.alpha, got["C", "b"]
    log_p = sum(math.lgamma(y + r) - math.lgamma(r) - math.lgamma(y + 1) + y * math.log(mu / (mu + r)) + r * math.log(r / (mu + r))
                for y, mu in zip(own.event_count, own.predicted, strict=True))
    assert (row.n_units, row.observed) == (len(own), own.event_count.sum())
    assert row.predicted == pytest.approx(own.predicted.sum(), rel=1e-6) and row.log_score == pytest.approx(log_p, rel=1e-6)
    assert row.total_score == pytest.approx(sum(got["C", p].log_score for p in "abc"))

    # Only province "a" has counties: without it, their effect can't be told.
    df = df.withColumn("is_county", F.when(F.col("province") == "a", F.col("is_county")).otherwise(0.0))
    got = {(r.spec, r.province): r for r in models.held_out_provinces(spark, "").collect()}
    assert got["B", "a"].predicted is None and got["B", "b"].predicted > 0
    assert got["B", "b"].total_score is None and got["base", "b"].total_score < 0
