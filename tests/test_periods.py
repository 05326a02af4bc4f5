"""Yearly rates, lasting excess, hidden causes, casualty ratios and the hand-off table against pandas."""

import math
import os

import numpy as np
import pytest

from ratescope.operators import exposure
from ratescope.plans import explore, inputs, models

UNIT = ["province", "district"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(spark, data_dir, request):
    folder = os.path.join(data_dir, request.param)
    return folder, inputs.clean_incidents(spark, folder).toPandas()


def _same(a, b):
    return (a is None or a != a) and (b is None or b != b) or a == pytest.approx(b, abs=0.0051)


def test_locally_hidden_causes(spark, case):
    folder, clean = case
    rows = clean[(clean["cause_l"] == "부주의") & clean["cause_s"].notna()]
    county = rows["district"].str.endswith("군")
    parts = {"overall": rows, "county": rows[county.eq(True)], "urban": rows[county.eq(False)]}
    counts = {k: v["cause_s"].value_counts() for k, v in parts.items()}
    place = {k: {c: i + 1 for i, c in enumerate(sorted(n.index, key=lambda c, n=n: (-n[c], c)))} for k, n in counts.items()}
    got = explore.locally_hidden_causes(spark, folder).collect()
    assert len(got) == len(counts["overall"])
    for r in got:
        found = [place[k].get(r.cause_s) for k in parts]
        assert [r.overall_rank, r.county_rank, r.urban_rank] == found and r.n_events == counts["overall"][r.cause_s]
        assert r.hidden == (found[0] > 8 and any(f and f <= 8 for f in found[1:]))
        share = [100 * counts[k].get(r.cause_s, 0) / len(parts[k]) for k in ("county", "urban")]
        assert (r.county_pct, r.urban_pct) == pytest.approx(share, abs=0.0501)
        assert r.gap_pp == pytest.approx(r.county_pct - r.urban_pct, abs=1e-9)


def test_casualty_rate_ratios(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = models.casualty_rate_ratios(spark, folder).toPandas()
    assert got[["outcome", "level"]].values.tolist() == [[o, c] for o in ("deaths", "injuries") for c in ("city", "county")]
    table = inputs.model_inputs(spark, folder).toPandas()
    x = np.column_stack([np.ones(len(table)), table[models.SPECS["C"]].to_numpy(float)])
    for outcome, rows in got.groupby("outcome"):
        alpha, y = rows["alpha"].iloc[0], table[outcome].to_numpy(float)
        beta = np.zeros(x.shape[1])
        beta[0] = math.log(y.sum() / table["event_count"].sum())
        for _ in range(200):  # Fisher scoring for the coefficients at the reported alpha
            mu = np.exp(x @ beta) * table["event_count"].to_numpy(float)
            w = mu / (1 + alpha * mu)
            beta += np.linalg.solve((x * w[:, None]).T @ x, x.T @ ((y - mu) / (1 + alpha * mu)))
        assert rows["rate_ratio"].tolist() == pytest.approx(np.exp(beta[-2:]).tolist(), rel=1e-5)
        assert (rows["ci_low"] < rows["rate_ratio"]).all() and (rows["rate_ratio"] < rows["ci_high"]).all()


def test_outcome_that_never_occurs_has_no_ratio(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    none = inputs.model_inputs(spark, folder).selectExpr("* except (deaths, injuries)", "0L as deaths", "0L as injuries")
    with inputs.shared_tables(folder, model=none):
        got = models.casualty_rate_ratios(spark, folder).toPandas()
    assert len(got) == 4 and got.drop(columns=["outcome", "level"]).isna().all(axis=None)
