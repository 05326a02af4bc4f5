"""The end-to-end report publishes every table: equal to the stand-alone queries, and with the
values that NumPy and pandas compute from the published inputs."""

import math
import os
import statistics

import numpy as np
import pandas as pd
import pytest

from ratescope.plans import explore, models, report


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    folder = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path_factory.mktemp("report") / "tables")
    index = report.study_report(spark, folder, out, parallel=4).collect()
    return folder, {r.table_name: r for r in index}


@pytest.mark.parametrize("name,query", [
    ("monthly_unit_counts", explore.monthly_unit_counts),
    ("negbin_fit", models.negbin_fit),
    ("priority_units", models.priority_units),
])
def test_published_table_equals_query(spark, published, name, query):
    folder, index = published
    table = spark.read.parquet(index[name].path)
    alone = query(spark, folder)
    assert table.count() == index[name].n_rows
    assert _rows(table) == _rows(alone)


SHARES = ["careless_share", "residential_share", "winter_share"]
SPECS = {"base": SHARES, "A": [*SHARES, "forest_share"], "B": [*SHARES, "is_county"],
         "C": [*SHARES, "is_city", "is_county"]}
UNIT = ["province", "district"]
lgamma = np.vectorize(math.lgamma, otypes=[float])


@pytest.fixture(scope="module")
def tables(spark, published):
    """Published tables as pandas frames, and the raw event table."""
    folder, index = published
    frames = {name: spark.read.parquet(r.path).toPandas() for name, r in index.items()}
    return frames | {"raw": pd.read_parquet(os.path.join(folder, "fire_incidents.parquet"))}


def _mean(units, xs, beta):
    return np.exp(beta[0] + units[xs].to_numpy(float) @ np.asarray(beta[1:]) + units["log_exposure"].to_numpy())


def _negbin_loglik(units, xs, theta):
    y, alpha = units["event_count"].to_numpy(float), theta[-1]
    mu, r = _mean(units, xs, theta[:-1]), 1 / alpha
    return float(np.sum(lgamma(y + r) - math.lgamma(r) - lgamma(y + 1) + y * np.log(alpha * mu)
                        - (y + r) * np.log1p(alpha * mu)))


def _coefficients(tables, spec):
    rows = tables["coefficient_drift"].query("spec == @spec").set_index("term")
    return rows.loc[["intercept", *SPECS[spec], "alpha"]]


def _chi_square_tail(x, df):
    """Closed forms for one and two degrees of freedom, then two more at a time."""
    at, tail = (1, math.erfc(math.sqrt(x / 2))) if df % 2 else (2, math.exp(-x / 2))
    while at < df:
        tail += (x / 2) ** (at / 2) * math.exp(-x / 2) / math.gamma(at / 2 + 1)
        at += 2
    return tail


def test_changes_between_specifications(tables):
    last = {}
    for spec in SPECS:
        for term, row in _coefficients(tables, spec).iterrows():
            if term in last:
                assert row["change"] == pytest.approx(row["estimate"] - last[term], abs=1e-12)
            else:
                assert math.isnan(row["change"])
            last[term] = row["estimate"]
