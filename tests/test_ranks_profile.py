import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratescope.operators import ranks

KNOWN = [1, 2, 3, 4, 7, 9, 15, 40]


def test_midrank_known(spark):
    df = spark.createDataFrame([(float(v),) for v in [10, 20, 20, 30]], "v double")
    got = sorted(r["rank"] for r in ranks.with_midrank(df, "v").collect())
    assert got == [1.0, 2.5, 2.5, 4.0]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=3, max_size=60), st.integers(1, 7))
def test_midranks_sum_and_partition_independence(spark, values, parts):
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(parts)
    r = ranks.with_midrank(df, "v", buckets=3).toPandas()
    n = len(values)
    assert r["rank"].sum() == pytest.approx(n * (n + 1) / 2)
    assert np.allclose(sorted(r["rank"]), sorted(pd.Series(values, dtype=float).rank()))


def test_quantiles_match_pandas(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.integers(0, 4, 400), "v": rng.integers(0, 50, 400).astype(float)})
    got = ranks.exact_quantiles(spark.createDataFrame(pdf), "v", [0.01, 0.25, 0.5, 0.99], ["g"],
                                buckets=5).toPandas()
    for _, row in got.iterrows():
        expect = pdf[pdf.g == row.g].v.quantile(row.prob)
        assert row["quantile"] == pytest.approx(expect)


def test_positions_of_long_runs_of_ties(spark, monkeypatch):
    monkeypatch.setattr(ranks, "TIED_PIECE", 4)
    df = spark.createDataFrame([(float(v),) for v in [1] * 9 + [2] * 4 + [3] + [4] * 5], "v double")
    got = sorted((r.i, r.v, r.n) for r in ranks.order_positions(df, "v").collect())
    assert got == [(i + 1, v, 19) for i, v in enumerate([1.0] * 9 + [2.0] * 4 + [3.0] + [4.0] * 5)]


def test_ranks_of_rows_with_common_and_missing_values(spark, monkeypatch):
    monkeypatch.setattr(ranks, "COMMON_VALUES", 2)
    values = [1.0] * 30 + [2.0] * 20 + [3.0, 4.0, 4.0, None, float("nan"), None]
    table = pd.DataFrame({"g": ["a", "b"] * 28, "v": values})
    df = spark.createDataFrame([(g, None if i in (53, 55) else v) for i, (g, v) in enumerate(zip(table.g, values, strict=True))], "g string, v double")
    got = ranks.with_midrank(df, "v", ["g"]).toPandas()
    table["rank"] = table.groupby("g")["v"].rank()
    order = ["g", "v", "rank"]
    pd.testing.assert_frame_equal(got.sort_values(order, ignore_index=True), table.sort_values(order, ignore_index=True))
