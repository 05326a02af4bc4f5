import math
import statistics

import pytest
from pyspark.sql import functions as F

from ratescope.functions import columns as C
from ratescope.functions import distributions as D
from ratescope.functions import special as S


def test_special_functions_match_reference_values(spark):
    xs = [0.05, 0.5, 1.0, 2.2, 7.0, 33.3, 333.0, 5333.5]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select("x", S.lgamma(F.col("x")).alias("lg"), S.digamma(F.col("x")).alias("dg"),
                     S.trigamma(F.col("x")).alias("tg")).collect()
    for r in rows:
        assert r.lg == pytest.approx(math.lgamma(r.x), abs=1e-10)
        h = 1e-6 * max(1.0, r.x)
        assert r.dg == pytest.approx(S.digamma_scalar(r.x), rel=1e-12)
        assert r.tg == pytest.approx(S.trigamma_scalar(r.x), rel=1e-12)
        numeric = (math.lgamma(r.x + h) - math.lgamma(r.x - h)) / (2 * h)
        assert r.dg == pytest.approx(numeric, rel=1e-5, abs=1e-6)
    assert S.digamma_scalar(1.0) == pytest.approx(-0.5772156649015329, abs=1e-14)
    assert S.trigamma_scalar(1.0) == pytest.approx(math.pi ** 2 / 6, abs=1e-14)


def test_normal_cdf_and_quantile(spark):
    zs = [-9.0, -5.0, -1.0, -0.3, 0.0, 0.2, 1.5, 3.0]
    rows = spark.createDataFrame([(z,) for z in zs], "z double").select(
        "z", S.norm_cdf(F.col("z")).alias("c")).collect()
    for r in rows:
        assert r.c == pytest.approx(0.5 * math.erfc(-r.z / math.sqrt(2)), abs=1e-14)
    ps = [1e-10, 0.001, 0.3, 0.5, 0.77, 0.999999]
    rows = spark.createDataFrame([(p,) for p in ps], "p double").select(
        "p", S.norm_ppf(F.col("p")).alias("q")).collect()
    for r in rows:
        assert r.q == pytest.approx(statistics.NormalDist().inv_cdf(r.p), abs=1e-12)


def test_tail_probabilities():
    assert D.chi2_sf(20.0, 2) == pytest.approx(math.exp(-10.0), rel=1e-12)
    assert D.chi2_sf(7.2, 2) == pytest.approx(0.027324, abs=1e-6)
    assert D.chi2_sf(16.0, 16) == pytest.approx(0.4529608, abs=1e-6)
    assert D.t_two_sided(2.228138852, 10) == pytest.approx(0.05, abs=1e-8)
    assert D.norm_two_sided(1.959964) == pytest.approx(0.05, abs=1e-6)


@pytest.mark.parametrize("x", [1e-9, 0.3, 2.0, 17.0, 90.0, 700.0])
def test_chi_square_tail_matches_closed_forms(x):
    assert D.chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-11)
    for df in (2, 4, 40, 200):  # a Poisson sum for even degrees of freedom
        terms = [math.exp(k * math.log(x / 2) - x / 2 - math.lgamma(k + 1)) for k in range(df // 2)]
        assert D.chi2_sf(x, df) == pytest.approx(math.fsum(terms), rel=1e-10)


@pytest.mark.parametrize("t", [0.0, 1e-6, 0.4, 3.0, 50.0, 1e8])
def test_t_tail_matches_closed_forms(t):
    assert D.t_two_sided(t, 1) == pytest.approx(2 / math.pi * math.atan2(1, t), rel=1e-11)
    root = math.sqrt(2 + t * t)
    assert D.t_two_sided(-t, 2) == pytest.approx(2 / (root * (root + t)), rel=1e-11)


def test_tails_of_very_large_degrees_of_freedom():
    for df in (1e6, 1e10):
        for z in (-3.0, 0.0, 2.0):
            # Wilson and Hilferty: the cube root of a chi-square share is nearly normal.
            x = df * (1 - 2 / (9 * df) + z * math.sqrt(2 / (9 * df))) ** 3
            assert D.chi2_sf(x, df) == pytest.approx(0.5 * math.erfc(z / math.sqrt(2)), rel=1e-4)
        assert D.t_two_sided(2.5, df) == pytest.approx(D.norm_two_sided(2.5), rel=1e-4)
    assert D.chi2_sf(0.0, 3) == 1.0 and D.chi2_sf(math.inf, 3) == 0.0 and D.t_two_sided(math.inf, 3) == 0.0


def test_parse_number_and_labels(spark):
    df = spark.createDataFrame([("1,234",), ("",), ("nan",), ("x",), (None,), ("-",)], "s string")
    got = [r.v for r in df.select(C.parse_number(F.col("s")).alias("v")).collect()]
    assert got == [1234.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    # Labels are made up for the test; U+3000 is the ideographic space.
    labels = spark.createDataFrame([("P C W (123)",), ("P　C (99) ",), ("P  (1)",)], "s string")
    rows = labels.select(C.split_tokens(C.strip_code(F.col("s"))).alias("t")).collect()
    assert [r.t for r in rows] == [["P", "C", "W"], ["P", "C"], ["P"]]


def test_parse_local_timestamp(spark):
    df = spark.createDataFrame([("2024-02-29 23:59:59",), ("2023-02-29 01:00:00",), ("bad",),
                                (None,)], "s string")
    got = [r.t for r in df.select(C.parse_local_timestamp(F.col("s")).alias("t")).collect()]
    assert str(got[0]) == "2024-02-29 23:59:59" and got[1:] == [None, None, None]
    assert dict(df.select(C.parse_local_timestamp(F.col("s")).alias("t")).dtypes)["t"] == \
        "timestamp_ntz"


def test_row_key_separates_null_from_text_and_keeps_equal_rows_equal(spark):
    # Made-up rows: a null against the text "null", a swapped pair, an exact repeat.
    df = spark.createDataFrame([(None, "x", 1), ("null", "x", 1), ("x", None, 1), ("x", None, 1),
                                (None, None, None)], "a string, b string, c long")
    keys = [r.k for r in df.select(C.row_key(df.columns).alias("k")).collect()]
    assert keys[2] == keys[3]
    assert len({keys[0], keys[1], keys[2], keys[4]}) == 4
    assert all(len(k) == 32 for k in keys)


def test_parse_local_timestamp_rejects_other_layouts(spark):
    bad = ["2024-2-29 23:59:59", "2024-02-29T23:59:59", "2024-02-29 23:59:59 ", " 2024-02-29 23:59:59",
           "2024-13-01 00:00:00", "2024-01-01 24:00:00", "2024/01/01 00:00:00", "2024-01-01"]
    df = spark.createDataFrame([(s,) for s in bad] + [("2020-01-01 00:00:00",)], "s string")
    got = [r.t for r in df.select(C.parse_local_timestamp(F.col("s")).alias("t")).collect()]
    assert got[:-1] == [None] * len(bad) and str(got[-1]) == "2020-01-01 00:00:00"
