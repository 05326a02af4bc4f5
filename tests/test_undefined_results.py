"""Statistics that data leave undefined, fits that stop early, and text that must survive as CSV."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from ratescope.functions.columns import is_number, parse_number
from ratescope.operators import glm


def test_only_plain_numbers_parse(spark):
    df = spark.createDataFrame([(t,) for t in ("1,234", "12d", "7f", "NaN", "-", "", None, " 5 ", "1e3")], "t string")
    got = df.select(is_number(F.col("t")), parse_number(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(True, 1234.0), *[(False, 0.0)] * 6, (True, 5.0), (True, 1000.0)]


def test_early_stop_raises(spark):
    df = spark.createDataFrame([(i % 7 + i // 3, float(i)) for i in range(40)], "y int, x double")
    with pytest.raises(RuntimeError, match="fit .1 iterations"):
        glm.fit_poisson(df, "y", ["x"], max_iter=1)


def test_weak_overdispersion_is_fitted_inside_its_range(spark):
    counts = [2, 9, 4, 5, 4, 3, 6, 4, 1, 8, 2, 7]
    df = spark.createDataFrame([(float(v), 0.0) for v in counts], "y double, off double")
    fit = glm.fit_negbin(df, "y", [], "off")
    assert fit.converged and glm.LEAST_ALPHA < fit.alpha < 1
