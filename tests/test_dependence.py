"""Dependent predictors, runaway fits, a second optimiser, and contingency tables with empty cells."""

import numpy as np
import pytest

from ratescope.operators import glm
from ratescope.operators.collinearity import DependentPredictors, dependent_predictors


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    made = []
    for i in range(200):
        a, c = rng.random(), float(i % 3 == 0)
        made.append((int(rng.negative_binomial(2, 0.2)), a, 1 - a, c, 5000.0, 0 if i % 4 == 0 else int(rng.poisson(3)), float(i % 4 == 0), 1e6 + a))
    return spark.createDataFrame(made, "y int, a double, b double, c double, same double, z int, never double, far double")


def test_dependent_predictors_are_named(rows):
    found = dependent_predictors(rows, {"one": ["a", "b"], "two": ["a", "c"], "three": ["same", "c"], "four": ["c", "a", "far"], "none": []})
    assert found == {"one": ["b"], "three": ["same"], "four": ["far"]}


@pytest.mark.parametrize("fit", [glm.fit_poisson_many, glm.fit_negbin_many])
def test_fits_without_a_single_maximum_give_no_numbers(rows, fit):
    with pytest.raises(DependentPredictors, match="sum: b"):
        fit(rows, "y", {"sum": ["a", "b"], "good": ["a"]})
    with pytest.raises(RuntimeError, match="level"):
        fit(rows.where("never = 1 or z > 0"), "z", {"level": ["never"]})
    fits = fit(rows, "y", {"sum": ["a", "b"], "good": ["a", "c"]}, strict=False)
    assert not fits["sum"].converged and np.isnan(fits["sum"].beta).all() and fits["sum"].n == 200
    assert fits["good"].converged and list(fits) == ["sum", "good"]


def test_the_second_search_finds_the_same_maximum(rows):
    specs = {"ac": ["a", "c"], "a": ["a"]}
    one = glm.fit_negbin_many(rows, "y", specs)
    two = glm.fit_negbin_many(rows, "y", specs, solver=glm.QuasiNewton, start_alpha=1.0, max_iter=500)
    for name in specs:
        assert two[name].converged and two[name].iterations > one[name].iterations
        assert np.allclose(one[name].beta, two[name].beta, atol=1e-5) and one[name].alpha == pytest.approx(two[name].alpha, abs=1e-5)
