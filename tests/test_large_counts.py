import numpy as np

from ratescope.plans import inputs, models


def test_coefficient_drift_of_units_with_many_events(spark):
    """Made-up units with up to 10^11 events each, so that rounding shows in every fit."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(280):
        shares, kind = rng.uniform(size=4), i % 3
        mu = np.exp(rng.uniform(18.0, 26.0))
        rows.append((int(rng.poisson(rng.gamma(4.0, mu / 4.0))), float(np.log(mu)), *map(float, shares), int(kind == 1), int(kind == 2)))
    names = [*models.BASE, "forest_share"]
    model = spark.createDataFrame(rows, "event_count long, log_exposure double, " + ", ".join(f"{n} double" for n in names)
                                  + ", is_city int, is_county int").coalesce(1)
    with inputs.shared_tables("made-up", model=model):
        found = models.coefficient_drift(spark, "made-up").collect()
    assert len(found) == 5 + 6 + 6 + 7 and all(0.15 < r.estimate < 0.4 for r in found if r.term == "alpha")
