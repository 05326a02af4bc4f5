"""Estimates from the unit tables of both programs, against tables made with pandas and the likelihood itself."""

import os
from fractions import Fraction

import numpy as np
import pytest

from ratescope.functions.special import digamma_scalar
from ratescope.plans import inputs, models

UNIT = ["province", "district"]


def _half_even(events: int, of: int) -> float:
    return float(round(Fraction(events, of), 4))


def _tables(spark, folder):
    clean = inputs.clean_incidents(spark, folder).toPandas()
    people = {(r.province, r.district): r.exposure for r in inputs.exposure(spark, folder).collect() if r.exposure > 0}
    for events, share, timed in ((clean, _half_even, True), (clean.drop_duplicates(), lambda a, b: a / b, False)):
        x, y, offset = [], [], []
        for (province, district), rows in events.groupby(UNIT):
            if (province, district) not in people:
                continue
            marks = [rows["cause_l"] == "부주의", rows["place_l"] == "주거", rows["event_ts"].dt.month.isin([12, 1, 2]),
                     rows["place_l"] == "임야"]
            county, ward = district.endswith("군"), district.endswith("구")
            x.append([1.0, *(share(int(m.sum()), len(rows)) for m in marks), float(not county and not ward), float(county)])
            y.append(int(rows["event_ts"].notna().sum()) if timed else len(rows))
            offset.append(np.log(people[province, district]))
        yield np.array(x), np.array(y, float), np.array(offset)


def test_estimates_are_the_maxima_of_both_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = models.two_program_check(spark, folder).toPandas()
    assert got.groupby("spec").size().to_dict() == {"base": 5, "A": 6, "B": 6, "C": 7}
    columns = {"base": [0, 1, 2, 3], "A": [0, 1, 2, 3, 4], "B": [0, 1, 2, 3, 6], "C": [0, 1, 2, 3, 5, 6]}
    for name, (x, y, offset) in zip(("first_estimate", "second_estimate"), _tables(spark, folder), strict=True):
        for spec, rows in got.groupby("spec"):
            *beta, alpha = rows[name]
            mu = np.exp(x[:, columns[spec]] @ np.array(beta) + offset)
            slope = x[:, columns[spec]].T @ ((y - mu) / (1 + alpha * mu))
            size = 1 / alpha
            by_size = sum(digamma_scalar(v + size) - digamma_scalar(size) + np.log(size / (size + m)) + 1 - (v + size) / (m + size)
                          for v, m in zip(y, mu, strict=True))
            assert np.abs(slope).max() < 1e-4 and abs(by_size * size) < 1e-4
    apart = (got["first_estimate"] - got["second_estimate"]).abs()
    assert (got["agree"] == (apart <= 1e-4)).all() and not got["agree"].all()


def test_without_a_maximum_nothing_agrees(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    one_unit = inputs.clean_incidents(spark, folder).where("province is null")
    with inputs.shared_tables(folder, clean=one_unit):
        got = models.two_program_check(spark, folder).collect()
    assert len(got) == 24 and not any(r.agree for r in got) and {r.first_estimate for r in got} == {None}


@pytest.mark.parametrize(("events", "of", "share"), [(1, 32, 0.0312), (3, 32, 0.0938), (2469, 20000, 0.1234)])
def test_exact_halves_go_to_the_even_digit(spark, events, of, share):
    assert _half_even(events, of) == share
    assert spark.sql(f"select bround({events}D / {of}D, 4)").first()[0] == share
