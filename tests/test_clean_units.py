import pytest

from ratescope.operators import clean, exposure, units
from ratescope.sources.tables import INCIDENT_SCHEMA

# Made-up incident rows for the tests; the place and cause words are the
# category values the share features look for.
BASE = ["2024-01-05 10:00:00", "P1", "A구", "t", "부주의", None, 0, 0, 0, 100, 40, 60,
        "주거", "m", "s"]


def rows(spark, *changes):
    out = []
    for ch in changes:
        r = list(BASE)
        for i, v in ch.items():
            r[i] = v
        out.append(tuple(r))
    return spark.createDataFrame(out, INCIDENT_SCHEMA)


def test_null_and_zero_damage_are_one_event_space_variants_are_two(spark):
    raw = rows(spark, {11: None}, {11: 0}, {2: "A 구", 11: None})
    out = clean.clean_events(raw).collect()
    assert len(out) == 2
    assert {r.district for r in out} == {"A구"}


def test_shares_count_nulls_in_denominator(spark):
    raw = rows(spark, {4: "부주의"}, {4: "기타"}, {4: None})
    u = units.unit_aggregates(clean.clean_events(raw)).first()
    assert u.careless_share == pytest.approx(1 / 3)


def test_winter_share(spark):
    raw = rows(spark, {0: "2023-11-30 12:00:00"}, {0: "2023-12-01 00:00:00"},
               {0: "2024-02-29 12:00:00"}, {0: "2024-03-01 00:00:00"})
    u = units.unit_aggregates(clean.clean_events(raw)).first()
    assert u.winter_share == pytest.approx(0.5)
    assert u.event_count == 4


def test_null_keys_group_but_never_match(spark):
    raw = rows(spark, {2: None}, {2: None})
    exp = spark.createDataFrame([("P1", None, 1000.0)], "province string, district string, exposure double")
    t = units.unit_table(clean.clean_events(raw), exp).collect()
    assert len(t) == 1 and t[0].event_count == 1 and t[0].exposure is None and t[0].rate_100k is None
    assert units.join_audit(units.unit_table(clean.clean_events(raw), exp)).count() == 1


def test_region_classes(spark):
    df = spark.createDataFrame([("가군",), ("나구",), ("다시",), ("다온",), (None,)], "district string")
    got = units.add_region_classes(df).collect()
    assert [(r.region_cat, r.region_type, r.is_county, r.is_city) for r in got] == [
        ("county", "county", 1, 0), ("ward", "urban", 0, 0), ("city", "urban", 0, 1),
        ("city", "urban", 0, 1), (None, None, 0, 0)]


def _export(spark, rows_, months):
    schema = "area_label string, " + ", ".join(f"{m} string" for m in months)
    return spark.createDataFrame(rows_, schema)


def test_exposure_label_rules(spark):
    # Made-up population exports: two months each.
    m1 = ["y2020m01_total_pop", "y2020m02_total_pop"]
    m2 = ["y2023m01_total_pop", "y2023m02_total_pop"]
    t1 = _export(spark, [
        ("누리도 가군 (1)", "100", ""),
        ("누리특별자치도 가군 (2)", "", "120"),
        ("누리도 (3)", "900", "900"),
        ("누리도 나군출장소 (4)", "5", "5"),
        ("다온특별자치시 (5)", "1,000", "1,000"),
    ], m1)
    t2 = _export(spark, [("별도 새시 (6)", "", "120")], m2)
    got = {(r.province, r.district): r.exposure
           for r in exposure.build_exposure([("a", t1), ("b", t2)]).collect()}
    assert got == {("누리특별자치도", "가군"): 110.0, ("다온특별자치시", "다온"): 1000.0,
                   ("별도", "새시"): 60.0}
