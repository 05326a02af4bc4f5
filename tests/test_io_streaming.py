import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ratescope.operators.reconcile import reconcile
from ratescope.sources.tables import INCIDENT_SCHEMA
from ratescope.streaming.stored_rows import stored_rows
from ratescope.streaming.unit_totals import add_batch, read_unit_totals, start_unit_totals
from ratescope.streaming.upsert import read_clean_table, start_clean_upsert

# Made-up incident rows: a rare syllable, a quoted comma, a long value, nulls.
ROWS = [
    ("2024-01-05 10:00:00", "똠도", "똠시 가구", "건축,구조물", "부주의", "담배, 꽁초", 0, 0, 0, 5, None, 5,
     "주거", "m", "가" * 150),
    (None, "P2", None, None, None, None, 1, 1, 0, 0, 0, 0, None, None, None),
    ("2024-01-05 10:00:00", "똠도", "똠시가구", "t", "기타", None, 0, 0, 0, 7, 7, 0, "임야", "m", "s"),
]


def test_reconcile_counts(spark):
    left = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", None)], "k string, v double")
    right = spark.createDataFrame([("a", 1.00001), ("b", 2.5), ("c", 3.0), ("d", 1.0)],
                                  "k string, v double")
    r = reconcile(left, right, ["k"], ["v"]).first()
    assert (r.n_both, r.n_left_only, r.n_right_only, r.n_diff) == (3, 0, 1, 2)
    assert r.max_abs_diff == pytest.approx(0.5)


def _deliver(spark, root, n, rows):
    spark.createDataFrame(rows, INCIDENT_SCHEMA).write.parquet(f"{root}/source/d{n}")


def test_streaming_totals_and_upsert_survive_restart_and_redelivery(spark, scratch):
    first, second = ROWS[:2], [ROWS[2], ROWS[0]]
    for start, name in ((start_unit_totals, "totals"), (start_clean_upsert, "upsert")):
        root = os.path.join(scratch, name)
        for n, batch in enumerate((first, second, second)):
            _deliver(spark, root, n, batch)
            q = start(spark, f"{root}/source/*", f"{root}/ckpt", f"{root}/table", available_now=True)
            q.awaitTermination()
        if name == "totals":
            got = {(r.province, r.district): (r.event_count, r.damage_total)
                   for r in read_unit_totals(spark, f"{root}/table").collect()}
            assert got == {("똠도", "똠시가구"): (2, 12), ("P2", None): (1, 0)}
        else:
            got = read_clean_table(spark, f"{root}/table")
            assert got.count() == 3
            assert got.where(F.col("district") == "똠시가구").count() == 2


def test_a_batch_that_runs_again_changes_nothing(spark, scratch):
    batches = [spark.createDataFrame(rows, INCIDENT_SCHEMA) for rows in (ROWS[:2], ROWS, ROWS[:1])]
    table = os.path.join(scratch, "again")
    for n, times in enumerate((2, 2, 1)):
        for _ in range(times):
            add_batch(batches[n], n, table)
    got = {(r.province, r.district): r.event_count for r in read_unit_totals(spark, table).collect()}
    assert got == {("똠도", "똠시가구"): 2, ("P2", None): 1}
    months = stored_rows(spark, f"{table}/rows").groupBy("event_month", "batch_id").count().collect()
    assert sorted(map(tuple, months)) == [(0, 0, 1), (12 * 2024 + 1, 0, 1), (12 * 2024 + 1, 1, 1)]


def test_a_batch_of_many_months_is_stored_in_few_files(spark, scratch):
    """Made-up rows from each month of two years; 16 bytes tell them apart."""
    rows = [(f"{2022 + m // 12}-{m % 12 + 1:02d}-05 10:00:00", *ROWS[2][1:]) for m in range(24)]
    table = os.path.join(scratch, "months")
    for n in range(2):
        add_batch(spark.createDataFrame(rows + rows, INCIDENT_SCHEMA), n, table)
    stored = stored_rows(spark, f"{table}/rows")
    assert stored.count() == 24 and len(stored.inputFiles()) <= 8
    assert {len(r.row_key) for r in stored.collect()} == {16}
