"""Worked cases of clock shifts, capacities, yearly changes and scores of unseen sites."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heliocast.operators import site_checks
from heliocast.plans import site_checks as plans
from tests.helpers import assert_same, duck

HOURS = "site_name string, ts timestamp_ntz, kwh double, ghi double"


def test_output_stamped_an_hour_late_has_its_best_shift_at_minus_one(spark):
    start = dt.datetime(2020, 6, 1)
    sun = [start + dt.timedelta(hours=h) for h in range(24 * 6)]
    light = spark.createDataFrame([("a", t, 500.0 * (6 <= t.hour <= 18)) for t in sun],
                                  "site_name string, ts timestamp_ntz, ghi double")
    made = spark.createDataFrame([("a", t, 3.0 * (7 <= t.hour <= 19)) for t in sun] + [("b", sun[0], 1.0)],
                                 "site_name string, ts timestamp_ntz, kwh double")
    got = {r["shift"]: r for r in site_checks.clock_shifts(made, light).collect()}
    assert sorted(got) == list(range(-12, 12))
    # All 24 hours around a reading must be known: the first 12 and the last 11 hours don't count.
    assert {r["hours"] for r in got.values()} == {24 * 6 - 23}
    assert got[-1]["mismatches"] == 0 and [s for s in got if got[s]["best"]] == [-1]
    assert got[0]["mismatches"] == sum((7 <= t.hour <= 19) != (6 <= t.hour <= 18) for t in sun[12:-11])


def test_capacity_is_the_median_output_at_full_sun(spark):
    day = dt.datetime(2020, 6, 1)
    rows = [("a", day, 10.0, 500.0), ("a", day, 30.0, 1000.0), ("a", day, 9.0, 300.0), ("a", day, 5.0, 0.0),
            ("a", day, None, 800.0), ("b", day, 1.0, None)]
    got = site_checks.capacity_estimates(spark.createDataFrame(rows, HOURS)).collect()
    assert [(r["site_name"], r["hours"], r["capacity_kw"]) for r in got] == [("a", 3, 30.0)]


def test_yearly_change_pairs_equal_months(spark):
    rows = [("a", dt.datetime(y, m, 3, 12), made, 1000.0) for y, m, made in (
        (2019, 5, 50.0), (2020, 5, 49.0), (2022, 5, 40.0), (2019, 6, 50.0), (2020, 6, 48.0), (2020, 7, 9.0))]
    rows += [("b", dt.datetime(2019, 5, 3, 12), 0.0, 900.0), ("b", dt.datetime(2020, 5, 3, 12), 5.0, 900.0)]
    got = site_checks.yearly_changes(spark.createDataFrame(rows, HOURS)).collect()
    assert [(r["site_name"], r["pairs"]) for r in got] == [("a", 2)]
    assert (got[0]["yearly_change"], got[0]["lower"], got[0]["upper"]) == pytest.approx((-0.03, -0.035, -0.025))


@pytest.mark.parametrize("query, sql", [
    (plans.clock_shift_check, plans.CLOCK_SHIFT_CHECK_SQL),
    (plans.site_capacity_estimates, plans.SITE_CAPACITY_ESTIMATES_SQL),
    (plans.yearly_output_change, plans.YEARLY_OUTPUT_CHANGE_SQL)])
def test_query_equals_its_sql(spark, sf01, query, sql):
    assert_same(query(spark, sf01).toPandas(), duck(sf01, sql))


def test_unseen_sites_are_told_better_than_by_their_mean(spark, sf01):
    got = plans.unseen_site_scores(spark, sf01).collect()
    rows = plans.align_series_spans(spark, sf01).dropna()
    means = rows.groupBy("site_name").agg(F.avg("kwh").alias("mean"))
    plain = rows.join(means, "site_name").groupBy("site_name").agg(
        F.avg(F.abs(F.col("kwh") - F.col("mean"))).alias("mae"), F.count("*").alias("n"))
    plain = {r["site_name"]: r for r in plain.collect()}
    assert len(got) > 1
    assert all(r["mae"] < plain[r["site_name"]]["mae"] and r["hours"] == plain[r["site_name"]]["n"] for r in got)
