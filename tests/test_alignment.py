"""Worked cases of span alignment, next observations, idle runs and delivered CSV files."""

import datetime as dt
import random

from heliocast.operators import alignment


def at(hour, minute=0):
    return dt.datetime(2020, 1, 31, 12) + dt.timedelta(hours=hour, minutes=minute)


def test_span_begins_with_the_last_column_and_ends_with_the_first(spark):
    rows = [("a", at(h), 1.0 if h <= 9 else None, 2.0 if h >= 4 else None)
            for h in range(1, 13) if h != 6] + [("b", at(1), 1.0, None)]
    hours = spark.createDataFrame(rows, "site string, ts timestamp_ntz, x double, y double")
    got = alignment.align_spans(hours, "site", "ts", ["x", "y"]).orderBy("ts").collect()
    assert [(r["site"], r["ts"], r["x"]) for r in got] == [
        ("a", at(h), None if h == 6 else 1.0) for h in range(4, 10)]


def test_next_observation_crosses_months_and_breaks_ties(spark):
    rows = spark.createDataFrame([("a", at(h, 5), h) for h in (0, 1, 30, 31)] + [("b", at(0), 9)],
                                 "site string, ts timestamp_ntz, n int")
    seen = spark.createDataFrame(
        [("a", at(0, 5), None, 1), ("a", at(0, 5), 3, 2), ("a", at(30, 6), 4, 0), ("c", at(1), 5, 0)],
        "site string, ts timestamp_ntz, v int, w int")
    got = alignment.next_observation(rows, seen, "site", "ts", ["v", "w"]).collect()
    assert {r["n"]: (r["seen_at"], r["v"]) for r in got} == {
        0: (at(0, 5), 3), 1: (at(30, 6), 4), 30: (at(30, 6), 4), 31: (None, None), 9: (None, None)}


def test_idle_runs_end_at_the_next_working_day(spark):
    days = spark.createDataFrame([("a", d, k == 0, k) for d, k in enumerate([5, 0, 0, 3, 0])],
                                 "site string, day int, idle boolean, kwh int")
    got = alignment.idle_runs(days, "site", "day", "idle", ["kwh"]).orderBy("start_day").collect()
    assert [(r["start_day"], r["end_day"], r["idle_days"], r["ongoing"]) for r in got] == [
        (1, 2, 2, False), (4, 4, 1, True)]
