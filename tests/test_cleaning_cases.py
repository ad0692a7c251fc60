"""Worked cases of the clean build on small hand-made tables with odd rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from heliocast.operators import cleaning
from heliocast.sources.tables import READINGS_SCHEMA, SITES_SCHEMA, WEATHER_MEASURES, WEATHER_SCHEMA

T0 = dt.datetime(2023, 1, 2)


def reading(name, date, kwh, address="1 Main St", site_id=1, loaded=T0):
    return (name, site_id, date, kwh, address, "http://x", "2020/01/01", "u1", loaded)


@pytest.fixture(scope="module")
def tables(spark):
    readings = [
        reading(" A", "1/1/2023 0:00", "0"),
        reading("A\t", "1/1/2023 3:00", "1,200"),
        reading("A\t", "1/1/2023 3:00", "1,200"),  # identical repeat
        reading("A", "1/1/2023 4:00", "5"),  # conflicting pair
        reading("A", "1/1/2023 4:00", "6", loaded=T0 + dt.timedelta(days=3)),
        reading("A", "1/1/2023 5:30", "9"),  # off the hour
        reading("A", "xx", "1"),  # unparseable time
        reading("A", "1/1/2023 6:00", "", address=None),  # empty value, missing address
        reading("B", "1/1/2023 0:00", "3", site_id=2),
        reading("C", "1/1/2023 0:00", "3", site_id=None),
    ]

    def wx(site, hour, minute=0, day=1, month=1, ghi=100.0):
        return {"source_path": f"weather/{site}/{site}_2023.csv", "obs_year": 2023, "obs_month": month,
                "obs_day": day, "obs_hour": hour, "obs_minute": minute,
                **{m: 1.0 for m in WEATHER_MEASURES}, "ghi": ghi,
                "cloud_fill_flag": 0, "cloud_type": 3, "fill_flag": 0}

    weather = [wx("A", h) for h in range(8)] + [
        wx("A", 3),  # identical repeat
        wx("A", 3, minute=30),
        wx("B", 0), wx("C", 0),
        wx("A", 1, day=31, month=4),  # no such date
    ]
    weather[2] = wx("A", 2, ghi=float("nan"))
    sites = [
        ("A", 1, "1 Main St", "1 MAIN ST", 51.0, -114.0, "(51.0, -114.0)", "2020/01/01", "u", "m", "n", 300.0),
        ("B", 2, "2 Main St", "2 MAIN ST", 51.0, -114.0, "(51.0, -114.0)", "2020/01/01", "u", "m", "n", 0.0),
        ("C", None, "3 Main St", "3 MAIN ST", 51.0, -114.0, "(51.0, -114.0)", "", None, None, None, None),
    ]
    return (spark.createDataFrame(readings, READINGS_SCHEMA),
            spark.createDataFrame(weather, WEATHER_SCHEMA),
            spark.createDataFrame(sites, SITES_SCHEMA))


def test_clean_rows(tables):
    readings, weather, sites = tables
    rows = cleaning.build_clean_table(readings, weather, sites).orderBy("ts").collect()
    got = [(r["site_name"], r["ts"].hour, r["kwh"]) for r in rows]
    # Hours 1 and 2 are filled, 4 is quarantined (0), 5 had only an off-hour reading,
    # 2 has a NaN measure, 7 is past the last reading; B has a zero rating, C no id.
    assert got == [("A", 0, 0.0), ("A", 1, 0.0), ("A", 3, 1200.0), ("A", 4, 0.0),
                   ("A", 5, 0.0), ("A", 6, 0.0)]
    r3 = rows[2]
    assert r3["kwh_normalised"] == pytest.approx(4.0)
    assert r3["day_sine"] == pytest.approx(math.sin(2 * math.pi * 3 / 24))
    assert r3["year_cosine"] == pytest.approx(math.cos(2 * math.pi * 1 / 365))


def test_quarantine_reasons(tables):
    readings, _, _ = tables
    got = sorted((r["reason"], r["kwh"]) for r in cleaning.readings_quarantine(readings).collect())
    assert got == [("bad_time", "1"), ("conflict", "5"), ("conflict", "6")]


def test_impossible_dates_counted(tables):
    _, weather, _ = tables
    assert [(r["site_name"], r["lines"]) for r in cleaning.impossible_dates(weather).collect()] == [("A", 1)]


def test_weather_ingest_keeps_minutes_and_drops_repeats(tables):
    _, weather, _ = tables
    w = cleaning.ingest_weather(weather)
    a = w.where("site_name = 'A'").collect()
    assert len(a) == 9  # hours 0..7 and 3:30, the repeat once
    assert any(math.isnan(r["ghi"]) if r["ghi"] is not None else True for r in a)


def test_unit_cutoff_is_strict(spark, tables):
    _, weather, sites = tables
    rows = [reading("A", "24/10/2023 0:00", "1000"), reading("A", "24/10/2023 1:00", "1000")]

    def wx(hour):
        return {"source_path": "weather/A/A_2023.csv", "obs_year": 2023, "obs_month": 10,
                "obs_day": 24, "obs_hour": hour, "obs_minute": 0,
                **{m: 1.0 for m in WEATHER_MEASURES},
                "cloud_fill_flag": 0, "cloud_type": 3, "fill_flag": 0}

    w = spark.createDataFrame([wx(0), wx(1)], WEATHER_SCHEMA)
    r = spark.createDataFrame(rows, READINGS_SCHEMA)
    got = [x["kwh"] for x in cleaning.build_clean_table(r, w, sites).orderBy("ts").collect()]
    assert got == [1000.0, 1.0]


def test_gap_summary(tables):
    readings, _, _ = tables
    row = cleaning.site_gap_summary(readings).where("site_name = 'A'").first()
    # Kept hours 0, 3, 6 (4 quarantined): 7 expected, 3 present, longest gap 2.
    assert (row["expected_hours"], row["present_hours"], row["filled_hours"], row["longest_gap"]) == (7, 3, 4, 2)
