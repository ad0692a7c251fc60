"""Forecast bounds, calibrated bands, kWh through changing ratings, and the next hours' forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliocast.operators.cleaning import ATTRIBUTE_COLUMNS, WEATHER_FLAGS
from heliocast.plans.energy_forecasts import in_energy, rating_periods
from heliocast.plans.next_hours import forecast_next_hours, production_hours, save_next_hours_model
from heliocast.session import materialize, scratch_path
from heliocast.sources.tables import WEATHER_MEASURES


def test_ratings_change_with_the_site_id(spark):
    readings = spark.createDataFrame(
        [(" A", i, f"1/6/2020 {h}:00", "1", None, None, None, None, None)
         for h, i in ((1, 7), (2, None), (3, 8), (5, 8), (6, 9), (8, 7))] + [("B", None, "1/6/2020 1:00", "1", *[None] * 5)],
        "site_name string, site_id long, reading_date string, kwh string, address string, public_url string, "
        "installation_date string, uid string, loaded_at timestamp")
    sites = spark.createDataFrame([(7, 300.0), (7, 330.0), (8, 0.0), (None, 5.0)], "site_id long, maximum_power double")
    hours = [(s, dt.datetime(2020, 6, 1, h), 0.02) for s in "AB" for h in range(10)]
    forecasts = spark.createDataFrame(hours, "site_name string, ts timestamp_ntz, q50 double")
    got = in_energy(forecasts, rating_periods(readings, sites), ["q50"]).collect()
    assert len(got) == 20
    want = {1: 330.0, 2: 330.0, 8: 330.0, 9: 330.0}
    for r in got:
        rating = want.get(r["ts"].hour) if r["site_name"] == "A" else None
        assert r["rating"] == rating and r["kwh_q50"] == (None if rating is None else pytest.approx(6.6))


def test_next_hours_beat_the_mean(spark):
    """Sites of different size follow the sun; the last 12 hours are hidden from the model."""
    start, draw = dt.datetime(2022, 3, 1), np.random.default_rng(1)
    sites, lines, clean, readings = {"small": 1.0, "large": 40.0}, [], [], []
    for site, size in sites.items():
        for i in range(24 * 60):
            ts = start + dt.timedelta(hours=i)
            sun = max(0.0, float(np.sin((ts.hour - 6) / 12 * np.pi))) * draw.uniform(0.4, 1)
            kwh = round(size * sun * draw.uniform(0.9, 1.1), 6)
            measures = {"ghi": 900 * sun, "clearsky_ghi": 900.0 * (sun > 0)}
            clean.append((site, ts, kwh, measures))
            lines.append((site, ts, measures))
            readings.append((site, f"{ts.day}/{ts.month}/{ts.year} {ts.hour}:00", str(kwh)))
    hidden = start + dt.timedelta(hours=24 * 60 - 12)

    def measures(df):
        return df.select("*", *[F.coalesce(F.col("m")[c], F.lit(1.0)).alias(c) for c in WEATHER_MEASURES])

    clean = measures(spark.createDataFrame(clean, "site_name string, ts timestamp_ntz, kwh double, m map<string, double>"))
    export = spark.createDataFrame(readings, "site_name string, reading_date string, kwh string").select(
        "*", *[F.lit(None).cast("long" if c == "site_id" else "string").alias(c) for c in ATTRIBUTE_COLUMNS])
    weather = measures(spark.createDataFrame(lines, "site string, ts timestamp_ntz, m map<string, double>")).select(
        "*", F.concat(F.lit("weather/"), "site", F.lit("/x.csv")).alias("source_path"),
        *[getattr(F, p)("ts").alias(f"obs_{p}") for p in ("year", "month", "day", "hour", "minute")],
        *[F.lit(0).alias(c) for c in WEATHER_FLAGS])
    production = materialize(production_hours(export), "production")
    known = production.where(F.col("ts") < F.lit(hidden))
    path = scratch_path(spark, "model")
    save_next_hours_model(spark, clean.where(F.col("ts") < F.lit(hidden)), known, path)
    got = forecast_next_hours(spark, path, known, weather.unionByName(weather)).join(
        production, ["site_name", "ts"]).toPandas()
    assert sorted(got["step"]) == sorted([*range(1, 13)] * 2)
    assert (got["kwh_q10"] <= got["kwh_q50"]).all() and (got["kwh_q50"] <= got["kwh_q90"]).all()
    for site, rows in got.groupby("site_name"):
        assert (rows["kwh"] - rows["kwh_q50"]).abs().mean() < 0.1 * sites[site]
