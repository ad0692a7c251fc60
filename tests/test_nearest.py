"""The nearest donor against a search over all pairs, across the date line and at the pole."""

import datetime as dt
import random

import pytest

from heliocast.functions.scalar import folder_of_path
from heliocast.operators import cleaning
from heliocast.operators.nearest import great_circle_km, nearest_donors

NOON = dt.datetime(2020, 5, 1, 12)


def test_nearest_donors_equal_a_search_over_all_pairs(spark):
    draw = random.Random(3)
    spots = {f"p{i:02d}": (draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(25)}
    spots |= {f"q{i:02d}": (51 + draw.random() / 9, 3 + draw.random() / 9) for i in range(25)}
    spots |= {"east": (0.0, 179.99), "west": (0.0, -179.99), "pole": (90.0, 0.0), "twin": (90.0, 0.0)}
    hours = [NOON + dt.timedelta(hours=h) for h in range(6)]
    cells = [(p, t) for p in spots for t in hours]
    offered = {c for c in cells if draw.random() < 0.15} | {("west", hours[0]), ("pole", hours[0])}
    offered = {c for c in offered if c[1] != hours[5]}  # nobody offers the last hour
    wanted = [c for c in cells if c not in offered]
    places = spark.createDataFrame([(p, *at) for p, at in spots.items()], "place string, lat double, lon double")
    km = {(r["a"], r["b"]): r["km"] for r in places.toDF("a", "la", "lo").join(
        places.toDF("b", "lb", "lp"), how="cross").select(
        "a", "b", great_circle_km("la", "lo", "lb", "lp").alias("km")).collect()}
    assert km["east", "west"] == pytest.approx(2.2239, abs=1e-4)

    want = {}
    for p, t in wanted:
        near = [(km[p, q], q) for q, u in offered if u == t and q != p]
        if near:
            want[p, t] = min(near)
    schema = "place string, ts timestamp_ntz"
    got = nearest_donors(spark.createDataFrame(wanted, schema),
                         spark.createDataFrame(sorted(offered), schema), places).collect()
    assert {(r["place"], r["ts"]): (r["distance_km"], r["donor"]) for r in got} == want
    assert len(got) == len(want)


def test_places_without_position_neither_lend_nor_borrow(spark):
    schema = "place string, ts timestamp_ntz"
    places = spark.createDataFrame([("a", 1.0, 1.0), ("b", 1.0, 1.0), ("c", 1.0, 1.0), ("d", None, 1.0)],
                                   "place string, lat double, lon double")
    wanted = spark.createDataFrame([("a", NOON), ("d", NOON), ("x", NOON)], schema)
    offered = spark.createDataFrame([("c", NOON), ("b", NOON), ("d", NOON)], schema)
    assert [tuple(r) for r in nearest_donors(wanted, offered, places).select("place", "donor").collect()] == [
        ("a", "b")]
    assert nearest_donors(wanted, offered.limit(0), places).isEmpty()


def test_weather_lines_without_a_folder_are_counted_not_read(spark, sf01):
    assert spark.range(1).select(folder_of_path("id")).first()[0] is None
    line = spark.read.parquet(f"{sf01}/weather_obs.parquet").limit(1).drop("source_path")
    line = line.selectExpr("'stray.csv' as source_path", "*")
    assert cleaning.ingest_weather(line).isEmpty()
    assert [tuple(r) for r in cleaning.impossible_dates(line).collect()] == [(None, 1)]
