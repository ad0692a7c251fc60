"""The nearest place that has what another one lacks at the same time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliocast.session import materialize

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a, lon_a, lat_b, lon_b) -> Column:
    """Distance on a sphere between two positions in degrees (haversine formula)."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = (F.pow(F.sin((b - a) / 2), 2)
            + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cells(km: float) -> Column:
    """The cube of edge ``km`` around the globe's centre that ``lat``, ``lon`` lies in.

    Cubes, unlike squares of degrees, have no seam at the date line and none at the poles."""
    lat, lon, r = F.radians("lat"), F.radians("lon"), F.lit(EARTH_RADIUS_KM / km)
    return F.struct(F.floor(r * F.cos(lat) * F.cos(lon)).alias("x"),
                    F.floor(r * F.cos(lat) * F.sin(lon)).alias("y"),
                    F.floor(r * F.sin(lat)).alias("z"))


def pairs_within(here: DataFrame, there: DataFrame, beyond: float, km: float) -> DataFrame:
    """``(place, donor, distance_km)`` of places more than ``beyond`` and up to ``km`` apart.

    Both inputs hold ``(place, lat, lon)``. Places up to ``km`` apart lie in the same cube of that
    edge or in touching ones, so an equality join on the cube finds them all."""
    near = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    around = here.withColumn("_c", _cells(km))
    for axis in "xyz":
        around = around.withColumn("_d", F.explode(near)).withColumn(
            f"_{axis}", F.col(f"_c.{axis}") + F.col("_d")).drop("_d")
    donors = there.select(F.col("place").alias("donor"), F.col("lat").alias("_lat"),
                          F.col("lon").alias("_lon"), _cells(km).alias("_c")).select(
        "donor", "_lat", "_lon", *[F.col(f"_c.{axis}").alias(f"_{axis}") for axis in "xyz"])
    return around.join(donors, ["_x", "_y", "_z"]).where(F.col("place") != F.col("donor")).select(
        "place", "donor", great_circle_km("lat", "lon", "_lat", "_lon").alias("distance_km")
    ).where((F.col("distance_km") > beyond) & (F.col("distance_km") <= km))


def nearest_donors(wanted: DataFrame, offered: DataFrame, places: DataFrame,
                   first_km: float = 5.0, growth: float = 6.0) -> DataFrame:
    """For each ``(place, ts)`` of ``wanted`` the nearest place that offers the same ``ts``.

    Returns ``(place, ts, donor, distance_km)``, without a row where nobody offers that time.
    Of equally distant donors the first by name counts. ``offered`` holds distinct
    ``(place, ts)``, ``places`` one ``(place, lat, lon)`` per place; a place without a position
    neither lends nor borrows.

    The search goes outwards in rings. Only times that found nobody within one ring look at the
    next, so a time meets the few places around it, not all places there are.
    """
    places = places.dropna()
    offered = offered.join(places.select("place"), "place", "left_semi")
    waiting = materialize(
        wanted.join(places.select("place"), "place", "left_semi")
        .join(offered.select("ts").distinct(), "ts", "left_semi").select("place", "ts"), "waiting")
    there = materialize(places.join(offered.select("place").distinct(), "place", "left_semi"), "donors")
    gifts = offered.select(F.col("place").alias("donor"), "ts")
    whole = math.pi * EARTH_RADIUS_KM + 1
    inner, outer, found = -1.0, min(first_km, whole), None
    while True:
        here = places.join(waiting.select("place").distinct(), "place", "left_semi")
        ring = waiting.join(pairs_within(here, there, inner, outer), "place").join(gifts, ["donor", "ts"])
        best = materialize(ring.groupBy("place", "ts").agg(
            F.min(F.struct("distance_km", "donor")).alias("_best")
        ).select("place", "ts", "_best.donor", "_best.distance_km"), "nearest")
        found = best if found is None else found.unionByName(best)
        if outer >= whole:
            return found
        waiting = materialize(waiting.join(best, ["place", "ts"], "left_anti"), "waiting")
        if waiting.isEmpty():
            return found
        inner, outer = outer, min(outer * growth, whole)
