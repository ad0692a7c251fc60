"""The stored clean table after each delivery equals one built from all readings so far."""

from pyspark.sql import functions as F

from heliocast.operators import deliveries
from heliocast.operators.cleaning import build_clean_table
from heliocast.plans.inputs import raw
from heliocast.session import scratch_path


def output(rows):
    """Least normalised output of each site and hour, with its kWh."""
    found = {}
    for r in rows:
        value = (r["kwh_normalised"], r["kwh"])
        key = r["site_name"], r["ts"]
        found[key] = min(found.get(key, value), value)
    return found


def test_log_and_store_follow_every_delivery(spark, sf01):
    # Ten years of loading are put together as three deliveries.
    year = F.year("loaded_at")
    start = F.when(year <= 2015, 2015).when(year <= 2021, 2021).otherwise(2024)
    readings = raw(spark, sf01, "pv_readings").withColumn(
        "loaded_at", F.make_timestamp_ntz(start, *[F.lit(1)] * 3, F.lit(0), F.lit(0)))
    weather, sites = raw(spark, sf01, "weather_obs"), raw(spark, sf01, "pv_sites")
    store = scratch_path(spark, "store")
    # The first delivery comes alone; a second run finds it applied.
    first = deliveries.apply_deliveries(readings.where(F.year("loaded_at") == 2015), weather, sites, store)
    runs = deliveries.applied_deliveries(spark, store)
    assert list(runs) == [2015] and first.count() > 0
    log = deliveries.apply_deliveries(readings, weather, sites, store)
    runs_after = deliveries.applied_deliveries(spark, store)
    assert runs_after[2015] == runs[2015] and sorted(runs_after) == [2015, 2021, 2024]
    log, state = log.collect(), {}
    for last in (2015, 2021, 2024):
        want = output(build_clean_table(readings.where(F.year("loaded_at") <= last), weather, sites).collect())
        changes = {}
        for r in log:
            if r["load_year"] == last:
                assert (r["site_name"], r["ts"]) not in changes
                changes[r["site_name"], r["ts"]] = (r["change"], (r["kwh_normalised"], r["kwh"]))
        kinds = {k: "added" if k not in state else "removed" if k not in want else "changed"
                 for k in state.keys() | want.keys() if state.get(k) != want.get(k)}
        assert {k: c for k, (c, _) in changes.items()} == kinds
        assert all(v == want.get(k, (None, None)) for k, (_, v) in changes.items())
        state = want
    assert output(deliveries.stored_hours(spark, store).collect()) == state
    assert deliveries.apply_deliveries(readings, weather, sites, store).count() == len(log)
    assert deliveries.applied_deliveries(spark, store) == runs_after
