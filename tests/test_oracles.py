"""Each query with an SQL statement of its result is compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest
from heliocast.streaming import hourly_production as stream
from heliocast.plans.inputs import raw

from tests.helpers import assert_same, duck


def test_batch_hourly_totals_match_sql(spark, sf01):
    got = stream.hourly_production_batch(raw(spark, sf01, "pv_readings")).toPandas()
    assert_same(got, duck(sf01, stream.HOURLY_PRODUCTION_STREAM_SQL))
