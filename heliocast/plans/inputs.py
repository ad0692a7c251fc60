"""Shared inputs of the jobs: the raw tables and the clean hourly table.

The clean table is the input of almost every later job. It is built once per input
folder, state of its files and session, written as Parquet to the shared work folder and read back, so
model fits that pass over it many times never recompute the cleaning plan.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from heliocast.operators.cleaning import build_clean_table
from heliocast.session import materialize, path_state
from heliocast.sources.tables import read_table

_CLEAN: dict[tuple, DataFrame] = {}


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def inputs_state(spark: SparkSession, data_dir: str) -> tuple:
    """What results that are kept for later jobs depend on: the session and the input files."""
    return spark.sparkContext.applicationId, data_dir, *[
        path_state(spark, os.path.join(data_dir, f"{name}.parquet"))
        for name in ("pv_readings", "weather_obs", "pv_sites")]


def empty_without_rows(schema: str) -> Callable:
    """Make a job over the clean table return an empty table of ``schema`` if there is no clean row."""
    def wrap(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(job)
        def run(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
            if clean_table(spark, data_dir).isEmpty():
                return spark.createDataFrame([], schema)
            return job(spark, data_dir, *args, **kwargs)
        return run
    return wrap


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean hourly table of ``data_dir``, materialised once per session and state of its inputs."""
    key = inputs_state(spark, data_dir)
    if key not in _CLEAN:
        df = build_clean_table(
            raw(spark, data_dir, "pv_readings"),
            raw(spark, data_dir, "weather_obs"),
            raw(spark, data_dir, "pv_sites"),
        )
        name = "clean_" + "".join(ch if ch.isalnum() else "_" for ch in data_dir)
        _CLEAN[key] = materialize(df, name)
    return _CLEAN[key]
