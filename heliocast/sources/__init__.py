"""Declared-schema readers and writers for the raw inputs and derived tables."""

from heliocast.sources.tables import (
    CLOUD_CODES_SCHEMA,
    READINGS_SCHEMA,
    SITES_SCHEMA,
    WEATHER_SCHEMA,
    read_table,
    read_weather_csv,
    weather_csv_file_report,
)
from heliocast.sources.sinks import write_by_series, write_table

__all__ = [
    "CLOUD_CODES_SCHEMA", "READINGS_SCHEMA", "SITES_SCHEMA", "WEATHER_SCHEMA",
    "read_table", "read_weather_csv", "weather_csv_file_report", "write_by_series",
    "write_table",
]
