"""Column roles of the solar preset: target, features and covariates."""

from heliocast.sources.tables import WEATHER_MEASURES

SERIES = "site_name"
TIME = "ts"
TARGET = "kwh_normalised"

# The ten hand-picked tabular weather features.
TABULAR_FEATURES = [
    "uv_280_400", "uv_295_385", "ghi", "relative_humidity", "temperature", "pressure",
    "clearsky_ghi", "precipitable_water", "clearsky_dhi", "solar_zenith_angle",
]
# Past covariates: the tabular features and two cyclic calendar features.
PAST_COVARIATES = TABULAR_FEATURES + ["day_cosine", "year_cosine"]
# Future covariates: the past ones without the two UV bands.
FUTURE_COVARIATES = PAST_COVARIATES[2:]
CYCLIC = ["day_sine", "day_cosine", "year_sine", "year_cosine"]
# Every numeric column of the clean table.
CLEAN_NUMERIC = ["kwh", TARGET] + WEATHER_MEASURES + ["cloud_type"] + CYCLIC
