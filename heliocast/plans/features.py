"""Feature, split and panel jobs over the clean hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.operators import features, splits
from heliocast.plans.inputs import clean_table
from heliocast.plans.profile import weekly_production
from heliocast.roles import PAST_COVARIATES, TABULAR_FEATURES, TARGET
from heliocast.session import scratch_path
from heliocast.sources.sinks import write_table
from heliocast.plans.profile import WEEKLY_PRODUCTION_SQL, _CLEAN


def cloud_type_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 value per clean row and cloud-code vocabulary entry (at most 15).

    The vocabulary is written to the work folder so scoring reuses the same codes."""
    clean = clean_table(spark, data_dir)
    vocab = features.category_vocabulary(clean, "cloud_type", 15)
    path = scratch_path(spark, "cloud_type_vocabulary")
    write_table(vocab, path)
    vocab = spark.read.parquet(path)
    return features.one_hot_long(clean, ["site_name", "ts"], "cloud_type", vocab)


def train_test_split_by_site(spark: SparkSession, data_dir: str, frac: float = 0.8) -> DataFrame:
    """Per-site time split: the first floor((n − 1)·frac) rows train, the rest test."""
    return splits.split_by_fraction(clean_table(spark, data_dir), frac=frac).select(
        "site_name", "ts", "split"
    )


def train_val_test_split_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site time split 0.7 train, then 0.1 of the remainder validation, rest test."""
    return splits.split_three_way(clean_table(spark, data_dir)).select("site_name", "ts", "split")


def hashed_random_split(spark: SparkSession, data_dir: str, seed: int = 42,
                        test: float = 0.2) -> DataFrame:
    """Each clean row to train or test by a seeded hash of site and time, ~20% test."""
    return splits.hashed_split(clean_table(spark, data_dir), ["site_name", "ts"], seed, test).select(
        "site_name", "ts", "test"
    )


def split_clean(spark: SparkSession, data_dir: str, frac: float = 0.8) -> DataFrame:
    """Clean rows with the per-site time split column."""
    return splits.split_by_fraction(clean_table(spark, data_dir), frac=frac)


def standardized_features(spark: SparkSession, data_dir: str, fit_on: str = "train") -> DataFrame:
    """The ten tabular features standardised with mean and population deviation of the
    training rows (or all rows), long form. The fitted statistics are written out."""
    rows = split_clean(spark, data_dir)
    fit_rows = rows.where(F.col("split") == "train") if fit_on == "train" else rows
    stats = features.fit_standardizer(fit_rows, TABULAR_FEATURES)
    path = scratch_path(spark, f"standardizer_{fit_on}")
    write_table(stats, path)
    stats = spark.read.parquet(path)
    # One row of statistics per feature: few enough to go into the expressions.
    scaled = [((F.col(r["feature"]) - r["mean"]) / r["sd"] if r["sd"] else F.lit(0.0)).alias(r["feature"])
              for r in stats.collect()]
    return rows.select("site_name", "ts", *scaled).unpivot(
        ["site_name", "ts"], TABULAR_FEATURES, "feature", "value")


SCALED_COLUMNS = [TARGET] + PAST_COVARIATES


def site_ranges(spark: SparkSession, data_dir: str, cols: list[str] | None = None,
                three_way: bool = False) -> DataFrame:
    """Per-site min and max of the target and past covariates over training rows,
    written to the work folder and read back. ``three_way`` takes the training rows of the
    split that also has validation rows."""
    split = (splits.split_three_way(clean_table(spark, data_dir)) if three_way
             else split_clean(spark, data_dir))
    rows = split.where(F.col("split") == "train")
    ranges = features.fit_minmax_by_series(rows, "site_name", cols or SCALED_COLUMNS)
    path = scratch_path(spark, "site_ranges")
    write_table(ranges, path)
    return spark.read.parquet(path)


def minmax_scaled_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target and past covariates scaled to [0, 1] per site with training-row ranges,
    long form with the ranges kept beside each value for inversion."""
    ranges = site_ranges(spark, data_dir)
    # All ranges of a site meet its rows as one map, before those are unpivoted.
    wide = ranges.groupBy("site_name").agg(F.map_from_entries(F.collect_list(
        F.struct("column_name", F.struct("lo", "hi")))).alias("ranges"))
    long = clean_table(spark, data_dir).select("site_name", "ts", *SCALED_COLUMNS).join(
        wide, "site_name", "left").unpivot(
        ["site_name", "ts", "ranges"], SCALED_COLUMNS, "column_name", "x")
    found = F.try_element_at("ranges", F.col("column_name"))
    return long.withColumns({"lo": found["lo"], "hi": found["hi"]}).select(
        "site_name", "ts", "column_name",
        features.minmax_value("x", "lo", "hi").alias("value"), "lo", "hi",
    )


def holdout_last_weeks(spark: SparkSession, data_dir: str, size: int = 52) -> DataFrame:
    """Each site's last 52 weeks test, the 52 before them validation, the rest train."""
    return splits.holdout_last(weekly_production(spark, data_dir), size=size).select(
        "site_name", "week_end", "kwh", "split"
    )


def hourly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hourly series per site: target and past covariates, absent hours as NULL."""
    clean = clean_table(spark, data_dir).withColumn("target", F.col(TARGET))
    return features.dense_hours(clean, "site_name", "ts", ["target"] + PAST_COVARIATES)


def lag_window_rows(spark: SparkSession, data_dir: str, lags: int = 24,
                    horizon: int = 12) -> DataFrame:
    """Sliding rows per site: ``lags`` past target values in, ``horizon`` values out."""
    return features.lag_windows(hourly_panel(spark, data_dir), "site_name", "ts", "target",
                                lags, horizon)


def future_calendar_frame(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Calendar covariates for each site's next hours beyond its last clean hour."""
    return features.future_frame(clean_table(spark, data_dir), "site_name", "ts", horizon)


# The feature results stated as SQL (DuckDB dialect); the tests compare each job with it.


_SPLIT = f"""{_CLEAN},
numbered AS (SELECT *, row_number() OVER (PARTITION BY site_name ORDER BY ts) AS rn,
                    count(*) OVER (PARTITION BY site_name) AS n FROM clean)"""

TRAIN_TEST_SPLIT_BY_SITE_SQL = f"""
WITH {_SPLIT}
SELECT site_name, ts, CASE WHEN rn <= floor((n - 1) * 0.8) THEN 'train' ELSE 'test' END AS split
FROM numbered
"""

TRAIN_VAL_TEST_SPLIT_BY_SITE_SQL = f"""
WITH {_SPLIT},
a AS (SELECT *, floor((n - 1) * 0.7) AS a FROM numbered)
SELECT site_name, ts,
       CASE WHEN rn <= a THEN 'train' WHEN rn <= a + floor((n - a - 1) * 0.1) THEN 'val'
            ELSE 'test' END AS split
FROM a
"""

_TRAIN = f"""WITH {_SPLIT},
train AS (SELECT * FROM numbered WHERE rn <= floor((n - 1) * 0.8))"""

STANDARDIZED_FEATURES_SQL = f"""
{_TRAIN},
stats AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS sd FROM train"
    for c in TABULAR_FEATURES) + """),
long AS (UNPIVOT (SELECT site_name, ts, """ + ", ".join(TABULAR_FEATURES) + """ FROM clean)
         ON """ + ", ".join(TABULAR_FEATURES) + """ INTO NAME feature VALUE x)
SELECT site_name, ts, feature, CASE WHEN sd > 0 THEN (x - mean) / sd ELSE 0.0 END AS value
FROM long JOIN stats USING (feature)
"""

_SCALED = [TARGET] + PAST_COVARIATES

MINMAX_SCALED_BY_SITE_SQL = f"""
{_TRAIN},
ranges AS (""" + " UNION ALL ".join(
    f"SELECT site_name, '{c}' AS column_name, min({c})::DOUBLE AS lo, max({c})::DOUBLE AS hi "
    f"FROM train GROUP BY site_name" for c in _SCALED) + """),
long AS (UNPIVOT (SELECT site_name, ts, """ + ", ".join(_SCALED) + """ FROM clean)
         ON """ + ", ".join(_SCALED) + """ INTO NAME column_name VALUE x)
SELECT site_name, ts, column_name,
       CASE WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS value, lo, hi
FROM long LEFT JOIN ranges USING (site_name, column_name)
"""

HOLDOUT_LAST_WEEKS_SQL = f"""
WITH wk AS ({WEEKLY_PRODUCTION_SQL}),
b AS (SELECT *, row_number() OVER (PARTITION BY site_name ORDER BY week_end DESC) AS back FROM wk)
SELECT site_name, week_end, kwh,
       CASE WHEN back <= 52 THEN 'test' WHEN back <= 104 THEN 'val' ELSE 'train' END AS split
FROM b
"""

HOURLY_PANEL_SQL = f"""
WITH {_CLEAN},
g AS (SELECT site_name, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
      FROM clean GROUP BY site_name)
SELECT g.site_name, g.ts, c.kwh_normalised AS target, """ + ", ".join(
    f"c.{c}" for c in PAST_COVARIATES) + """
FROM g LEFT JOIN clean c USING (site_name, ts)
"""

FUTURE_CALENDAR_FRAME_SQL = f"""
WITH {_CLEAN},
l AS (SELECT site_name, max(ts) AS last FROM clean GROUP BY site_name),
s AS (SELECT site_name, unnest(range(1, 13)) AS step, last FROM l),
t AS (SELECT site_name, step::INT AS step, last + step * INTERVAL 1 HOUR AS ts FROM s)
SELECT site_name, step, ts, hour(ts)::INT AS hour, dayofyear(ts)::INT AS dayofyear,
       sin(2 * pi() * hour(ts) / 24.0) AS day_sine, cos(2 * pi() * hour(ts) / 24.0) AS day_cosine,
       sin(2 * pi() * dayofyear(ts) / 365.0) AS year_sine,
       cos(2 * pi() * dayofyear(ts) / 365.0) AS year_cosine
FROM t
"""

CLOUD_TYPE_INDICATORS_SQL = f"""
WITH {_CLEAN},
counts AS (SELECT cloud_type AS value, count(*) AS c FROM clean GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY c DESC, value) AS r, count(*) OVER () AS k FROM counts),
vocab AS (SELECT value, CASE WHEN k <= 15 OR r < 15 THEN value ELSE -1 END::INT AS code FROM ranked),
codes AS (SELECT DISTINCT code FROM vocab),
own AS (SELECT site_name, ts, v.code AS own FROM clean LEFT JOIN vocab v ON clean.cloud_type = v.value)
SELECT site_name, ts, codes.code, CASE WHEN own = codes.code THEN 1.0 ELSE 0.0 END AS value
FROM own, codes
"""
