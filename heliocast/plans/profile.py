"""Profiling jobs over the clean hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.operators import profiling, resample
from heliocast.operators.quantiles import approx_quantiles
from heliocast.operators.ranking import running_total
from heliocast.plans.inputs import clean_table
from heliocast.roles import CLEAN_NUMERIC, TARGET

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
from heliocast.plans.etl import CLEAN_HOURLY_TABLE_SQL


def describe_clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the clean table."""
    return profiling.describe_numeric(clean_table(spark, data_dir), CLEAN_NUMERIC)


def site_total_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total clean production per site, largest first."""
    totals = clean_table(spark, data_dir).groupBy("site_name").agg(
        F.sum("kwh").alias("total_kwh"), F.count(F.lit(1)).alias("hours")
    )
    ranked = running_total(totals.withColumn("_less", -F.col("total_kwh")), ["_less", "site_name"], F.lit(1))
    return ranked.withColumn("rank", (F.col("before") + 1).cast("int")).drop("_less", "before").orderBy("rank")


def daily_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily production per site over its span; empty days are 0."""
    return resample.daily_sum(clean_table(spark, data_dir))


def weekly_production(spark: SparkSession, data_dir: str, since_year: int = 2017) -> DataFrame:
    """Sunday-labelled weekly production per site from ``since_year``; empty weeks 0."""
    return resample.weekly_sum(clean_table(spark, data_dir), since_year=since_year)


def monthly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly production per site labelled by the month's last day; empty months 0."""
    return resample.monthly_sum(clean_table(spark, data_dir))


def monthly_from_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sums of the weekly sums, each week in its Sunday's month."""
    return resample.rebucket_weeks_to_months(weekly_production(spark, data_dir))


POOLED_DAILY_COLUMNS = ["kwh", "kwh_normalised", "ghi", "temperature", "relative_humidity",
                        "clearsky_ghi"]


def pooled_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the main clean columns per calendar day, pooled over all sites."""
    return resample.pooled_mean(
        clean_table(spark, data_dir), F.to_date("ts"), "day", POOLED_DAILY_COLUMNS
    )


def pooled_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean normalised output per hour over all sites; hours without rows are absent."""
    return resample.pooled_mean(
        clean_table(spark, data_dir), F.col("ts"), "ts", [TARGET], count_name="sites"
    ).select("ts", "sites", TARGET)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every ordered pair of numeric clean columns."""
    return profiling.correlation_matrix(clean_table(spark, data_dir), CLEAN_NUMERIC)


def top_correlated_features(spark: SparkSession, data_dir: str, target: str = TARGET,
                            n: int = 5) -> DataFrame:
    """The features most correlated with the target by |r|, reported with sign."""
    candidates = [c for c in CLEAN_NUMERIC if c not in ("kwh", "kwh_normalised")]
    return profiling.top_correlated(clean_table(spark, data_dir), target, candidates, n)


def monthly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of normalised output per calendar month over all years."""
    return profiling.seasonal_box_stats(
        clean_table(spark, data_dir), TARGET, F.month("ts"), "month"
    )


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of normalised output per site and calendar month."""
    df = clean_table(spark, data_dir).withColumn("month", F.month("ts"))
    return approx_quantiles(df, ["site_name", "month"], TARGET, DECILES).select(
        "site_name", "month", "p", "n", "q"
    )


def output_irradiance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint counts of normalised output against irradiance by year, with marginals."""
    return profiling.joint_histogram(
        clean_table(spark, data_dir), "ghi", TARGET, F.year("ts"), "year", bins=20
    )


def output_by_cloud_and_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output statistics per cloud type and temperature bin."""
    return profiling.response_by_category(
        clean_table(spark, data_dir), "temperature", TARGET, "cloud_type", bins=20
    ).withColumnRenamed("bin", "temp_bin")


def pooled_hourly_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of the pooled hourly mean output for lags 1 to 48."""
    return profiling.pooled_autocorrelation(
        pooled_hourly_mean(spark, data_dir), "ts", TARGET, 48
    )


def monthly_acf_bartlett(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, autocorrelation of monthly-from-weekly production, Bartlett bands."""
    monthly = monthly_from_weekly(spark, data_dir)
    n_max = monthly.groupBy("site_name").count().agg(F.max("count")).first()[0] or 1
    return profiling.acf_bartlett(
        monthly, "site_name", "month_end", "kwh", profiling.bartlett_lag_cap(n_max)
    )


# The profiling results stated as SQL (DuckDB dialect) over the raw tables as views;
# ``clean`` is the clean table. The tests compare each job with its statement.


_CLEAN = f"clean AS ({CLEAN_HOURLY_TABLE_SQL})"
_NUM = ["kwh", "kwh_normalised", "temperature", "alpha", "aerosol_optical_depth", "asymmetry",
        "clearsky_dhi", "clearsky_dni", "clearsky_ghi", "dew_point", "dhi", "dni", "ghi", "ozone",
        "relative_humidity", "solar_zenith_angle", "ssa", "surface_albedo", "pressure",
        "precipitable_water", "wind_direction", "wind_speed", "uv_280_400", "uv_295_385",
        "cloud_type", "day_sine", "day_cosine", "year_sine", "year_cosine"]

DESCRIBE_CLEAN_COLUMNS_SQL = f"WITH {_CLEAN} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM clean"
    for c in _NUM
)

SITE_TOTAL_PRODUCTION_SQL = f"""
WITH {_CLEAN}
SELECT site_name, sum(kwh) AS total_kwh, count(*) AS hours,
       row_number() OVER (ORDER BY sum(kwh) DESC, site_name) AS rank
FROM clean GROUP BY site_name
"""

DAILY_PRODUCTION_SQL = f"""
WITH {_CLEAN},
s AS (SELECT site_name, ts::DATE AS day, sum(kwh) AS kwh FROM clean GROUP BY ALL),
g AS (SELECT site_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
      FROM s GROUP BY site_name)
SELECT g.site_name, g.day, coalesce(s.kwh, 0.0) AS kwh FROM g LEFT JOIN s USING (site_name, day)
"""

WEEKLY_PRODUCTION_SQL = f"""
WITH {_CLEAN},
s AS (SELECT site_name, (ts::DATE + ((7 - isodow(ts::DATE)) % 7)::INT)::DATE AS week_end, sum(kwh) AS kwh
      FROM clean GROUP BY ALL),
g AS (SELECT site_name,
             unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
      FROM s GROUP BY site_name)
SELECT g.site_name, g.week_end, coalesce(s.kwh, 0.0) AS kwh
FROM g LEFT JOIN s USING (site_name, week_end)
WHERE year(g.week_end) >= 2017
"""

MONTHLY_PRODUCTION_SQL = f"""
WITH {_CLEAN},
s AS (SELECT site_name, last_day(ts::DATE) AS month_end, sum(kwh) AS kwh FROM clean GROUP BY ALL),
g AS (SELECT site_name, last_day(unnest(generate_series(date_trunc('month', min(month_end)),
                                 date_trunc('month', max(month_end)), INTERVAL 1 MONTH))) AS month_end
      FROM s GROUP BY site_name)
SELECT g.site_name, g.month_end, coalesce(s.kwh, 0.0) AS kwh
FROM g LEFT JOIN s USING (site_name, month_end)
"""

MONTHLY_FROM_WEEKLY_SQL = f"""
WITH wk AS ({WEEKLY_PRODUCTION_SQL}),
s AS (SELECT site_name, last_day(week_end) AS month_end, sum(kwh) AS kwh FROM wk GROUP BY ALL),
g AS (SELECT site_name, last_day(unnest(generate_series(date_trunc('month', min(month_end)),
                                 date_trunc('month', max(month_end)), INTERVAL 1 MONTH))) AS month_end
      FROM s GROUP BY site_name)
SELECT g.site_name, g.month_end, coalesce(s.kwh, 0.0) AS kwh
FROM g LEFT JOIN s USING (site_name, month_end)
"""

POOLED_DAILY_MEAN_SQL = f"""
WITH {_CLEAN}
SELECT ts::DATE AS day, count(*) AS rows, avg(kwh) AS kwh, avg(kwh_normalised) AS kwh_normalised,
       avg(ghi) AS ghi, avg(temperature) AS temperature,
       avg(relative_humidity) AS relative_humidity, avg(clearsky_ghi) AS clearsky_ghi
FROM clean GROUP BY 1
"""

POOLED_HOURLY_MEAN_SQL = f"""
WITH {_CLEAN}
SELECT ts, count(*) AS sites, avg(kwh_normalised) AS kwh_normalised FROM clean GROUP BY ts
"""

FEATURE_CORRELATION_MATRIX_SQL = f"WITH {_CLEAN} " + " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n, "
    + (f"CASE WHEN var_pop({x}) > 0 THEN 1.0 END AS r FROM clean" if x == y else
       f"CASE WHEN var_pop({x}) FILTER (WHERE {y} IS NOT NULL) > 0 AND "
       f"var_pop({y}) FILTER (WHERE {x} IS NOT NULL) > 0 THEN corr({x}, {y}) END AS r FROM clean")
    for x in _NUM for y in _NUM
)

TOP_CORRELATED_FEATURES_SQL = f"WITH {_CLEAN}, c AS (" + " UNION ALL ".join(
    f"SELECT '{x}' AS feature, CASE WHEN var_pop({x}) > 0 AND var_pop(kwh_normalised) > 0 "
    f"THEN corr({x}, kwh_normalised) END AS r FROM clean"
    for x in _NUM if x not in ("kwh", "kwh_normalised")
) + """)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY abs(r) DESC, feature)::INT AS rank, feature, r
  FROM c WHERE r IS NOT NULL
) t WHERE rank <= 5
"""

MONTHLY_BOX_STATS_SQL = f"""
WITH {_CLEAN},
v AS (SELECT month(ts) AS month, kwh_normalised AS v FROM clean WHERE kwh_normalised IS NOT NULL),
q AS (SELECT month, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY month),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.month, f.n, q1, median, q3,
       min(v) FILTER (WHERE v >= lf AND v <= uf) AS lower_whisker,
       max(v) FILTER (WHERE v >= lf AND v <= uf) AS upper_whisker,
       count(*) FILTER (WHERE v < lf OR v > uf) AS outliers
FROM f JOIN v USING (month) GROUP BY ALL
"""


def _bin_sql(v: str, lo: str, hi: str, bins: int) -> str:
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {hi} = {lo} THEN 1 ELSE "
            f"least(greatest(floor({bins} * ({v} - {lo}) / ({hi} - {lo}))::INT + 1, 1), {bins}) END")


OUTPUT_IRRADIANCE_HISTOGRAM_SQL = f"""
WITH {_CLEAN},
b AS (SELECT year(ts)::INT AS year, ghi AS x, kwh_normalised AS y,
             min(ghi) OVER (PARTITION BY year(ts)) AS xlo, max(ghi) OVER (PARTITION BY year(ts)) AS xhi,
             min(kwh_normalised) OVER (PARTITION BY year(ts)) AS ylo,
             max(kwh_normalised) OVER (PARTITION BY year(ts)) AS yhi FROM clean),
c AS (SELECT year, {_bin_sql('x', 'xlo', 'xhi', 20)} AS x_bin, {_bin_sql('y', 'ylo', 'yhi', 20)} AS y_bin FROM b)
SELECT year, x_bin, y_bin, count(*) AS count FROM c
WHERE x_bin IS NOT NULL AND y_bin IS NOT NULL GROUP BY ALL
UNION ALL SELECT year, x_bin, NULL, count(*) FROM c WHERE x_bin IS NOT NULL GROUP BY year, x_bin
UNION ALL SELECT year, NULL, y_bin, count(*) FROM c WHERE y_bin IS NOT NULL GROUP BY year, y_bin
"""

OUTPUT_BY_CLOUD_AND_TEMPERATURE_SQL = f"""
WITH {_CLEAN},
r AS (SELECT min(temperature) AS lo, max(temperature) AS hi FROM clean),
b AS (SELECT cloud_type, {_bin_sql('temperature', 'lo', 'hi', 20)} AS temp_bin, kwh_normalised AS y
      FROM clean, r)
SELECT cloud_type, temp_bin, count(*) AS n, avg(y) AS mean_output, min(y) AS min_output,
       max(y) AS max_output
FROM b WHERE temp_bin IS NOT NULL GROUP BY ALL
"""

POOLED_HOURLY_AUTOCORRELATION_SQL = f"""
WITH p AS ({POOLED_HOURLY_MEAN_SQL}),
x AS (SELECT row_number() OVER (ORDER BY ts) AS t, kwh_normalised - avg(kwh_normalised) OVER () AS d,
             count(*) OVER () AS n FROM p),
lags AS (SELECT unnest(range(1, 49)) AS lag),
den AS (SELECT sum(d * d) AS s, any_value(n) AS n FROM x)
SELECT lags.lag::INT AS lag,
       CASE WHEN den.s <> 0 THEN coalesce((SELECT sum(a.d * b.d) FROM x a JOIN x b ON b.t = a.t + lags.lag), 0) / den.s END AS r,
       1.96 / sqrt(den.n) AS band95, 2.576 / sqrt(den.n) AS band99
FROM lags, den WHERE lags.lag <= den.n - 1
"""

MONTHLY_ACF_BARTLETT_SQL = f"""
WITH m AS ({MONTHLY_FROM_WEEKLY_SQL}),
x AS (SELECT site_name, row_number() OVER (PARTITION BY site_name ORDER BY month_end) AS t,
             kwh - avg(kwh) OVER (PARTITION BY site_name) AS d,
             count(*) OVER (PARTITION BY site_name) AS n FROM m),
den AS (SELECT site_name, sum(d * d) AS s, any_value(n) AS n FROM x GROUP BY site_name),
lags AS (SELECT site_name, unnest(range(1, least(floor(10 * log10(n))::INT, n - 1) + 1)) AS lag, s, n
         FROM den WHERE n >= 2),
num AS (SELECT l.site_name, l.lag, sum(a.d * b.d) AS num
        FROM lags l JOIN x a ON a.site_name = l.site_name
        JOIN x b ON b.site_name = l.site_name AND b.t = a.t + l.lag GROUP BY ALL),
r AS (SELECT l.site_name, l.lag::INT AS lag, l.n,
             CASE WHEN l.s <> 0 THEN coalesce(num.num, 0) / l.s END AS r
      FROM lags l LEFT JOIN num USING (site_name, lag))
SELECT site_name, lag, r,
       1.96 * sqrt((1 + 2 * coalesce(sum(coalesce(r, 0) * coalesce(r, 0)) OVER (
           PARTITION BY site_name ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) AS band
FROM r
"""
