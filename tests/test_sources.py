"""Round trips of the weather CSV reader and the per-series writer."""

from __future__ import annotations

import os
import tempfile

from heliocast.sources.sinks import write_by_series
from heliocast.sources.tables import WEATHER_MEASURES, read_weather_csv, weather_csv_file_report

HEADER = ("Year,Month,Day,Hour,Minute,Temperature,Alpha,Aerosol Optical Depth,Asymmetry,"
          "Clearsky DHI,Clearsky DNI,Clearsky GHI,Cloud Fill Flag,Cloud Type,Dew Point,DHI,DNI,"
          "Fill Flag,GHI,Ozone,Relative Humidity,Solar Zenith Angle,SSA,Surface Albedo,Pressure,"
          "Precipitable Water,Wind Direction,Wind Speed,UV A,UV B")


def _line(y, mo, d, h, mi, base):
    # Made-up measure values: temperature = base, then base + 1, … in file order.
    vals = [base + i for i in range(22)]
    cells = vals[:7] + [0, 4] + vals[7:10] + [1] + vals[10:]
    return ",".join(str(v) for v in [y, mo, d, h, mi, *cells])


def test_weather_csv_skips_preamble_and_keys_by_folder(spark):
    root = tempfile.mkdtemp(prefix="weather-csv-")
    for site, base in [("Site A", 10), ("B #2", 50)]:
        folder = os.path.join(root, site)
        os.makedirs(folder)
        with open(os.path.join(folder, f"{site}_2023.csv"), "w") as fh:
            # Two made-up preamble lines before the header, as delivered.
            fh.write("Source,Location ID,City\nNSRDB,123,Somewhere\n")
            fh.write(HEADER + "\n")
            fh.write(_line(2023, 1, 1, 0, 0, base) + "\n")
            fh.write(_line(2023, 1, 1, 1, 0, base) + "\n")
    df = read_weather_csv(spark, os.path.join(root, "*", "*.csv"))
    rows = sorted(df.collect(), key=lambda r: (r["source_path"], r["obs_hour"]))
    assert len(rows) == 4
    assert rows[0]["source_path"] == "weather/B #2/B #2_2023.csv"
    r = rows[2]
    assert r["source_path"] == "weather/Site A/Site A_2023.csv"
    assert (r["cloud_fill_flag"], r["cloud_type"], r["fill_flag"]) == (0, 4, 1)
    assert [r[m] for m in WEATHER_MEASURES] == [10.0 + i for i in range(22)]


def test_file_report_flags_lines_beyond_preamble_and_header(spark):
    root = tempfile.mkdtemp(prefix="weather-report-")
    for site, corrupt in [("Good", False), ("Broken+1", True)]:
        folder = os.path.join(root, site)
        os.makedirs(folder)
        with open(os.path.join(folder, f"{site}_2022.csv"), "w") as fh:
            fh.write("Source,Location ID,City\nNSRDB,123,Somewhere\n")
            fh.write(HEADER + "\n")
            fh.write(_line(2022, 3, 1, 0, 0, 5) + "\n")
            if corrupt:
                # A made-up damaged line: the year is not a number.
                fh.write("20x2,3,1,1,0" + ",1.0" * 25 + "\n")
            fh.write(_line(2022, 3, 1, 2, 0, 5) + "\n")
    got = {r["site_name"]: r for r in weather_csv_file_report(spark, os.path.join(root, "*", "*.csv")).collect()}
    assert set(got) == {"Good", "Broken+1"}
    assert (got["Good"]["lines"], got["Good"]["kept"], got["Good"]["rejected"]) == (5, 2, 3)
    assert not got["Good"]["bad_data"]
    assert (got["Broken+1"]["lines"], got["Broken+1"]["kept"], got["Broken+1"]["rejected"]) == (6, 2, 4)
    assert got["Broken+1"]["bad_data"]
    assert got["Broken+1"]["source_path"] == "weather/Broken+1/Broken+1_2022.csv"


def test_write_by_series_round_trip(spark):
    rows = [("A", i, float(i)) for i in range(50)] + [("B/C #1", 1, 2.0), (" d ", 2, 3.0)]
    df = spark.createDataFrame(rows, "site string, i int, v double")
    out = os.path.join(tempfile.mkdtemp(prefix="by-series-"), "out")
    write_by_series(df, out, "site")
    back = spark.read.parquet(out)
    assert sorted(tuple(r) for r in back.select("site", "i", "v").collect()) == sorted(rows)
