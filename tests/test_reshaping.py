"""Long-form reshaping of forecasts and indicator columns against brute-force versions
on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from heliocast.operators import features

W0 = dt.date(2024, 1, 7)


def wk(n: int) -> dt.date:
    return W0 + dt.timedelta(days=7 * n)


def _brute_melt(weekly: pd.DataFrame, fc: pd.DataFrame, models: list[str]) -> set[tuple]:
    out = set()
    for r in weekly[weekly["split"] == "test"].itertuples(index=False):
        out.add((r.site_name, r.week_end, "actual", r.kwh, r.kwh))
        for m in models:
            hit = fc[(fc["site_name"] == r.site_name) & (fc["week_end"] == r.week_end) & (fc["model"] == m)]
            v = None if hit.empty or pd.isna(hit["forecast"].iloc[0]) else float(hit["forecast"].iloc[0])
            out.add((r.site_name, r.week_end, m, v, r.kwh))
    return out


def test_indicators_match_a_per_row_loop_with_an_other_code(spark):
    # Five distinct values with a cap of three: the two commonest keep their codes, the
    # rest (and a NULL) share 'other'.
    values = [1, 1, 1, 2, 2, 3, 4, 5, None, 1]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, c int")
    vocab = features.category_vocabulary(df, "c", 3)
    got = features.one_hot_long(df, ["id"], "c", vocab).collect()
    codes = sorted({r["code"] for r in got})
    assert codes == [-1, 1, 2]
    table = {(r["id"], r["code"]): r["value"] for r in got}
    assert len(table) == len(got) == len(values) * 3
    for i, v in enumerate(values):
        own = v if v in (1, 2) else -1
        for c in codes:
            assert table[(i, c)] == (1.0 if c == own else 0.0)


def test_indicators_without_a_cap_give_each_value_and_null_its_column(spark):
    values = [7, None, 7, 8]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, c int")
    vocab = features.category_vocabulary(df, "c", 15)
    got = features.one_hot_long(df, ["id"], "c", vocab).collect()
    table = {(r["id"], r["code"]): r["value"] for r in got}
    assert len(got) == len(values) * 3
    for i, v in enumerate(values):
        for c in (7, 8, None):
            assert table[(i, c)] == (1.0 if c == v else 0.0)
