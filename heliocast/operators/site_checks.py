"""Checks of a site's production against the sunlight that its weather reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocast.operators.quantiles import exact_quantiles

SHIFTS = range(-12, 12)  # hours by which a clock may be off


def _hour_bits(rows: DataFrame, key: str, ts: str, value: str, known: str, above: str) -> DataFrame:
    """Per series and day, the hours with a ``value`` and those above 0, as bits 0 to 23."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hour(ts))
    return rows.where(F.col(value).isNotNull()).groupBy(key, F.to_date(ts).alias("day")).agg(
        F.bit_or(bit).alias(known),
        F.coalesce(F.bit_or(F.when(F.col(value) > 0, bit)), F.lit(0).cast("bigint")).alias(above))


def _whole_day(bits: Column) -> Column:
    """Bits from which 24 bits in a row are set, the first one included."""
    for step in (1, 2, 4):
        bits = bits.bitwiseAND(F.shiftright(bits, step))
    return bits.bitwiseAND(F.shiftright(bits, 8)).bitwiseAND(F.shiftright(bits, 16))


def clock_shifts(output: DataFrame, sunlight: DataFrame, key: str = "site_name", ts: str = "ts",
                 made: str = "kwh", sun: str = "ghi") -> DataFrame:
    """How often output and sunlight disagree, per series, month and shift of the clock.

    Both tables hold at most one row per series and hour. An hour of output counts if the
    sunlight is known at all ``SHIFTS`` from it. ``mismatches`` counts the hours at which only one
    of the two is above 0. ``best`` marks the shift with the fewest, then the one nearest 0, then
    the negative one.

    A day's hours are packed into the bits of one number, so all shifts are compared at once on
    one small row per series and day.
    """
    made_days = _hour_bits(output, key, ts, made, "read", "makes")
    days = _hour_bits(sunlight, key, ts, sun, "known", "shines")

    def around(bits: str, shift: Column) -> Column:
        """Hours seen from another day: bit 0 is noon of the day before, bit 46 is 10:00 of the next."""
        col = F.col(bits)
        return (F.when(shift == 0, F.shiftleft(col, 12)).when(shift == 1, F.shiftright(col, 12))
                .otherwise(F.shiftleft(col.bitwiseAND(F.lit(2**11 - 1)), 36)))

    seen = days.withColumn("_from", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).groupBy(
        key, F.date_add("day", F.col("_from")).alias("day")).agg(
        *[F.bit_or(around(c, F.col("_from"))).alias(c) for c in ("known", "shines")])
    judged = made_days.join(seen, [key, "day"]).withColumn(
        "read", F.col("read").bitwiseAND(_whole_day(F.col("known")))).where("read <> 0")
    per_shift = [
        F.struct(F.lit(s).alias("shift"), F.bit_count(
            F.col("makes").bitwiseXOR(F.shiftright("shines", s + 12)).bitwiseAND(F.col("read"))).alias("differ"))
        for s in SHIFTS]
    months = judged.select(
        key, F.trunc("day", "month").alias("month"), F.bit_count("read").alias("n"), F.inline(F.array(*per_shift)),
    ).groupBy(key, "month", "shift").agg(
        F.sum("n").cast("bigint").alias("hours"), F.sum("differ").cast("bigint").alias("mismatches"))
    order = Window.partitionBy(key, "month").orderBy("mismatches", F.abs("shift"), "shift")
    return months.withColumn("best", F.row_number().over(order) == 1)


def capacity_estimates(hours: DataFrame, key: str = "site_name", made: str = "kwh",
                       sun: str = "ghi") -> DataFrame:
    """Median output at 1000 W/m² per series, over its ``hours`` with output and sunlight known."""
    ratio = hours.where(F.col(made).isNotNull() & (F.col(sun) > 0)).select(
        key, (F.col(made) * 1000 / F.col(sun)).alias("ratio"))
    return exact_quantiles(ratio, key, "ratio", [0.5]).select(
        key, F.col("n").alias("hours"), F.col("q").alias("capacity_kw"))


def yearly_changes(hours: DataFrame, key: str = "site_name", ts: str = "ts", made: str = "kwh",
                   sun: str = "ghi") -> DataFrame:
    """Change of output per sunlight from each month to the same one a year later, per series.

    Returns the number of such ``pairs``, the median change and its quartiles ``lower`` and
    ``upper``. Only hours with output and sunlight known count.
    """
    months = hours.where(F.col(made).isNotNull() & (F.col(sun) > 0)).groupBy(
        key, F.trunc(ts, "month").alias("month")).agg((F.sum(made) / F.sum(sun)).alias("yield")).where("yield > 0")
    earlier = months.select(key, F.add_months("month", 12).alias("month"), F.col("yield").alias("before"))
    change = F.col("yield") / F.col("before") - 1
    return months.join(earlier, [key, "month"]).groupBy(key).agg(
        F.count(F.lit(1)).alias("pairs"),
        *[F.percentile(change, p).alias(name)
          for name, p in (("yearly_change", 0.5), ("lower", 0.25), ("upper", 0.75))])
