"""Daily temperature series per catalogued zone: gaps filled, heat stress added up, days ahead forecast.

Everything starts from measured days, which are small: one row per zone and day, however many
readings a zone sends. All steps share one partitioning by zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import DEFAULTS, PlanParams
from tidewater.functions.scoring import bleaching_risk, sst_baseline
from tidewater.functions.timefmt import utc_day
from tidewater.sources.grid import MEASURED

#: Celsius values that sea water can have; others are Kelvin values or fill codes.
PLAUSIBLE_C = (-2.0, 40.0)
#: Heat stress adds up over twelve weeks.
STRESS_DAYS = 84
#: A zone's own departure from the fleet counts as if this many more days had shown none.
PRIOR_DAYS = 2


def measured_days(readings: DataFrame) -> DataFrame:
    """Mean measured SST and number of readings per catalogued zone and UTC day, from curated readings."""
    usable = F.col("in_catalog") & (F.col("data_source") == MEASURED) & F.col("sst_celsius").between(*PLAUSIBLE_C)
    return readings.where(usable).groupBy("reef_id", utc_day(F.col("event_time")).alias("day")).agg(
        F.avg("sst_celsius").alias("sst_celsius"), F.count(F.lit(1)).alias("n_readings"))


def complete_days(measured: DataFrame, zones: DataFrame, first_day: str, last_day: str, p: PlanParams = DEFAULTS) -> DataFrame:
    """One temperature per catalogued zone and day, and where it comes from.

    A day without a measurement lies on the straight line between the nearest measured days, or
    takes the value of the only side that has one, or the latitude baseline in a zone never
    measured. Measured days outside the range count as neighbours too.
    """
    first, last = (F.lit(d).cast("date") for d in (first_day, last_day))
    by_day = Window.partitionBy("reef_id").orderBy("day")
    # Each measured day answers for the days up to the next one, the first also for those before it.
    spans = measured.select("reef_id", F.col("day").alias("known"), F.col("sst_celsius").alias("value"), "n_readings",
                            F.lag("day").over(by_day).alias("earlier"), F.lead(F.struct("day", "sst_celsius")).over(by_day).alias("next"))
    since = F.when(F.col("earlier").isNull(), first).otherwise(F.greatest(first, "known"))
    until = F.least(last, F.date_sub("next.day", 1))  # the last day where none follows
    rows = (zones.select("reef_id", "lat").join(spans, "reef_id", "left").where(since <= until)
            .withColumn("day", F.explode(F.sequence(since, until))))
    passed, gap = F.date_diff("day", "known"), F.date_diff("next.day", "known")
    source = (F.when(F.col("known").isNull(), "baseline").when(passed == 0, "measured")
              .when((passed < 0) | F.col("next").isNull(), "held").otherwise("interpolated"))
    between = F.col("value") + (F.col("next.sst_celsius") - F.col("value")) * passed / gap
    return rows.withColumn("source", source).select(
        "reef_id", "day",
        F.when(F.col("source") == "baseline", sst_baseline(F.col("lat"), p)).when(F.col("source") == "interpolated", between).otherwise(F.col("value")).alias("sst_celsius"),
        "source", F.when(F.col("source") == "measured", F.col("n_readings")).otherwise(F.lit(0)).cast("bigint").alias("n_readings"))


def heat_stress(days: DataFrame, p: PlanParams = DEFAULTS) -> DataFrame:
    """Degree-weeks above the bleaching line over the twelve weeks that end with each day.

    ``days`` has every day of each zone once. Each sum is taken afresh from its own days, so a
    zone that has cooled down returns to exactly 0.
    """
    recent = Window.partitionBy("reef_id").orderBy("day").rowsBetween(1 - STRESS_DAYS, 0)
    excess = F.greatest(F.col("sst_celsius") - p.bleaching_line_c, F.lit(0.0))
    return days.select("reef_id", "day", F.round(F.sum(excess).over(recent) / 7, 4).alias("heat_weeks"))


def _season(day: Column, lat: Column) -> tuple[Column, Column]:
    """A yearly wave as cosine and sine, turned over south of the equator."""
    angle = F.dayofyear(day) * (2 * math.pi / 365.25)
    return F.signum(lat) * F.cos(angle), F.signum(lat) * F.sin(angle)


def forecast(measured: DataFrame, zones: DataFrame, first_day: str, last_day: str, p: PlanParams = DEFAULTS) -> DataFrame:
    """Expected SST and bleaching risk per catalogued zone for days to come.

    The forecast is the latitude baseline, plus the season fitted to all measured days by least
    squares, plus the zone's mean departure from both. Without any measured day it is the baseline.
    """
    c, s = _season(F.col("day"), F.col("lat"))
    above = F.col("sst_celsius") - sst_baseline(F.col("lat"), p)
    seen = measured.join(zones.select("reef_id", "lat"), "reef_id").where(F.abs("lat") <= 90).select("reef_id", c.alias("c"), s.alias("s"), above.alias("above"))
    # The normal equations of two unknowns; 1 on their diagonal keeps them solvable for any input.
    sums = seen.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)).alias(a + b) for a, b in ("cc", "cs", "ss", ("c", "above"), ("s", "above"))])
    cc, ss, det = F.col("cc") + 1, F.col("ss") + 1, (F.col("cc") + 1) * (F.col("ss") + 1) - F.col("cs") * F.col("cs")
    wave = sums.select(((F.col("cabove") * ss - F.col("sabove") * F.col("cs")) / det).alias("wave_c"),
                       ((F.col("sabove") * cc - F.col("cabove") * F.col("cs")) / det).alias("wave_s"))
    own = seen.crossJoin(wave).groupBy("reef_id").agg(
        (F.sum(F.col("above") - F.col("wave_c") * F.col("c") - F.col("wave_s") * F.col("s")) / (F.count(F.lit(1)) + PRIOR_DAYS)).alias("own"))
    ahead = F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    sst = sst_baseline(F.col("lat"), p) + F.col("wave_c") * c + F.col("wave_s") * s + F.coalesce("own", F.lit(0.0))
    rows = zones.select("reef_id", "lat").join(own, "reef_id", "left").crossJoin(wave).withColumn("day", ahead)
    return rows.select("reef_id", "day", F.round(sst, 4).alias("forecast_sst")).withColumn("bleaching_risk", bleaching_risk(F.col("forecast_sst"), p))
