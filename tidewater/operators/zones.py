"""Per-zone aggregates over scored observations.

All means are exact: values are summed as decimals and rounded half up at the end, so
results do not depend on partitioning. Aggregations are plain ``groupBy().agg()``; Spark
combines partial aggregates map-side, so a zone holding a large share of all messages
costs one partial row per map task, not one hot reducer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import DEFAULTS, PlanParams
from tidewater.functions.numeric import exact, mean_half_up, mean_of, mean_with_outsized, outsized
from tidewater.functions.scoring import bleaching_risk as bleaching_formula
from tidewater.functions.timefmt import utc_day
from tidewater.operators.messages import SCORED_SQL
from tidewater.session import store_table, task_parallelism

#: Sliding windows that one task puts together, about.
TASK_WINDOWS = 500_000
ZONE_KEY = ("reef_id", "name", "lat", "lon")


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def risk_totals(scored: DataFrame, keys=ZONE_KEY) -> DataFrame:
    """Additive per-group totals behind the zone means; they merge by plain addition.

    Keeping totals (not means) lets streaming and incremental jobs fold new messages in.
    """
    values = {"sst": F.col("sst_celsius"), "bleach": F.col("bleaching_risk"), "score": F.round("risk_score", 4)}
    return scored.groupBy(*keys).agg(
        *(F.sum(exact(v)).alias(f"{k}_sum") for k, v in values.items()),
        *(F.sum(outsized(v)).alias(f"{k}_large") for k, v in values.items()),
        F.count_if(_usable(F.col("sst_celsius"))).alias("sst_n"),
        F.count_if(_usable(F.col("bleaching_risk"))).alias("bleach_n"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def means_from_totals(totals: DataFrame, keys=ZONE_KEY) -> DataFrame:
    """Zone risk rows from additive totals: three means rounded half up to 4 places."""
    return totals.select(
        *keys,
        mean_with_outsized(F.col("sst_sum"), F.col("sst_n"), F.col("sst_large")).alias("avg_sst"),
        mean_with_outsized(F.col("bleach_sum"), F.col("bleach_n"), F.col("bleach_large")).alias("avg_bleaching_risk"),
        mean_with_outsized(F.coalesce(F.col("score_sum"), F.lit(0).cast("decimal(30,8)")), F.col("n_messages"), F.col("score_large")).alias("avg_risk_score"),
        F.col("n_messages").cast("bigint").alias("n_messages"),
    )


def zone_risk(scored: DataFrame) -> DataFrame:
    """Mean SST, bleaching risk and score per zone identity (id, name, lat, lon).

    A null reading is skipped by ``avg_sst`` but counts as score 0 in ``avg_risk_score``.
    """
    return means_from_totals(risk_totals(scored))


def zone_risk_by_source(scored: DataFrame) -> DataFrame:
    """Mean SST and score per (zone id, data source), to separate measured from mock readings."""
    return scored.groupBy("reef_id", "data_source").agg(
        F.count(F.lit(1)).alias("n_messages"),
        mean_of(F.col("sst_celsius")).alias("avg_sst"),
        mean_of(F.round("risk_score", 4)).alias("avg_risk_score"),
    )


def identity_conflicts(scored: DataFrame) -> DataFrame:
    """Zone ids seen with two or more distinct (name, lat, lon) triples; nulls are values."""
    per_identity = scored.groupBy(*ZONE_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_identity.groupBy("reef_id").agg(
        F.count(F.lit(1)).alias("n_identities"), F.sum("n").alias("n_messages")
    )
    return per_id.filter(F.col("n_identities") >= 2).select(
        "reef_id", F.col("n_identities").cast("bigint"), F.col("n_messages").cast("bigint")
    )


def data_quality(scored_with_value: DataFrame) -> DataFrame:
    """Per zone id: source mix, missing SSTs, resent copies and the reading time covered.

    ``scored_with_value`` carries the raw ``value`` and ``event_time``. Resent copies are
    counted from a SHA-256 digest of the raw bytes, which keeps the distinct-count shuffle
    small.
    """
    src = F.col("data_source")
    digest = F.unhex(F.sha2(F.col("value"), 256))
    return scored_with_value.groupBy("reef_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(src == "NOAA_ERDDAP").alias("n_noaa"),
        F.count_if(src == "mock").alias("n_mock"),
        F.count_if(src.isNull() | ~src.isin("NOAA_ERDDAP", "mock")).alias("n_other_source"),
        F.count_if(~_usable(F.col("sst_celsius"))).alias("n_null_sst"),
        (F.count(F.lit(1)) - F.count_distinct(digest)).alias("n_resent"),
        F.min("event_time").alias("first_reading"),
        F.max("event_time").alias("last_reading"),
    )


def bleaching_recheck(scored: DataFrame, p: PlanParams = DEFAULTS) -> DataFrame:
    """Readings whose reported bleaching risk disagrees with the formula on their own SST."""
    sst = F.col("sst_celsius")
    given = F.col("bleaching_risk")
    expected = bleaching_formula(sst, p)
    rows = scored.filter(_usable(sst)).withColumn("expected_risk", expected)
    mismatch = ~_usable(given) | (F.abs(given - F.col("expected_risk")) > 0.00005)
    return rows.filter(mismatch).select(
        "partition", "offset", "reef_id", "sst_celsius", given.alias("given_risk"), "expected_risk"
    )


def _window_totals(scored: DataFrame, window: Column, p: PlanParams) -> DataFrame:
    """Additive totals behind the window means, per zone id and event-time window."""
    sst, lat, score = F.col("sst_celsius"), F.col("lat"), F.round("risk_score", 4)
    level, slope = (F.lit(str(x)).cast("decimal(8,4)") for x in (p.baseline_c, p.baseline_per_degree))
    anomaly = (exact(sst) - (level - slope * F.abs(exact(lat)))).cast("decimal(24,10)")
    compared = _usable(sst) & _usable(lat)
    large = F.when(compared & anomaly.isNull(), sst - (p.baseline_c - p.baseline_per_degree * F.abs(lat)))
    return scored.filter(F.col("event_time").isNotNull()).groupBy("reef_id", window.alias("w")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.max(F.when(_usable(sst), sst)).alias("max_sst"),
        F.sum(exact(sst)).alias("sst_sum"), F.sum(outsized(sst)).alias("sst_large"), F.count_if(_usable(sst)).alias("sst_n"),
        F.sum(exact(score)).alias("score_sum"), F.sum(outsized(score)).alias("score_large"), F.count_if(_usable(score)).alias("score_n"),
        F.sum(anomaly).alias("anomaly_sum"), F.sum(large).alias("anomaly_large"), F.count_if(compared).alias("anomaly_n"),
    )


def _merge_panes(totals: DataFrame, size: int, slide: int) -> DataFrame:
    """Totals of sliding windows from those of the panes, ``slide`` long, that they consist of.

    A pane belongs to several windows, so panes are dealt by zone to as many tasks as keep the
    windows of each task few.
    """
    totals = store_table(totals, "panes")
    tasks = max(task_parallelism(totals.sparkSession), -(-totals.count() * (size // slide) // TASK_WINDOWS))
    totals = totals.repartition(tasks, "reef_id")
    start = F.unix_micros("w.start")
    starts = F.sequence(start - (size - slide), start, F.lit(slide))
    spread = totals.withColumn("at", F.explode(starts)).drop("w")
    added = [c for c in totals.columns if c not in ("reef_id", "w", "max_sst")]
    merged = spread.groupBy("reef_id", "at").agg(F.max("max_sst").alias("max_sst"), *[F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in added])
    return merged.withColumn("w", F.struct(F.timestamp_micros("at").alias("start"), F.timestamp_micros(F.col("at") + size).alias("end")))


def windowed_risk(scored: DataFrame, size: str = "1 day", slide: str | None = None,
                  p: PlanParams = DEFAULTS) -> DataFrame:
    """SST, peak SST, risk and SST anomaly per zone id and event-time window.

    Windows are aligned to 00:00 UTC. With ``slide`` equal to ``size`` they tumble. The
    anomaly is SST minus the latitude baseline ``28 - 0.1*abs(lat)``. The same function
    serves batch and streaming input (streams add a watermark before calling it). In a batch,
    each reading is added up once, in the pane between two window starts, and the windows are
    put together from pane totals.
    """
    length, step = (pd.Timedelta(x) // pd.Timedelta("1us") for x in (size, slide or size))
    if scored.isStreaming or length % step:
        totals = _window_totals(scored, F.window("event_time", size, slide or size), p)
    else:
        totals = _window_totals(scored, F.window("event_time", slide or size), p)
        if length > step:
            totals = _merge_panes(totals, length, step)

    def mean(name: str) -> Column:
        return mean_with_outsized(F.col(f"{name}_sum"), F.col(f"{name}_n"), F.col(f"{name}_large"))

    return totals.select(
        "reef_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("n_readings").cast("bigint"),
        mean("sst").alias("avg_sst"), "max_sst", mean("score").alias("avg_risk_score"), mean("anomaly").alias("avg_anomaly"),
    )


def bleaching_episodes(daily: DataFrame, line: float = DEFAULTS.bleaching_line_c) -> DataFrame:
    """Runs of days on which a zone's mean SST stayed above ``line``, with their length and peak.

    ``daily`` is the daily window table. A day with a mean at or below the line ends a run; days
    without a mean neither end nor lengthen one. A window holds one zone's days, not its readings.
    """
    days = daily.filter(F.col("avg_sst").isNotNull()).withColumn("hot", F.col("avg_sst") > line)
    # Hot days with the same number of cooler days before them belong to one run.
    cooler = F.count_if(~F.col("hot")).over(Window.partitionBy("reef_id").orderBy("window_start"))
    day = utc_day(F.col("window_start"))
    return days.withColumn("run", cooler).filter("hot").groupBy("reef_id", "run").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("n_days"), F.max("max_sst").alias("peak_sst")).drop("run")


def duck_mean_half_up(total: str, n: str, digits: int = 4) -> str:
    """DuckDB: ``total / n`` rounded half away from zero, from an exact decimal sum."""
    mag = f"(abs({total}) * 100000000)::HUGEINT"
    q = f"((2 * {mag} * {10 ** digits} + ({n})::HUGEINT * 100000000) // (2 * ({n})::HUGEINT * 100000000))"
    return f"CASE WHEN {n} > 0 THEN (sign({total}) * {q})::DOUBLE / {10 ** digits} END"


def _duck_exact(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN TRY_CAST({c} AS DECIMAL(20,8)) END"


_SCORE_DEC = "CAST(risk_score AS DECIMAL(20,8))"

ZONE_RISK_SQL = f"""
WITH s AS (SELECT *, {_duck_exact('sst_celsius')} AS sst_d, {_duck_exact('bleaching_risk')} AS b_d
           FROM ({SCORED_SQL}))
SELECT reef_id, name, lat, lon,
  {duck_mean_half_up('sum(sst_d)', 'count(sst_d)')} AS avg_sst,
  {duck_mean_half_up('sum(b_d)', 'count(b_d)')} AS avg_bleaching_risk,
  {duck_mean_half_up(f'sum({_SCORE_DEC})', 'count(*)')} AS avg_risk_score,
  count(*) AS n_messages
FROM s GROUP BY reef_id, name, lat, lon
"""

ZONE_RISK_BY_SOURCE_SQL = f"""
WITH s AS (SELECT *, {_duck_exact('sst_celsius')} AS sst_d FROM ({SCORED_SQL}))
SELECT reef_id, data_source, count(*) AS n_messages,
  {duck_mean_half_up('sum(sst_d)', 'count(sst_d)')} AS avg_sst,
  {duck_mean_half_up(f'sum({_SCORE_DEC})', 'count(*)')} AS avg_risk_score
FROM s GROUP BY reef_id, data_source
"""

IDENTITY_CONFLICTS_SQL = f"""
WITH per AS (SELECT reef_id, name, lat, lon, count(*) AS n FROM ({SCORED_SQL}) GROUP BY ALL)
SELECT reef_id, count(*) AS n_identities, sum(n)::BIGINT AS n_messages
FROM per GROUP BY reef_id HAVING count(*) >= 2
"""

BLEACHING_RECHECK_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN sst_celsius <= 29 THEN 0.0 WHEN sst_celsius >= 31 THEN 1.0
                 ELSE round((TRY_CAST(sst_celsius AS DECIMAL(20,8)) - 29) * 0.5, 4)::DOUBLE END AS expected_risk
  FROM ({SCORED_SQL}) WHERE sst_celsius IS NOT NULL AND NOT isnan(sst_celsius))
SELECT "partition", "offset", reef_id, sst_celsius, bleaching_risk AS given_risk, expected_risk
FROM s WHERE bleaching_risk IS NULL OR isnan(bleaching_risk) OR abs(bleaching_risk - expected_risk) > 0.00005
"""


def sst_trend(daily: DataFrame) -> DataFrame:
    """Per zone id: least-squares trend of daily mean SST in degrees per year, over days with a mean.

    ``daily`` is the daily window table (``windowed_risk`` with a one-day size). Zones
    with fewer than two such days get no row.
    """
    day = F.unix_seconds(F.col("window_start")) / 86400.0
    rows = daily.filter(F.col("avg_sst").isNotNull()).select("reef_id", day.alias("day"), "avg_sst", "window_start")
    out = rows.groupBy("reef_id").agg(
        (F.regr_slope("avg_sst", "day") * 365.25).alias("trend_c_per_year"),
        F.regr_count("avg_sst", "day").alias("n_days"),
        F.avg("avg_sst").alias("mean_daily_sst"),
        F.min("window_start").alias("first_day"),
        F.max("window_start").alias("last_day"),
    )
    return out.filter(F.col("n_days") >= 2).select(
        "reef_id", "n_days", utc_day(F.col("first_day")).alias("first_day"), utc_day(F.col("last_day")).alias("last_day"),
        "mean_daily_sst", "trend_c_per_year",
    )


# DuckDB statement of the episodes, over a view ``daily`` of the daily window table.
BLEACHING_EPISODES_SQL = """
WITH d AS (SELECT *, count(*) FILTER (WHERE avg_sst <= 29) OVER (PARTITION BY reef_id ORDER BY window_start) AS run
           FROM daily WHERE avg_sst IS NOT NULL)
SELECT reef_id, min(window_start)::DATE AS first_day, max(window_start)::DATE AS last_day, count(*) AS n_days, max(max_sst) AS peak_sst
FROM d WHERE avg_sst > 29 GROUP BY reef_id, run
"""
