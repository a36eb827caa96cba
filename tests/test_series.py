"""Daily series, heat stress and forecasts against values worked out by hand and against what was measured later."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.helpers import log_rows, reading
from tidewater.operators import curation, series
from tidewater.plans import runs

ZONES = "reef_id string, name string, lat double, lon double"


def test_gaps_are_filled_from_measured_days(spark):
    zones = spark.createDataFrame([("A", "a", -10.0, 1.0), ("B", "b", 20.0, 1.0), ("C", "c", 5.0, 1.0)], ZONES)
    raw = log_rows(spark, [
        reading("A", sst=20.0, ts="2026-01-02T23:00:00-02:00"), reading("A", sst=22.0, ts="2026-01-03T12:00:00Z"),  # both on 3 January in UTC
        reading("A", sst=22.0, ts="2026-01-03T12:00:00Z"), reading("a", sst=27.0, ts="2026-01-06T00:00:00Z"),
        # A mock value, a Kelvin value and a fill code don't count.
        reading("A", sst=35.0, ts="2026-01-04T00:00:00Z", source="mock"), reading("A", sst=300.0, ts="2026-01-04T00:00:00Z"), reading("A", sst=-999.0, ts="2026-01-05T00:00:00Z"),
        reading("B", sst=10.0, ts="2025-12-30T00:00:00Z"), reading("B", sst=20.0, ts="2026-01-09T00:00:00Z"), reading("new", sst=20.0, ts="2026-01-01T00:00:00Z")])
    measured = series.measured_days(curation.curated_readings(raw, zones))
    got = {(r.reef_id, r.day.day): (pytest.approx(r.sst_celsius), r.source, r.n_readings) for r in series.complete_days(measured, zones, "2026-01-01", "2026-01-07").collect()}
    assert len(got) == 21
    assert [got["A", d] for d in range(1, 8)] == [
        (21.0, "held", 0), (21.0, "held", 0), (21.0, "measured", 2), (23.0, "interpolated", 0), (25.0, "interpolated", 0), (27.0, "measured", 1), (27.0, "held", 0)]
    assert [got["B", d] for d in range(1, 8)] == [(11.0 + d, "interpolated", 0) for d in range(1, 8)]
    assert {got["C", d][1:] for d in range(1, 8)} == {("baseline", 0)} and got["C", 1][0] == 27.5


def test_measured_days_on_one_side_of_the_range(spark):
    zones = spark.createDataFrame([("A", "a", 0.0, 1.0), ("B", "b", 0.0, 1.0)], ZONES)
    rows = [("A", date(2025, 1, 1), 20.0, 1), ("A", date(2025, 2, 1), 21.0, 1), ("B", date(2027, 1, 1), 22.0, 1), ("B", date(2027, 2, 1), 23.0, 1)]
    got = series.complete_days(spark.createDataFrame(rows, "reef_id string, day date, sst_celsius double, n_readings long"), zones, "2026-01-01", "2026-01-02")
    assert sorted((r.reef_id, r.day.day, r.sst_celsius, r.source) for r in got.collect()) == [
        ("A", 1, 21.0, "held"), ("A", 2, 21.0, "held"), ("B", 1, 22.0, "held"), ("B", 2, 22.0, "held")]


def test_every_zone_has_every_day(spark, sf0001):
    got = runs.complete_daily_sst(spark, sf0001)
    n = got.agg(F.count("sst_celsius"), F.count_distinct("reef_id", "day"), F.count(F.lit(1))).first()
    assert set(n) == {365 * runs.catalog(spark, sf0001).count()}


def test_heat_adds_up_over_twelve_weeks(spark):
    start = date(2026, 1, 1)
    temperatures = {"steady": lambda k: 30.0, "cool": lambda k: 29.0, "spike": lambda k: 29.7 if k == 10 else 20.0}
    rows = [(zone, start + timedelta(k), sst(k)) for zone, sst in temperatures.items() for k in range(120)]
    got = {(r.reef_id, (r.day - start).days): r.heat_weeks for r in series.heat_stress(spark.createDataFrame(rows, "reef_id string, day date, sst_celsius double")).collect()}
    assert [got["steady", k] for k in (0, 6, 82, 83, 84, 119)] == [0.1429, 1.0, 11.8571, 12.0, 12.0, 12.0]
    assert {got["cool", k] for k in range(120)} == {0.0}
    assert [got["spike", k] for k in (9, 10, 93, 94)] == [0.0, 0.1, 0.1, 0.0]


def test_forecast_without_measurements_is_the_baseline(spark):
    zones = spark.createDataFrame([("A", "a", -10.0, 1.0)], ZONES)
    none = spark.createDataFrame([], "reef_id string, day date, sst_celsius double, n_readings long")
    assert [tuple(r) for r in series.forecast(none, zones, "2026-12-01", "2026-12-01").collect()] == [("A", date(2026, 12, 1), 27.0, 0.0)]


def test_forecast_beats_repeating_the_last_month(spark, sf001):
    days = runs.complete_daily_sst(spark, sf001).where("source = 'measured'")
    november = days.where("day between '2026-11-01' and '2026-11-30'").groupBy("reef_id").agg(F.avg("sst_celsius").alias("last_month"))
    scored = runs.bleaching_forecast(spark, sf001).join(days, ["reef_id", "day"]).join(november, "reef_id")
    n, error, naive = scored.agg(F.count(F.lit(1)), F.avg(F.abs(F.col("forecast_sst") - F.col("sst_celsius"))), F.avg(F.abs(F.col("last_month") - F.col("sst_celsius")))).first()
    assert n >= 100 and error <= 0.9 * naive


def test_later_messages_change_no_forecast(spark, sf0001):
    raw, zones = runs.messages(spark, sf0001), runs.catalog(spark, sf0001)
    zone = zones.first().reef_id
    later = log_rows(spark, [reading(zone, sst=39.0, ts="2026-11-20T00:00:00Z")] * 5, partition=-1, at=datetime(2026, 12, 1, tzinfo=timezone.utc))
    columns = ["partition", "offset", "timestamp", "value"]
    both = [{tuple(r) for r in runs.forecast_from(log, zones, "2026-12-01", 30).collect()} for log in (raw.select(columns), raw.select(columns).union(later.select(columns)))]
    assert both[0] == both[1] and len(both[0]) == 30 * zones.count()
