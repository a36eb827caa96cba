"""Curated readings, backfilled measurements, episodes and impact costs against results worked out by hand."""

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.frames import duck, mismatches
from tests.helpers import log_rows, reading
from tidewater.operators import allocation, curation, zones
from tidewater.operators import messages as msg
from tidewater.plans import jobs, runs

ZONES = "reef_id string, name string, lat double, lon double, unit_cost long, capacity long"


def test_readings_are_tied_to_the_catalog(spark, work_dir):
    zones = spark.createDataFrame([("GBR_1", "North", -16.0, 145.0, 1, 1), ("X_1", "Upper", 1.0, 2.0, 1, 1), ("x_1", "Lower", 3.0, 4.0, 1, 1),
                                   (" PAD_1", "Padded", 5.0, 6.0, 1, 1), ("\u00c9_1", "Accent", 7.0, 8.0, 1, 1)], ZONES)
    ids = ["GBR_1", " gbr_1 ", "x_1", "X_1 ", "pad_1", "\u00e9_1", "\tGBR_1", "new"]
    values = [reading(k, name="as sent", lat=0.5, lon=0.5) for k in ids]
    # The first message again, one that another partition got earlier, and one without a temperature.
    raw = log_rows(spark, [*values, values[0], reading("GBR_1", sst=None)]).union(log_rows(spark, [values[1], values[1]], partition=-1, start=7))
    rows = {r.source_reef_id: r for r in jobs.curate(raw, zones, f"{work_dir}/readings").collect()}
    assert len(rows) == len(ids) == jobs.curate(raw, zones, f"{work_dir}/readings").count()
    assert {k: (r.reef_id, r.in_catalog, r.name) for k, r in rows.items()} == {
        "GBR_1": ("GBR_1", True, "North"), " gbr_1 ": ("GBR_1", True, "North"), "x_1": ("x_1", True, "Lower"), "X_1 ": ("X_1 ", False, "as sent"),
        "pad_1": (" PAD_1", True, "Padded"), "\u00e9_1": ("\u00e9_1", False, "as sent"), "\tGBR_1": ("\tGBR_1", False, "as sent"), "new": ("new", False, "as sent")}
    assert (rows["GBR_1"].partition, rows["GBR_1"].offset, rows["GBR_1"].lat) == (0, 0, -16.0)
    assert (rows[" gbr_1 "].partition, rows[" gbr_1 "].offset) == (-1, 7)


def test_curated_zones_have_one_identity(spark, sf001):
    got = runs.curated_readings(spark, sf001)
    valid = msg.validate(runs.messages(spark, sf001)).where("valid")
    assert got.count() == valid.select("value").distinct().count() == got.select("partition", "offset").distinct().count()
    assert got.where("in_catalog").groupBy("reef_id").agg(F.count_distinct("name", "lat", "lon").alias("n")).where("n <> 1").count() == 0
    assert got.columns == curation.COLUMNS


def _answer(kelvin):
    return json.dumps({"table": {"columnNames": [], "rows": [["t", 0.0, 0.0, kelvin]]}})


def test_backfill_publishes_only_what_is_missing(spark, work_dir):
    zones = spark.createDataFrame([("A", "Alpha", 1.0, 2.0, 1, 1), ("B", None, 3.0, 4.0, 1, 1)], ZONES)
    raw = log_rows(spark, [
        reading("A", ts="2026-05-01T23:00:00-02:00"),  # in UTC the day after
        reading("A", ts="2026-05-03T10:00:00Z", source="mock"), reading("B", ts="2026-05-01T00:00:00Z"), reading("b", ts="2026-05-02T00:00:00Z"),
        reading("B", sst=None, ts="2026-05-03T00:00:00Z")])
    asked, working = [], {"2026-05-01": 303.15, "2026-05-03": 302.65}

    def answer(requests):
        rows = requests.collect()
        asked.append(sorted((r.reef_id, str(r.request_day)) for r in rows))
        answers = [(k, r.reef_id, r.lat, r.lon, r.request_day, r.url, 200, _answer(working[str(r.request_day)])) if str(r.request_day) in working
                   else (k, r.reef_id, r.lat, r.lon, r.request_day, r.url, 503, "busy") for k, r in enumerate(rows)]
        return spark.createDataFrame(answers, "request_id long, reef_id string, lat double, lon double, request_day date, url string, http_status int, body string")

    add = jobs.add_to_log(f"{work_dir}/log")

    def run():
        log = raw.select("value")
        if asked:
            log = log.union(spark.read.parquet(f"{work_dir}/log").select("value"))
        return jobs.backfill_measured(log, zones, "2026-05-01", "2026-05-03", answer, add).collect()

    first = {(r.reef_id, r.request_day): r for r in run()}
    assert asked[0] == [("A", "2026-05-01"), ("A", "2026-05-03"), ("B", "2026-05-02"), ("B", "2026-05-03")]
    assert {k: r.sst_celsius for k, r in first.items()} == {("A", date(2026, 5, 1)): 30.0, ("A", date(2026, 5, 3)): 29.5, ("B", date(2026, 5, 3)): 29.5}
    assert json.loads(first["B", date(2026, 5, 3)].value) == {
        "reef_id": "B", "name": None, "lat": 3.0, "lon": 4.0, "sst_celsius": 29.5, "bleaching_risk": 0.25, "data_source": "NOAA_ERDDAP", "timestamp": "2026-05-03T00:00:00+00:00"}
    assert run() == [] and asked[1] == [("B", "2026-05-02")]
    working["2026-05-02"] = 300.15
    assert [(r.reef_id, r.sst_celsius) for r in run()] == [("B", 27.0)]
    assert run() == [] and asked[3] == [] and spark.read.parquet(f"{work_dir}/log").count() == 4


def test_episodes_of_hot_days(spark):
    # None is a day on which the zone reported no temperature; day 5 has no reading at all.
    means = {1: 29.5, 2: None, 3: 31.0, 4: 29.0, 6: 30.0, 7: 30.5, 8: 28.0, 9: 29.0001}
    rows = [("A", datetime(2026, 5, d, tzinfo=timezone.utc), m, None if m is None else m + 1) for d, m in means.items()]
    rows.append(("B", datetime(2026, 5, 9, tzinfo=timezone.utc), 20.0, 40.0))
    got = zones.bleaching_episodes(spark.createDataFrame(rows, "reef_id string, window_start timestamp, avg_sst double, max_sst double"))
    assert sorted(map(tuple, got.collect())) == [
        ("A", date(2026, 5, 1), date(2026, 5, 3), 2, 32.0), ("A", date(2026, 5, 6), date(2026, 5, 7), 2, 31.5), ("A", date(2026, 5, 9), date(2026, 5, 9), 1, 30.0001)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_episodes_match_sql(spark, data_root, folder):
    daily = runs.daily_zone_risk(spark, f"{data_root}/{folder}")
    con = duck(f"{data_root}/{folder}")
    con.register("daily", daily.toPandas())
    got = zones.bleaching_episodes(daily)
    assert mismatches(con.execute(zones.BLEACHING_EPISODES_SQL).df(), got.toPandas()) == []
    assert got.agg(F.sum("n_days")).first()[0] == daily.where("avg_sst > 29").count()


def test_cost_of_impact(spark):
    rows = [("A", 0.5, 100, 10), ("B", 0.5, 50, 10), ("C", 0.0, 1, 1000), ("D", float("inf"), 1, 1), ("E", 0.9, 10, 0), ("F", 0.25, 0, 20)]
    inputs = spark.createDataFrame(rows, "reef_id string, risk_score double, unit_cost long, capacity long")
    got = {r.target_pct: (r.target_impact, r.min_budget) for r in allocation.cost_of_impact(inputs).collect()}
    # F costs nothing and has 5 of the impact of 15, then B gives 5 for 500 and A 5 for 1000.
    assert sorted(got) == list(range(1, 101))
    expected = {33: (4.95, 0.0), 50: (7.5, 250.0), 66: (9.9, 490.0), 70: (10.5, 600.0), 100: (15.0, 1500.0)}
    assert all(got[k] == pytest.approx(v) for k, v in expected.items())
    assert {tuple(r)[1:] for r in allocation.cost_of_impact(inputs.where("reef_id = 'C'")).collect()} == {(0.0, 0.0)}


def test_each_percent_of_impact_costs_at_least_as_much_as_the_last(spark, sf001):
    budgets = [0.0, *(r.min_budget for r in runs.budget_for_impact_target(spark, sf001).orderBy("target_pct").collect())]
    steps = [b - a for a, b in zip(budgets, budgets[1:], strict=False)]
    assert min(steps) >= 0 and all(b >= a - 1e-6 for a, b in zip(steps, steps[1:], strict=False))
