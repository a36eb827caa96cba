"""Malformed messages, outsized values and long programs against results worked out by hand."""

import os

import numpy as np
from pyspark.sql import functions as F
from tests.helpers import log_rows, reading

from tidewater.operators import allocation as alloc
from tidewater.operators import messages as msg
from tidewater.operators import zones as zn
from tidewater.plans import jobs, runs
from tidewater.streaming import incremental


def test_malformed_json_decodes_to_nulls(spark):
    # Deliberately malformed messages, made up for this test.
    good = '{"reef_id":"A","name":"N","sst_celsius":30.0}'
    bad = [good + good, good + "," + good, good + " x}", good + "}", "{'reef_id':'A'}", f"[{good}]",
           good + "]", good + "] xyz", good + "],{", good + '],"x"]', good[:-1] + ',"lat":Infinity}', good[:-1] + ',"extra":-Infinity}',
           good[:-1] + ',"extra":[INF]}']
    fine = [good, good + " \n", '{"reef_id":"A","extra":{"k":[1,{"z":2}]}}', '{"reef_id":"A}","lat":NaN,"extra":{"k":NaN}}',
            '{"reef_id":"A","extra":"Infinity, NaN ]"}']
    rows = msg.decode(log_rows(spark, bad + fine)).orderBy("offset").collect()
    assert [r.reef_id for r in rows] == [None] * len(bad) + ["A", "A", "A", "A}", "A"]
    assert {r.reason for r in msg.validate(log_rows(spark, bad)).collect()} == {"unparseable"}


def test_wrong_types_beside_nan_and_repeated_keys(spark):
    # Made-up messages with wrong field types.
    values = ['{"reef_id":"A","name":5,"lat":NaN}', '{"reef_id":"A","name":true,"name":7}', '{"reef_id":"A","name":{"a":1},"lat":NaN}',
              '{"reef_id":"A","name":[1],"lat":NaN}', '{"reef_id":"A","name":"5","lat":NaN}', '{"reef_id":"A","name":"true","lat":NaN}']
    rows = msg.decode(log_rows(spark, values)).orderBy("offset").collect()
    assert [r.name for r in rows] == [None, None, None, None, "5", "true"]


def test_newline_after_timestamp_is_rejected(spark):
    rows = msg.validate(log_rows(spark, [reading(ts="2026-05-17T06:00:00Z\n"), reading(ts="2026-05-17T06:00:00Z")]))
    assert [r.reason for r in rows.orderBy("offset").collect()] == ["bad_timestamp", None]


def test_outsized_readings_count_in_means(spark):
    scored = msg.score_observations(log_rows(spark, [reading("A", sst=1e13, bleach=1.0), reading("B", sst=1e13, bleach=1.0), reading("B", sst=30.0)]))
    means = {r.reef_id: r.avg_sst for r in zn.zone_risk(scored.withColumn("name", F.lit("N"))).collect()}
    assert means == {"A": 1e13, "B": 5000000000015.0}
    assert {r.avg_sst for r in zn.windowed_risk(msg.with_event_time(scored)).collect()} == {1e13, 5000000000015.0}


def test_outsized_risks_are_planned_by_density(spark):
    # Made-up messages whose bleaching risk is far beyond 1.
    risks = {"A": 1e13, "B": 1e17, "C": "1e400", "D": 0.5, "E": 4e12}
    values = [f'{{"reef_id":"{k}","name":"{k}","sst_celsius":27.0,"bleaching_risk":{v}}}' for k, v in risks.items()]
    zones = spark.createDataFrame([("E", "E", 0.0, 0.0, 1000, 10), ("D", "D", 0.0, 0.0, None, None)], "reef_id string, name string, lat double, lon double, unit_cost long, capacity long")
    scenarios = spark.createDataFrame([(1, 1.6e6), (2, 2.5e6), (3, 0.0), (4, 1e9)], "scenario_id long, budget double")
    order = alloc.funding_order(alloc.allocation_inputs(msg.score_observations(log_rows(spark, values)), zones))
    assert [r.reef_id for r in order.orderBy("rank").collect()] == ["C", "B", "E", "A", "D"]
    finite = alloc.funding_order(alloc.allocation_inputs(msg.score_observations(log_rows(spark, [v for v in values if "1e400" not in v])), zones))
    rows = alloc.sweep(finite, scenarios).collect()
    totals = {s: sum(r.impact for r in rows if r.scenario_id == s) for s in (1, 2, 3, 4)}
    assert totals[4] == 100 * 6e16 + 100 * 6e12 + 10 * 2.4e12 + 30
    for planned in (alloc.scenario_summary(finite, scenarios), alloc.summary(alloc.sweep(finite, scenarios), scenarios)):
        assert {r.scenario_id: r.total_impact for r in planned.collect()} == totals
    assert alloc.scenario_summary(order, scenarios).where("scenario_id = 4").first().total_impact == float("inf")


def test_budgets_above_the_narrow_money_type(spark):
    zones = spark.createDataFrame([(f"Z{k}", "n", 0.5, 10**11, 90000, 1.0 - k / 10) for k in range(3)],
                                  "reef_id string, name string, risk_score double, unit_cost long, capacity long, weight double")
    plan = alloc.allocate(alloc.funding_order(zones), 2.5 * 9e15).orderBy("reef_id").collect()
    assert [r.area_restored for r in plan] == [90000.0, 90000.0, 45000.0]


def test_day_columns_are_utc_in_any_session(spark, sf0001):
    expected = sorted(map(tuple, runs.fleet_overview_by_day(spark, sf0001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(tuple, runs.fleet_overview_by_day(spark, sf0001).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_daily_run_without_answers(spark, sf0001, work_dir):
    plan = jobs.daily_run(spark, runs.messages(spark, sf0001), runs.responses(spark, sf0001), runs.catalog(spark, sf0001), "2030-01-01", f"{work_dir}/d")
    assert plan.count() > 0


def test_sweep_stores_allocations_and_summaries(spark, sf0001, work_dir):
    rows = runs.budget_sweep(spark, sf0001, f"{work_dir}/sweep").count()
    assert spark.read.parquet(f"{work_dir}/sweep/allocations").count() == rows > 0
    stored = spark.read.parquet(f"{work_dir}/sweep/summary")
    assert sorted(map(str, stored.collect())) == sorted(map(str, runs.plan_summary(spark, sf0001).select(stored.columns).collect()))


def test_unreadable_commits_raise(spark, work_dir):
    assert incremental.last_commit(spark, f"{work_dir}/none") == 0
    os.makedirs(f"{work_dir}/bad/commits")
    with open(f"{work_dir}/bad/commits/part.parquet", "w") as f:
        f.write("not a table")
    try:
        incremental.last_commit(spark, f"{work_dir}/bad")
    except Exception as err:
        assert "parquet" in str(err).lower()
    else:
        raise AssertionError("a damaged commit was taken for none")


def test_fetch_and_log_jobs(spark, sf0001, work_dir):
    zones = runs.catalog(spark, sf0001).limit(5)
    answers = jobs.fetch_round(zones, "2026-05-01", transport=lambda url, timeout: (404, "none"), tasks=3)
    assert answers.count() == 5 and {r.http_status for r in answers.collect()} == {404}
    log_rows(spark, [reading("A", sst=30.0)]).write.parquet(f"{work_dir}/log")
    assert jobs.score_log(spark, f"{work_dir}/risk", f"{work_dir}/log", "parquet").first().avg_sst == 30.0
