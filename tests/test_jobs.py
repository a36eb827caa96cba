"""End-to-end jobs: stored outputs, audits, failure rules and reruns."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators import messages as msg
from tidewater.plans import jobs, runs
from tidewater.sources import sinks


def test_zone_risk_job_replaces_table_and_audits(spark, sf0001, work_dir):
    raw = runs.messages(spark, sf0001)
    path = f"{work_dir}/zone_risk"
    first = jobs.zone_risk_batch_job(raw, path, show=False).count()
    second = jobs.zone_risk_batch_job(raw, path, show=False).count()
    assert first == second == runs.zone_risk(spark, sf0001).count()
    audit = sinks.audit_output(spark, path).collect()[0]
    assert audit.row_count == first and audit.file_count >= 1


def test_audit_fails_on_missing_or_empty(spark, work_dir):
    with pytest.raises(sinks.MissingOutput):
        sinks.audit_output(spark, f"{work_dir}/nothing")
    os.makedirs(f"{work_dir}/empty")
    with pytest.raises(sinks.MissingOutput):
        sinks.audit_output(spark, f"{work_dir}/empty")
    spark.createDataFrame([], "a int").write.parquet(f"{work_dir}/no_rows")
    with pytest.raises(sinks.MissingOutput):
        sinks.audit_output(spark, f"{work_dir}/no_rows")


def test_plan_job_needs_input_unless_fallback(spark, sf0001, work_dir):
    zones = runs.catalog(spark, sf0001)
    with pytest.raises(sinks.MissingOutput):
        jobs.budget_plan_job(spark, f"{work_dir}/missing", zones, f"{work_dir}/plan")
    assert not os.path.exists(f"{work_dir}/plan")
    fallback = spark.createDataFrame([("Z1", "fallback zone", 0.5, 3)], "reef_id string, seen_name string, risk_score double, n_messages bigint")
    plan = jobs.budget_plan_job(spark, f"{work_dir}/missing", zones, f"{work_dir}/plan", fallback=fallback).collect()
    assert [(r.rank, r.reef_id, r.area_restored) for r in plan] == [(1, "Z1", 33.33)]
    summary = spark.read.json(f"{work_dir}/plan/summary").collect()[0]
    assert summary.status == "Optimal" and summary.n_zones == 1
    with pytest.raises(jobs.PlanNotOptimal):
        jobs.budget_plan_job(spark, f"{work_dir}/missing", zones, f"{work_dir}/plan2", budget=-1.0, fallback=fallback)


def test_daily_run_is_idempotent(spark, sf0001, work_dir):
    args = (runs.messages(spark, sf0001), runs.responses(spark, sf0001), runs.catalog(spark, sf0001), "2026-12-31",
            f"{work_dir}/daily")
    first = sorted(map(tuple, jobs.daily_run(spark, *args).collect()))
    published = spark.read.parquet(f"{work_dir}/daily/log").count()
    second = sorted(map(tuple, jobs.daily_run(spark, *args).collect()))
    assert first == second
    assert spark.read.parquet(f"{work_dir}/daily/log").count() == published > 0


def test_ingest_round_messages_decode_back(spark, sf0001, work_dir):
    rows = jobs.ingest_round(runs.responses(spark, sf0001), runs.catalog(spark, sf0001))
    decoded = msg.decode(rows.select("request_id", F.encode("value", "UTF-8").alias("value")), keep=("request_id",))
    a = rows.select("request_id", *msg.FIELDS).toPandas().sort_values("request_id").reset_index(drop=True)
    b = decoded.toPandas().sort_values("request_id").reset_index(drop=True)
    assert a.astype(str).equals(b.astype(str))
    jobs.publish_round(rows, f"{work_dir}/log")
    jobs.publish_round(rows, f"{work_dir}/log")
    assert spark.read.parquet(f"{work_dir}/log").count() == rows.count()


def test_republish_is_valid_and_not_doubled(spark, sf0001, work_dir):
    raw = runs.messages(spark, sf0001)
    jobs.republish_clean(raw, f"{work_dir}/clean")
    jobs.republish_clean(raw, f"{work_dir}/clean")
    stored = spark.read.parquet(f"{work_dir}/clean")
    assert stored.count() == msg.validate(raw).filter("valid").count()
    again = msg.validate(stored.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
                                       F.encode("value", "UTF-8").alias("value")))
    assert again.filter(~F.col("valid")).count() == 0


def test_validate_job_routes_every_message_once(spark, sf0001, work_dir):
    from tests.frames import mismatches

    raw = runs.messages(spark, sf0001)
    got = jobs.validate_job(raw, f"{work_dir}/clean", f"{work_dir}/quarantine").toPandas()
    expected = msg.validate(raw).select("partition", "offset", "reef_id", "valid", "reason").toPandas()
    assert mismatches(expected, got) == []
    quarantine = spark.read.parquet(f"{work_dir}/quarantine")
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
