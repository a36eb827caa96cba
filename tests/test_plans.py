"""Physical plan checks: native expressions in the hot path, pruned scans, no single-task window over zones."""

import re

import pytest

from tidewater.plans import runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_stays_in_the_jvm(spark, sf0001):
    plan = _plan(runs.zone_risk(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Two parses of whole messages; single fields are parsed again only where their type is in doubt.
    assert plan.count("StructField(_corrupt") == 2


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(runs.log_partition_summary(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "value" in scan and "key" not in scan.split("ReadSchema")[1]


def test_funding_order_has_no_single_partition_window_over_zones(spark, sf0001):
    df = runs.funding_order(spark, sf0001)
    plan = _plan(df)
    # The only global window is over the per-partition offsets table (one row per partition).
    assert plan.count("SinglePartition") <= 1
    # Running totals are taken within range partitions, in the JVM.
    assert re.search(r"Window \[.*\], \[_part#\d+\], \[_local_rank", plan) and "MapIn" not in plan


@pytest.mark.parametrize("job", [runs.plan_summary, runs.scenario_marginal_value])
def test_scenarios_are_not_paired_with_zones(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_programs_are_assembled_once(spark, sf0001):
    plan = _plan(runs.solve_lps_auto(spark, sf0001))
    assert plan.count("FileScan parquet") == 4 and plan.count("Exchange") == 1
