"""Closed-form allocation: five zones with known plans, properties, and independence from partitioning."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import allocation as alloc

FIVE = [("GBR_01", "Great Barrier Reef North", 0.02, 15000, 350), ("GBR_02", "Great Barrier Reef South", 0.0, 12000, 280),
        ("CRL_01", "Coral Sea", 0.0, 18000, 120), ("RED_01", "Red Sea North", 0.0, 20000, 90),
        ("CAR_01", "Caribbean Reef", 0.026, 16000, 150)]
INPUT_DDL = "reef_id string, name string, risk_score double, unit_cost bigint, capacity bigint"


def inputs(spark, rows=FIVE):
    df = spark.createDataFrame(rows, INPUT_DDL)
    return df.withColumn("weight", alloc.objective_weight(F.col("risk_score")))


BUDGETS = {
    0: ({}, 0.0, 0.0, 0),
    10_000: ({"CAR_01": 0.62}, 9_920.0, 0.0161, 1),
    500_000: ({"CAR_01": 31.25}, 500_000.0, 0.8125, 1),
    2_500_000: ({"CAR_01": 150.0, "GBR_01": 6.67}, 2_500_050.0, 4.0334, 2),
    3_000_000: ({"CAR_01": 150.0, "GBR_01": 40.0}, 3_000_000.0, 4.7, 2),
    10_000_000: ({"CAR_01": 150.0, "GBR_01": 350.0, "GBR_02": 195.83}, 9_999_960.0, 10.9, 3),
    20_000_000: ({"CAR_01": 150.0, "GBR_01": 350.0, "GBR_02": 280.0, "CRL_01": 120.0, "RED_01": 90.0}, 14_970_000.0, 10.9, 5),
}


def test_funding_order(spark):
    order = alloc.funding_order(inputs(spark)).orderBy("rank").collect()
    assert [r.reef_id for r in order] == ["CAR_01", "GBR_01", "GBR_02", "CRL_01", "RED_01"]
    assert [r.start_budget for r in order] == [0.0, 2_400_000.0, 7_650_000.0, 11_010_000.0, 13_170_000.0]


def test_five_zone_budgets(spark):
    order = alloc.funding_order(inputs(spark))
    scenarios = spark.createDataFrame([(i, float(b)) for i, b in enumerate(BUDGETS)] + [(99, -1.0), (98, None)],
                                      "scenario_id bigint, budget double")
    plans = alloc.sweep(order, scenarios)
    summary = {r.scenario_id: r for r in alloc.summary(plans, scenarios).collect()}
    assert {r.scenario_id: r for r in alloc.scenario_summary(order, scenarios).collect()} == summary
    areas = {}
    for r in plans.collect():
        if r.area_restored > 0:
            areas.setdefault(r.scenario_id, {})[r.reef_id] = r.area_restored
    for i, (budget, (area, cost, impact, n)) in enumerate(BUDGETS.items()):
        assert areas.get(i, {}) == area, budget
        s = summary[i]
        assert (s.total_cost, s.total_impact, s.n_zones, s.status) == (cost, pytest.approx(impact), n, "Optimal"), budget
    assert summary[0].budget_used_pct == 0.0
    assert (summary[99].status, summary[99].total_cost, summary[99].n_zones) == ("Infeasible", None, 0)
    assert (summary[98].status, summary[98].total_cost) == ("Invalid", None)
    assert {r.scenario_id for r in plans.select("scenario_id").distinct().collect()} == set(range(len(BUDGETS)))


def test_spend_share_sums_to_100(spark):
    order = alloc.funding_order(inputs(spark))
    scenarios = spark.createDataFrame([(1, 10_000_000.0), (2, 0.0)], "scenario_id bigint, budget double")
    shares = alloc.spend_share(alloc.sweep(order, scenarios)).groupBy("scenario_id").agg(F.sum("share_pct").alias("t"))
    assert {r.scenario_id: round(r.t, 9) for r in shares.collect()} == {1: 100.0}


def test_rank_by_impact_is_distinct_per_scenario(spark):
    order = alloc.funding_order(inputs(spark))
    scenarios = spark.createDataFrame([(1, 3_000_000.0), (2, 500_000.0)], "scenario_id bigint, budget double")
    ranked = alloc.rank_by_impact(alloc.sweep(order, scenarios)).collect()
    by = {}
    for r in ranked:
        by.setdefault(r.scenario_id, []).append((r.rank, r.impact, r.reef_id))
    for rows in by.values():
        rows.sort()
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        assert [r[1] for r in rows] == sorted([r[1] for r in rows], reverse=True)
    assert by[1][0][2] == "CAR_01" and by[1][1][2] == "GBR_01"


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(f"Z{i:04d}", f"zone {i}", (i % 7) / 100, 10000 + (i % 5) * 1000, 50 + i % 13) for i in range(300)]
    one = alloc.funding_order(inputs(spark, rows).repartition(1)).collect()
    many = alloc.funding_order(inputs(spark, rows).repartition(7)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


zones_strategy = st.lists(
    st.tuples(st.integers(0, 60), st.integers(1, 30), st.integers(0, 40)), min_size=1, max_size=25)


@settings(max_examples=6, deadline=None)
@given(zones=zones_strategy, budgets=st.lists(st.integers(0, 2_000_000), min_size=2, max_size=6))
def test_plan_properties(spark, zones, budgets):
    rows = [(f"Z{i:03d}", None, risk / 1000, cost * 1000, cap) for i, (risk, cost, cap) in enumerate(zones)]
    order = alloc.funding_order(inputs(spark, rows))
    budgets = sorted(set(budgets))
    scenarios = spark.createDataFrame([(i, float(b)) for i, b in enumerate(budgets)], "scenario_id bigint, budget double")
    plans = alloc.sweep(order, scenarios).join(order.select("reef_id", "unit_cost", "capacity", "weight"), "reef_id")
    assert sorted(alloc.scenario_summary(order, scenarios).collect()) == sorted(alloc.summary(plans, scenarios).collect())
    by = {}
    for r in plans.collect():
        by.setdefault(r.scenario_id, []).append(r)
    objective = []
    for i, b in enumerate(budgets):
        rows_b = by[i]
        spent = sum(r.spend_exact for r in rows_b)
        assert spent <= b + 1e-6
        assert all(r.spend_exact <= r.unit_cost * r.capacity + 1e-6 for r in rows_b)
        partial = [r for r in rows_b if 0 < r.spend_exact < r.unit_cost * r.capacity]
        assert len(partial) <= 1
        objective.append(sum(r.weight * r.spend_exact / r.unit_cost for r in rows_b))
    assert objective == sorted(objective)


def test_marginal_value(spark):
    order = alloc.funding_order(inputs(spark))
    scenarios = spark.createDataFrame([(1, 500_000.0), (2, 2_400_000.0), (3, 20_000_000.0)], "scenario_id bigint, budget double")
    got = {r.scenario_id: r for r in alloc.marginal_value(order, scenarios).collect()}
    assert (got[1].marginal_reef_id, got[1].usd_to_fund_in_full) == ("CAR_01", 1_900_000.0)
    assert got[1].weight_per_usd == pytest.approx(0.026 / 16000)
    assert got[2].marginal_reef_id == "GBR_01"  # CAR_01 exactly funded, GBR_01 is next
    assert (got[3].marginal_reef_id, got[3].weight_per_usd) == (None, 0.0)
