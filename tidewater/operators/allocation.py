"""Budget allocation across zones, solved in closed form as a continuous knapsack.

Maximize ``sum(weight*x)`` subject to ``sum(unit_cost*x) <= B`` and ``0 <= x <= capacity``.
Funding zones in order of ``weight/unit_cost`` (ties by id) and spending until the budget
runs out is optimal (Dantzig 1957). The running total of full costs in that order does not
depend on the budget, so it is computed once (``funding_order``) and every budget of a
scenario table is answered from it with column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.config import DEFAULTS, PlanParams
from tidewater.functions.numeric import mean_of, outsized, units
from tidewater.functions.scoring import objective_weight
from tidewater.operators.ordered import ordered_prefix

_MONEY = "decimal(30,8)"
_NARROW_MONEY = "decimal(24,8)"
_COST = "decimal(12,0)"
_WHOLE = "decimal(19,0)"
_AREA = "decimal(20,2)"
DENSITY = "decimal(38,26)"
# The largest amount that the wide money type holds. Full costs are 64-bit integers, so
# their totals stay below it, and a larger budget funds every zone all the same.
MOST_MONEY = 9.0e21

PLAN_COLUMNS = ["reef_id", "name", "area_restored", "cost_used", "risk_score", "impact", "budget_pct", "spend_exact"]


def zone_scores(scored: DataFrame) -> DataFrame:
    """Mean score per zone id alone (all identities of an id together) and a seen name."""
    return scored.groupBy("reef_id").agg(
        mean_of(F.round("risk_score", 4)).alias("risk_score"),
        F.min("name").alias("seen_name"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def attach_catalog(per_zone: DataFrame, zones: DataFrame, p: PlanParams = DEFAULTS) -> DataFrame:
    """Add unit cost and capacity from the catalog; a missing row or value gets the default.

    A left equi-join on ``reef_id``; Spark broadcasts the catalog when its size allows and
    falls back to a shuffle join otherwise.
    """
    cat = zones.select(
        "reef_id", F.col("name").alias("cat_name"), "unit_cost", "capacity", F.lit(True).alias("in_catalog")
    )
    joined = per_zone.join(cat, "reef_id", "left")
    return joined.withColumns({
        "in_catalog": F.coalesce(F.col("in_catalog"), F.lit(False)),
        "cost_defaulted": F.col("unit_cost").isNull(),
        "capacity_defaulted": F.col("capacity").isNull(),
        "unit_cost": F.coalesce(F.col("unit_cost"), F.lit(p.default_unit_cost)).cast("bigint"),
        "capacity": F.coalesce(F.col("capacity"), F.lit(p.default_capacity)).cast("bigint"),
    })


def allocation_inputs(scored: DataFrame, zones: DataFrame, p: PlanParams = DEFAULTS) -> DataFrame:
    """One planning row per zone id: mean risk, catalog cost and capacity, objective weight."""
    rows = attach_catalog(zone_scores(scored), zones, p)
    return rows.select(
        "reef_id",
        F.when(F.col("in_catalog"), F.col("cat_name")).otherwise(F.col("seen_name")).alias("name"),
        "risk_score", "unit_cost", "capacity",
        objective_weight(F.col("risk_score"), p).alias("weight"),
    )


def uncatalogued(scored: DataFrame, zones: DataFrame, p: PlanParams = DEFAULTS) -> DataFrame:
    """Planned zone ids that fall back to a default cost or capacity."""
    rows = attach_catalog(zone_scores(scored), zones, p)
    return rows.filter(~F.col("in_catalog") | F.col("cost_defaulted") | F.col("capacity_defaulted")).select(
        "reef_id", "in_catalog", "cost_defaulted", "capacity_defaulted", F.col("n_messages").cast("bigint")
    )


def zones_without_readings(scored: DataFrame, zones: DataFrame) -> DataFrame:
    """Catalogued zones that no keyed message mentions (exact id match)."""
    seen = scored.select("reef_id").distinct()
    return zones.join(seen, "reef_id", "left_anti").select("reef_id", "name", "unit_cost", "capacity")


def density(weight: Column, unit_cost: Column) -> list[Column]:
    """Keys that sort zones by weight per unit of money, highest first, zones without cost before all.

    Densities are compared as exact decimals; those of outsized weights come from doubles.
    """
    money = unit_cost.cast("decimal(20,0)")
    exactly = F.try_divide(units(weight), money)
    about = F.when(outsized(weight).isNotNull(), F.try_divide(weight, unit_cost.cast("double")))
    fits = about.try_cast(DENSITY)
    return [F.when(fits.isNull(), about).desc_nulls_last(), F.when(unit_cost != 0, F.coalesce(exactly.cast(DENSITY), fits)).desc_nulls_first()]


def zone_impact(area: Column, risk: Column) -> Column:
    """Restored area times risk, rounded to 4 places from exact decimals; outsized risks give a double."""
    exactly = F.round(area * risk.try_cast("decimal(20,4)"), 4).cast("double")
    return F.when(area == 0, F.lit(0.0)).otherwise(F.coalesce(exactly, area.cast("double") * risk))


def _impact_parts(impact: Column) -> tuple[Column, Column]:
    """An impact as an exact decimal, or as a double where it is too large for one, to be summed apart."""
    exactly = impact.try_cast("decimal(28,4)")
    return exactly, F.when(exactly.isNull(), impact)


def funding_order(inputs: DataFrame) -> DataFrame:
    """Zones in funding order with the budget at which each starts and finishes being funded."""
    order = [*density(F.col("weight"), F.col("unit_cost")), F.col("reef_id").asc()]
    staged = inputs.withColumn("full_units", F.col("unit_cost").cast(_WHOLE) * F.col("capacity").cast(_WHOLE))
    ranked = ordered_prefix(staged, order, {"start_units": F.col("full_units")})
    return ranked.select(
        F.col("rank").cast("bigint"), "reef_id", "name", "risk_score", "weight", "unit_cost", "capacity",
        F.col("full_units").cast("double").alias("full_cost"),
        F.col("start_units").cast("double").alias("start_budget"),
        (F.col("start_units") + F.col("full_units")).cast("double").alias("end_budget"),
    )


def plan_rows(order: DataFrame, budget: Column) -> DataFrame:
    """The plan for budget ``budget`` (a column, so one pass can carry many budgets).

    Money is exact decimal arithmetic: spend = clip(B - start, 0, full cost); area is
    spend / unit cost rounded half to even at 2 places from the exact quotient.
    """
    b = F.least(budget, F.lit(MOST_MONEY)).cast(_MONEY)
    start = F.col("start_budget").cast(_MONEY)
    full = F.col("full_cost").cast(_MONEY)
    spend = F.least(F.greatest(b - start, F.lit(0).cast(_MONEY)), full).cast(_MONEY)
    cost = F.col("unit_cost").cast(_COST)
    # Ordinary amounts are divided in a narrower type, which leaves the quotient 21 places.
    narrow = F.bround(F.try_divide(spend.try_cast(_NARROW_MONEY), cost), 2).cast(_AREA)
    area = F.coalesce(narrow, F.bround(F.try_divide(spend, cost), 2).cast(_AREA))
    cost_used = (area * cost).cast("double")
    impact = zone_impact(area, F.col("risk_score"))
    pct = F.when(budget == 0, F.lit(0.0)).otherwise(F.round(F.try_divide(cost_used * 100, budget), 1))
    return order.select(
        "*",
        area.cast("double").alias("area_restored"),
        cost_used.alias("cost_used"),
        impact.alias("impact"),
        pct.alias("budget_pct"),
        spend.cast("double").alias("spend_exact"),
    )


def allocate(order: DataFrame, budget: float) -> DataFrame:
    """The optimal plan for one budget: area, cost, impact and budget share per zone."""
    return plan_rows(order, F.lit(budget)).select(*PLAN_COLUMNS)


def usable_scenarios(scenarios: DataFrame) -> DataFrame:
    return scenarios.filter(F.col("budget").isNotNull() & (F.col("budget") >= 0)).select("scenario_id", "budget")


def sweep(order: DataFrame, scenarios: DataFrame) -> DataFrame:
    """The plan for every scenario with a usable budget, one row per (scenario, zone).

    The output is the product of zones and scenarios by definition; Spark broadcasts the
    scenarios when their size allows.
    """
    pairs = order.crossJoin(usable_scenarios(scenarios))
    return plan_rows(pairs, F.col("budget")).select("scenario_id", *PLAN_COLUMNS)


def _next_zones(order: DataFrame, scenarios: DataFrame) -> DataFrame:
    """For each distinct usable budget, the first zone that it doesn't fund in full, as a plan row.

    ``done_cost``, ``done_impact``, ``done_large`` (impacts too large for decimals) and
    ``done_zones`` are totals over the zones before it, which are funded in full. Budgets are sorted in among the amounts at which
    zones are fully funded, so running totals answer them all without pairing them with zones.
    """
    restores = F.col("unit_cost") > 0
    exactly, large = _impact_parts(zone_impact(F.col("capacity").cast(_AREA), F.col("risk_score")))
    zones = order.select(
        F.col("end_budget").alias("budget"), F.lit(False).alias("asked"), F.col("rank").alias("zone"),
        F.when(restores, F.col("unit_cost").cast(_WHOLE) * F.col("capacity").cast(_WHOLE)).alias("cost"),
        F.when(restores, exactly).alias("impact"), F.when(restores, large).alias("large"),
        (restores & (F.col("capacity") > 0)).cast("int").alias("funded"))
    budgets = usable_scenarios(scenarios).select("budget", F.lit(True).alias("asked")).distinct()
    placed = ordered_prefix(
        zones.unionByName(budgets, allowMissingColumns=True), [F.col("budget").asc(), F.col("asked").asc(), F.col("zone").asc()],
        {"done_cost": F.col("cost"), "done_impact": F.col("impact"), "done_large": F.col("large"), "done_zones": F.col("funded"),
         "zones_before": F.when(F.col("asked"), 0).otherwise(1)}, rank_col="place", store_input=False)
    asked = placed.where("asked").select("budget", "done_cost", "done_impact", "done_large", "done_zones", (F.col("zones_before") + 1).alias("rank"))
    return plan_rows(asked.join(order, "rank", "left"), F.col("budget"))


def scenario_summary(order: DataFrame, scenarios: DataFrame) -> DataFrame:
    """What ``summary`` gives for the plans of all scenarios, without making the plans."""
    def or_zero(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind)

    exactly, large = _impact_parts(F.col("impact"))
    totals = _next_zones(order, scenarios).select(
        "budget",
        (F.col("done_cost") + or_zero("cost_used", "decimal(30,2)")).alias("_cost"),
        (F.col("done_impact") + F.coalesce(exactly, F.lit(0))).alias("_impact"),
        (F.col("done_large") + F.coalesce(large, F.lit(0))).alias("_large"),
        (F.col("done_zones") + (or_zero("area_restored", "double") > 0).cast("int")).alias("_funded"))
    return _summary_rows(scenarios.select("scenario_id", "budget").join(totals, "budget", "left"))


def summary(plans: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One row per scenario, always: spend, share of budget used, impact, funded count, status."""
    exactly, large = _impact_parts(F.col("impact"))
    totals = plans.groupBy("scenario_id").agg(
        F.sum(F.col("cost_used").cast("decimal(30,2)")).alias("_cost"),
        F.sum(exactly).alias("_impact"), F.sum(large).alias("_large"),
        F.count_if(F.col("area_restored") > 0).alias("_funded"),
    )
    return _summary_rows(scenarios.select("scenario_id", "budget").join(totals, "scenario_id", "left"))


def _summary_rows(rows: DataFrame) -> DataFrame:
    b = F.col("budget")
    valid = b.isNotNull() & (b >= 0)
    total_cost = F.round(F.coalesce(F.col("_cost"), F.lit(0)), 2)
    return rows.select(
        "scenario_id",
        b.alias("budget"),
        F.when(valid, total_cost.cast("double")).alias("total_cost"),
        F.when(valid, F.when(b == 0, F.lit(0.0)).otherwise(
            F.round(F.try_divide(total_cost.cast("double") * 100, b), 1))).alias("budget_used_pct"),
        F.when(valid, F.coalesce(F.col("_impact"), F.lit(0)).cast("double") + F.coalesce(F.col("_large"), F.lit(0.0))).alias("total_impact"),
        F.when(b.isNull(), "Invalid").when(b < 0, "Infeasible").otherwise("Optimal").alias("status"),
        F.when(valid, F.coalesce(F.col("_funded"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_zones"),
    )


def spend_share(plans: DataFrame) -> DataFrame:
    """Each funded zone's share of the money spent in its scenario (sums to 100).

    Scenario totals come from a grouped sum joined back, so no task ever holds a whole
    scenario's rows.
    """
    spent = plans.filter(F.col("cost_used") > 0)
    totals = spent.groupBy("scenario_id").agg(F.sum(F.col("cost_used").cast("decimal(30,2)")).alias("_total"))
    return spent.join(totals, "scenario_id").select(
        "scenario_id", "reef_id", "cost_used",
        (F.col("cost_used") * 100 / F.col("_total").cast("double")).alias("share_pct"),
    )


def funded(plans: DataFrame) -> DataFrame:
    return plans.filter(F.col("area_restored") > 0).select(
        "scenario_id", "reef_id", "name", "area_restored", "cost_used", "budget_pct", "impact"
    )


def unfunded(plans: DataFrame) -> DataFrame:
    return plans.filter(F.col("area_restored") == 0).select("scenario_id", "reef_id", "name", "risk_score")


def rank_by_impact(plans: DataFrame, group: tuple[str, ...] = ("scenario_id",)) -> DataFrame:
    """Rank zones by impact descending (ties by id) within each scenario.

    Plans are column arithmetic on a stored funding order, so they are computed again
    for range sampling instead of being stored twice.
    """
    order = [F.col("impact").desc_nulls_last(), F.col("reef_id").asc()]
    return ordered_prefix(plans, order, group=group, store_input=False)


def cost_of_impact(inputs: DataFrame) -> DataFrame:
    """The least money that reaches 1, 2, ... 100 percent of the impact of restoring all zones in full.

    Impact is area times true risk, so zones without risk play no part, nor do zones of
    infinite risk. Money goes to the zones with the most impact per cost first. Each zone
    answers the percentages that its own impact spans in that order; there are always 100 rows.
    """
    spark = inputs.sparkSession
    risk, capacity = F.col("risk_score"), F.col("capacity").cast(_WHOLE)
    useful = inputs.filter((risk > 0) & (risk < float("inf")) & (F.col("capacity") > 0)).select(
        "reef_id", "risk_score", F.col("unit_cost").cast(_WHOLE).alias("unit_cost"),
        (capacity * F.round(risk, 4).cast("decimal(26,4)")).cast("decimal(28,4)").alias("impact"),
        (capacity * F.col("unit_cost").cast(_WHOLE)).alias("cost"))
    order = ordered_prefix(useful, [*density(risk, F.col("unit_cost")), F.col("reef_id").asc()],
                           {"before": F.col("impact"), "spent": F.col("cost")})
    total = order.agg(F.sum("impact")).first()[0] or 0
    whole = F.lit(total).cast("decimal(28,4)")

    def percent(reached: Column) -> Column:
        return F.floor(F.try_divide(reached.cast("decimal(28,4)") * 100, whole)).cast("int")

    first, last = percent(F.col("before")) + 1, percent(F.col("before") + F.col("impact"))
    answered = order.filter(first <= last).withColumn("target_pct", F.explode(F.sequence(first, last)))
    target = whole * F.col("target_pct") / 100
    share = (target - F.col("before")).cast("double") / F.col("impact").cast("double")
    found = answered.select("target_pct", target.cast("double").alias("target_impact"),
                            (F.col("spent").cast("double") + share * F.col("cost").cast("double")).alias("min_budget"))
    every = spark.range(1, 101).select(F.col("id").cast("int").alias("target_pct"))
    return every.join(found, "target_pct", "left").na.fill(0.0)


# DuckDB statements over views of the stored tables; money and areas in exact integers.
def _duck_plan(source: str, budget: str, extra: str = "") -> str:
    """Plan rows for budget expression ``budget`` over funding-order rows ``source``."""
    return f"""
WITH s AS (SELECT *, least(greatest({budget} - start_budget, 0), full_cost) AS spend FROM ({source})),
u AS (SELECT *, (spend::DECIMAL(24,8) * 100000000)::HUGEINT AS s8, unit_cost::HUGEINT * 1000000 AS d,
             round(risk_score * 10000)::HUGEINT AS risk_units FROM s),
a AS (SELECT *, s8 // d AS q, s8 % d AS r FROM u),
b AS (SELECT *, q + CASE WHEN 2 * r > d OR (2 * r = d AND q % 2 = 1) THEN 1 ELSE 0 END AS area_units FROM a),
c AS (SELECT *, area_units * risk_units AS x, (area_units * unit_cost)::DOUBLE / 100 AS cost_used FROM b)
SELECT {extra} reef_id, name, area_units::DOUBLE / 100 AS area_restored, cost_used, risk_score,
  (sign(x) * ((2 * abs(x) + 100) // 200))::DOUBLE / 10000 AS impact,
  CASE WHEN {budget} = 0 THEN 0.0 ELSE round(100 * cost_used / {budget}, 1) END AS budget_pct,
  spend::DOUBLE AS spend_exact
FROM c
"""


def _inputs_sql() -> str:
    from tidewater.operators.messages import SCORED_SQL
    from tidewater.operators.zones import duck_mean_half_up

    return f"""
WITH z AS (SELECT reef_id, {duck_mean_half_up('sum(CAST(risk_score AS DECIMAL(20,8)))', 'count(*)')} AS risk_score,
                  min(name) AS seen_name, count(*) AS n_messages FROM ({SCORED_SQL}) GROUP BY reef_id)
SELECT z.reef_id, CASE WHEN c.reef_id IS NOT NULL THEN c.name ELSE z.seen_name END AS name, z.risk_score,
  coalesce(c.unit_cost, 15000) AS unit_cost, coalesce(c.capacity, 100) AS capacity,
  CASE WHEN z.risk_score > 0 THEN z.risk_score ELSE 0.001 END AS weight,
  c.reef_id IS NOT NULL AS in_catalog, c.reef_id IS NOT NULL AND c.unit_cost IS NULL AS cost_defaulted,
  c.reef_id IS NOT NULL AND c.capacity IS NULL AS capacity_defaulted, z.n_messages
FROM z LEFT JOIN reef_zones c ON z.reef_id = c.reef_id
"""


_INPUTS = _inputs_sql()

ALLOCATION_INPUTS_SQL = f"SELECT reef_id, name, risk_score, unit_cost, capacity, weight FROM ({_INPUTS})"

UNCATALOGUED_SQL = f"""
SELECT reef_id, in_catalog, NOT in_catalog OR cost_defaulted AS cost_defaulted,
       NOT in_catalog OR capacity_defaulted AS capacity_defaulted, n_messages
FROM ({_INPUTS}) WHERE NOT in_catalog OR cost_defaulted OR capacity_defaulted
"""

_ORDER = f"""
WITH k AS (SELECT *, (round(weight * 10000)::HUGEINT * 1000000000000000) // unit_cost AS dkey,
                  unit_cost * capacity AS full_units FROM ({ALLOCATION_INPUTS_SQL}))
SELECT row_number() OVER w AS rank, reef_id, name, risk_score, weight, unit_cost, capacity,
  full_units::DOUBLE AS full_cost,
  coalesce(sum(full_units) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS start_budget,
  (coalesce(sum(full_units) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + full_units)::DOUBLE
    AS end_budget
FROM k WINDOW w AS (ORDER BY dkey DESC, reef_id)
"""

FUNDING_ORDER_SQL = f"""
SELECT rank, reef_id, weight, unit_cost, capacity, full_cost, start_budget, end_budget FROM ({_ORDER})
"""

ALLOCATE_BUDGET_SQL = _duck_plan(_ORDER, "500000.0")

BUDGET_SWEEP_SQL = _duck_plan(
    f"SELECT o.*, b.scenario_id, b.budget FROM ({_ORDER}) o, budget_scenarios b "
    "WHERE b.budget IS NOT NULL AND b.budget >= 0", "budget", "scenario_id,")

PLAN_SUMMARY_SQL = f"""
WITH p AS ({BUDGET_SWEEP_SQL}),
t AS (SELECT scenario_id, round(sum(cost_used::DECIMAL(30,2)), 2) AS tc, round(sum(impact::DECIMAL(38,4)), 4) AS ti,
             count(*) FILTER (WHERE area_restored > 0) AS nz FROM p GROUP BY scenario_id)
SELECT s.scenario_id, s.budget,
  CASE WHEN s.budget >= 0 THEN coalesce(t.tc, 0)::DOUBLE END AS total_cost,
  CASE WHEN s.budget = 0 THEN 0.0 WHEN s.budget > 0 THEN round(100 * coalesce(t.tc, 0)::DOUBLE / s.budget, 1) END
    AS budget_used_pct,
  CASE WHEN s.budget >= 0 THEN coalesce(t.ti, 0)::DOUBLE END AS total_impact,
  CASE WHEN s.budget IS NULL THEN 'Invalid' WHEN s.budget < 0 THEN 'Infeasible' ELSE 'Optimal' END AS status,
  CASE WHEN s.budget >= 0 THEN coalesce(t.nz, 0) ELSE 0 END AS n_zones
FROM budget_scenarios s LEFT JOIN t ON s.scenario_id = t.scenario_id
"""

FUNDED_ZONES_SQL = f"""
SELECT scenario_id, reef_id, name, area_restored, cost_used, budget_pct, impact FROM ({BUDGET_SWEEP_SQL})
WHERE area_restored > 0
"""

UNFUNDED_ZONES_SQL = f"""
SELECT scenario_id, reef_id, name, risk_score FROM ({BUDGET_SWEEP_SQL}) WHERE area_restored = 0
"""

SPEND_SHARE_SQL = f"""
WITH p AS (SELECT * FROM ({BUDGET_SWEEP_SQL}) WHERE cost_used > 0)
SELECT scenario_id, reef_id, cost_used, cost_used * 100 / sum(cost_used) OVER (PARTITION BY scenario_id) AS share_pct
FROM p
"""

RANK_BY_IMPACT_SQL = f"""
SELECT scenario_id, row_number() OVER (PARTITION BY scenario_id ORDER BY impact DESC, reef_id) AS rank,
       reef_id, impact, area_restored
FROM ({BUDGET_SWEEP_SQL})
"""

ZONES_WITHOUT_READINGS_SQL = f"""
SELECT reef_id, name, unit_cost, capacity FROM reef_zones
WHERE reef_id NOT IN (SELECT reef_id FROM ({_INPUTS}))
"""


def marginal_value(order: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per usable scenario: the next zone money would go to and what one more dollar buys there.

    The marginal zone is the lowest-ranked zone the budget does not fund in full (the
    partly funded one, if any). Its weight per dollar is the budget's shadow price in the
    allocation problem; 0 when every zone is fully funded.
    """
    marginal = _next_zones(order, scenarios).select(
        "budget",
        F.col("reef_id").alias("marginal_reef_id"),
        F.col("rank").alias("marginal_rank"),
        F.coalesce(F.col("weight") / F.col("unit_cost"), F.lit(0.0)).alias("weight_per_usd"),
        F.coalesce(F.col("full_cost") - F.col("spend_exact"), F.lit(0.0)).alias("usd_to_fund_in_full"),
    ).withColumn("marginal_rank", F.when(F.col("marginal_reef_id").isNotNull(), F.col("marginal_rank")))
    return usable_scenarios(scenarios).join(marginal, "budget", "left").select(
        "scenario_id", "budget", "marginal_reef_id", "marginal_rank", "weight_per_usd", "usd_to_fund_in_full")


# The same curve by comparing each target with every zone.
COST_OF_IMPACT_SQL = f"""
WITH z AS (SELECT *, capacity * risk_score AS impact, capacity * unit_cost AS cost FROM ({ALLOCATION_INPUTS_SQL}) WHERE risk_score > 0 AND capacity > 0),
o AS (SELECT *, sum(impact) OVER w AS reached, sum(cost) OVER w AS spent FROM z
      WINDOW w AS (ORDER BY risk_score / unit_cost DESC, reef_id ROWS UNBOUNDED PRECEDING)),
t AS (SELECT p::INTEGER AS target_pct, coalesce((SELECT sum(impact) FROM z), 0) * p / 100 AS target_impact FROM range(1, 101) r(p))
SELECT target_pct, target_impact::DOUBLE AS target_impact,
  coalesce(sum(cost * least(greatest((target_impact - (reached - impact)) / impact, 0), 1)), 0)::DOUBLE AS min_budget
FROM t LEFT JOIN o ON true GROUP BY ALL
"""
