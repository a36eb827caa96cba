"""End-to-end jobs: scoring, planning, the producer round and the daily scheduled run.

Each job composes the operators into one lazy plan per output and materializes the
outputs other steps depend on, so later steps read stored tables instead of recomputing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import DEFAULTS, PlanParams
from tidewater.functions.scoring import bleaching_risk
from tidewater.functions.timefmt import iso_utc, utc_day
from tidewater.operators import allocation as alloc
from tidewater.operators import curation
from tidewater.operators import messages as msg
from tidewater.operators import repair
from tidewater.operators import reports as rep
from tidewater.operators import zones as zn
from tidewater.session import store_table, task_parallelism
from tidewater.sources import grid, log, sinks


class PlanNotOptimal(RuntimeError):
    """The default-budget plan did not come out optimal."""


# ---- scoring ------------------------------------------------------------------------------

def zone_risk_batch_job(raw_log: DataFrame, zone_risk_path: str, show: bool = True,
                        p: PlanParams = DEFAULTS) -> DataFrame:
    """Score a bounded snapshot of the log and replace the stored zone risk table.

    Returns the rows read back from the written table. With ``show`` the zone risk rows
    and a 20-row scored preview are printed, as side outputs.
    """
    scored = msg.score_observations(raw_log, p)
    if show:  # the preview reads the same scored rows as the table
        scored = store_table(scored, "scored")
    return _write_zone_risk(scored, zone_risk_path, show)


def _write_zone_risk(scored: DataFrame, zone_risk_path: str, show: bool) -> DataFrame:
    risk = zn.zone_risk(scored).drop("n_messages")
    sinks.write_zone_risk(risk, zone_risk_path)
    stored = scored.sparkSession.read.parquet(zone_risk_path)
    if show:
        rep.rank_by_risk(stored, 20).show(truncate=False)
        rep.preview(scored, 20).show(truncate=False)
    return stored


def audited_zone_risk(raw_log: DataFrame, zone_risk_path: str) -> DataFrame:
    """Write the zone risk table, read it back and fail unless it exists and holds rows."""
    zone_risk_batch_job(raw_log, zone_risk_path, show=False)
    return sinks.audit_output(raw_log.sparkSession, zone_risk_path)


# ---- planning -------------------------------------------------------------------------------

def write_zone_scores(scored: DataFrame, path: str) -> None:
    """Store the per-id planning input (mean score, a seen name) the planning job reads."""
    sinks.write_table(alloc.zone_scores(scored), path)


def read_zone_scores(spark: SparkSession, path: str, fallback: DataFrame | None = None) -> DataFrame:
    """Load the planning input; a read failure raises unless ``fallback`` is given."""
    try:
        df = spark.read.parquet(path)
        df.limit(1).collect()
        return df
    except Exception as err:
        if fallback is not None:
            return fallback
        raise sinks.MissingOutput(f"risk input unreadable at {path}") from err


def plan_from_scores(zone_scores: DataFrame, zones: DataFrame, p: PlanParams = DEFAULTS) -> DataFrame:
    """Funding order from stored per-id scores and the catalog (with defaults)."""
    rows = alloc.attach_catalog(zone_scores, zones, p)
    inputs = rows.select(
        "reef_id",
        F.when(F.col("in_catalog"), F.col("cat_name")).otherwise(F.col("seen_name")).alias("name"),
        "risk_score", "unit_cost", "capacity",
        alloc.objective_weight(F.col("risk_score"), p).alias("weight"),
    )
    return alloc.funding_order(inputs)


def budget_plan_job(spark: SparkSession, scores_path: str, zones: DataFrame, out_path: str,
                    budget: float = DEFAULTS.default_budget, fallback: DataFrame | None = None,
                    p: PlanParams = DEFAULTS) -> DataFrame:
    """Plan one budget: read risk input, allocate, rank by impact, write plan and summary.

    Only a budget >= 0 gives an optimal plan; any other budget raises before anything
    is written.
    """
    if budget is None or not budget >= 0:
        raise PlanNotOptimal(f"budget {budget!r} gives no optimal plan")
    scores = read_zone_scores(spark, scores_path, fallback)
    order = plan_from_scores(scores, zones, p)
    plan = alloc.allocate(order, budget).withColumn("scenario_id", F.lit(0).cast("bigint"))
    ranked = alloc.rank_by_impact(plan).orderBy("rank")
    summary = alloc.summary(plan, spark.createDataFrame([(0, float(budget))], "scenario_id bigint, budget double"))
    summary = summary.withColumn("timestamp", iso_utc(F.current_timestamp()))
    columns = ["rank"] + alloc.PLAN_COLUMNS
    sinks.write_plan(ranked.select(*columns), summary.drop("scenario_id"), out_path)
    return spark.read.parquet(f"{out_path.rstrip('/')}/allocation").select(*columns)


def write_sweep(plans: DataFrame, scenarios: DataFrame, out_path: str) -> DataFrame:
    """Store the plans of all scenarios and, from them, one summary row per scenario; returns the plans read back."""
    base = out_path.rstrip("/")
    sinks.write_table(plans, f"{base}/allocations")
    stored = plans.sparkSession.read.schema(plans.schema).parquet(f"{base}/allocations")
    sinks.write_table(alloc.summary(stored, scenarios), f"{base}/summary")
    return stored


# ---- producer round ------------------------------------------------------------------------

def ingest_round(responses: DataFrame, zones: DataFrame, p: PlanParams = DEFAULTS) -> DataFrame:
    """Observation messages from grid answers, one per distinct request.

    Failed readings take the latitude baseline and are tagged mock. A round is one
    requested day; its messages share the day's earliest fetch time as reading time.
    """
    filled = grid.fill_missing(grid.decode_grid(responses, p.grid_unit), p)
    round_time = responses.groupBy("request_day").agg(F.min("fetched_at").alias("_round_at"))
    names = zones.select("reef_id", "name")
    rows = (filled.join(round_time, "request_day", "left")
            .join(names, "reef_id", "left"))
    built = rows.select(
        "request_id", "reef_id", "name", "lat", "lon", "sst_celsius",
        bleaching_risk(F.col("sst_celsius"), p).alias("bleaching_risk"),
        "data_source",
        iso_utc(F.col("_round_at")).alias("timestamp"),
        "request_day",
    )
    return built.withColumn("value", msg.encode(built))


def publish_round(messages: DataFrame, log_path: str, topic: str = "reef-sst-readings",
                  format: str = "parquet", options: dict | None = None, sent_path: str | None = None) -> None:
    """Append a round's messages to the log, unkeyed; republishing a round adds nothing.

    For Kafka that takes ``sent_path``, the table of rounds already sent.
    """
    log.publish(log.as_log_rows(messages, topic, "request_day"), log_path, format, {"topic": topic, **(options or {})}, sent_path)


def fetch_round(zones: DataFrame, day: str, transport: grid.Transport | None = None, tasks: int | None = None,
                base_url: str = grid.DEFAULT_BASE_URL) -> DataFrame:
    """Ask the grid service for one day's SST of every zone, over HTTP unless another transport is given.

    The answers are stored before they are returned, so no later step asks again.
    """
    requests = grid.grid_requests(zones, day, day, base_url)
    return store_table(grid.fetch(requests, transport, partitions=tasks or task_parallelism(zones.sparkSession)), "answers")


def missing_measurements(raw_log: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests for zones and days of which the log holds no measured temperature."""
    sst = F.col("sst_celsius")
    scored = msg.with_event_time(msg.score_observations(raw_log, keep=()))
    measured = scored.where((F.col("data_source") == grid.MEASURED) & sst.isNotNull() & ~F.isnan(sst)).select(
        "reef_id", utc_day(F.col("event_time")).alias("request_day")).distinct()
    return requests.join(measured, ["reef_id", "request_day"], "left_anti")


def backfill_measured(raw_log: DataFrame, zones: DataFrame, first_day: str, last_day: str, answer: Callable[[DataFrame], DataFrame],
                      publish: Callable[[DataFrame], None], p: PlanParams = DEFAULTS) -> DataFrame:
    """Fetch temperatures that the log lacks for a range of days, and publish those obtained.

    ``answer`` turns requests into responses: ``grid.fetch`` asks the live service, and
    ``grid.stored_answers`` looks them up. Of several answers for a zone and day the newest with
    a value counts. Requests without a value publish nothing, as a baseline is no measurement,
    and are made again by the next run. What was published is in the log then, so a rerun on the
    grown log, also after a failure, fetches and publishes only what is still missing.
    """
    requests = grid.grid_requests(zones, first_day, last_day)
    answers = store_table(answer(missing_measurements(raw_log, requests)), "answers")
    newest = grid.decode_grid(answers, p.grid_unit).where("outcome = 'ok'").groupBy("reef_id", "request_day").agg(
        F.max_by("sst_celsius", "request_id").alias("sst_celsius"))
    rows = newest.join(zones.select("reef_id", "name", "lat", "lon"), "reef_id").select(
        "reef_id", "request_day", "name", "lat", "lon", "sst_celsius", bleaching_risk(F.col("sst_celsius"), p).alias("bleaching_risk"),
        F.lit(grid.MEASURED).alias("data_source"), F.date_format("request_day", "yyyy-MM-dd'T00:00:00+00:00'").alias("timestamp"))
    built = store_table(rows.withColumn("value", msg.encode(rows)), "measured")
    publish(built)
    return built


def add_to_log(log_path: str, topic: str = "reef-sst-readings") -> Callable[[DataFrame], None]:
    """Appends messages to a folder log as a round of their own, which replaces no other."""
    def add(messages: DataFrame) -> None:
        named = messages.withColumn("run", F.lit(f"backfill-{uuid.uuid4().hex}"))
        log.publish(log.as_log_rows(named, topic, "run"), log_path)

    return add


def curate(raw_log: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Replace the stored table of trusted readings; returns the rows read back."""
    readings = curation.curated_readings(raw_log, zones)
    sinks.write_table(readings, path)
    return readings.sparkSession.read.schema(readings.schema).parquet(path)


def score_log(spark: SparkSession, zone_risk_path: str, log_path: str | None = None, format: str = "kafka",
              options: dict | None = None, p: PlanParams = DEFAULTS) -> DataFrame:
    """Score a whole topic, its archive or another log folder into the stored zone risk table."""
    return zone_risk_batch_job(log.read_log(spark, log_path, format, options), zone_risk_path, show=False, p=p)


# ---- daily scheduled run ---------------------------------------------------------------------

def daily_run(spark: SparkSession, raw_log: DataFrame, responses: DataFrame, zones: DataFrame,
              run_day: str, work_path: str, budget: float = DEFAULTS.default_budget,
              p: PlanParams = DEFAULTS) -> DataFrame:
    """Publish the day's round, rescore all history, audit, plan the budget, require optimality.

    ``work_path`` holds the run's own log folder, zone risk table and plan. Rerunning
    the same day rewrites the same round, so nothing is published twice.
    """
    base = work_path.rstrip("/")
    day_responses = responses.filter(F.col("request_day") == F.lit(run_day).cast("date"))
    publish_round(ingest_round(day_responses, zones, p), f"{base}/log")
    # A day without answers may leave the log empty, from which no schema can be read.
    published = spark.read.schema("value binary").parquet(f"{base}/log").select("value")
    history = raw_log.select("value").unionByName(published)

    # History is scored once; the zone risk table and the planning input both read it.
    scored = store_table(
        msg.score_observations(history, p, keep=()).select(*zn.ZONE_KEY, "sst_celsius", "bleaching_risk", "risk_score"), "scored")
    _write_zone_risk(scored, f"{base}/zone_risk", show=False)
    sinks.audit_output(spark, f"{base}/zone_risk")
    write_zone_scores(scored, f"{base}/zone_scores")
    plan = budget_plan_job(spark, f"{base}/zone_scores", zones, f"{base}/plan", budget, p=p)
    return plan.drop("rank")


# ---- validation and republishing -----------------------------------------------------------

def validate_job(raw_log: DataFrame, clean_path: str, quarantine_path: str, show_counts: bool = False) -> DataFrame:
    """Split the log into a clean observations table and a quarantine of rejects with reasons.

    Returns one row per message (partition, offset, reef_id, valid, reason), read back
    from the two tables.
    """
    # Both tables come from one stored validation pass, which keeps raw keys and values of rejects only.
    checked = store_table(msg.validate(raw_log, keep=("partition", "offset", "key")).select(
        "partition", "offset", *msg.FIELDS, *[F.when(~F.col("valid"), F.col(c)).alias(c) for c in ("key", "value")], "valid", "reason"), "validated")
    checked.filter("valid").select("partition", "offset", *msg.FIELDS).write.mode("overwrite").parquet(clean_path)
    checked.filter(~F.col("valid")).select("partition", "offset", "reef_id", "key", "value", "reason").write.mode(
        "overwrite").parquet(quarantine_path)
    spark = raw_log.sparkSession
    clean = spark.read.parquet(clean_path).select(
        "partition", "offset", "reef_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    rejected = spark.read.parquet(quarantine_path).select(
        "partition", "offset", "reef_id", F.lit(False).alias("valid"), "reason")
    results = clean.unionByName(rejected)
    if show_counts:
        results.groupBy("reason").count().orderBy("reason").show(truncate=False)
    return results


def repair_quarantine(spark: SparkSession, clean_path: str, quarantine_path: str) -> DataFrame:
    """Move rejects that can be mended from the quarantine table to the clean table; returns them.

    They are added before they leave quarantine, and only if the clean table lacks them, so a run
    that failed halfway can be repeated.
    """
    record = ["partition", "offset"]
    clean, quarantine = spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)
    mended = store_table(repair.mend(quarantine), "mended")
    mended.join(clean, record, "left_anti").select(clean.columns).write.mode("append").parquet(clean_path)
    # The table is replaced, so what stays in it is stored elsewhere first.
    sinks.write_table(store_table(quarantine.join(mended, record, "left_anti").select(quarantine.columns), "quarantine"), quarantine_path)
    return mended


def republish_clean(raw_log: DataFrame, topic_path: str, format: str = "parquet",
                    options: dict | None = None, sent_path: str | None = None) -> DataFrame:
    """Re-encode valid messages as clean eight-field JSON and publish them to a separate log.

    The clean log is partitioned by source partition and each run replaces the partitions
    it covers, so rerunning over the same snapshot publishes no message twice. For Kafka,
    ``sent_path`` holds the last offset sent per source partition, and later ones are sent.
    """
    valid = msg.validate(raw_log).filter("valid")
    out = valid.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), *msg.FIELDS,
    )
    out = out.withColumn("value", msg.encode(out))
    if format == "kafka":
        topic = log.kafka_topic(options or {})
        if sent_path:
            log.send_new(out.select("source_partition", "source_offset", "value"), sent_path, F.col("source_partition"), F.col("source_offset"), topic)
        else:
            topic.send(out.select("value"))
    else:
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_partition").format(format).save(topic_path))
    return out
