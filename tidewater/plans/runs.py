"""Named jobs over a data folder.

Each function takes ``(spark, data_dir)``, reads the stored tables it needs from that
folder and returns a DataFrame. Jobs with side effects (table writes) put them below the
shared checkpoint folder unless a path is passed.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import DEFAULTS
from tidewater.functions.timefmt import utc_day
from tidewater.operators import allocation as alloc
from tidewater.operators import curation, log_audit
from tidewater.operators import messages as msg
from tidewater.operators import reports as rep
from tidewater.operators import series
from tidewater.operators import zones as zn
from tidewater.operators.lp import formulate as lp_formulate
from tidewater.operators.lp import geometry as lp_geometry
from tidewater.operators.lp import solve as lp_solve
from tidewater.operators.lp import standard as lp_standard
from tidewater.operators.lp import tables as lp_tables
from tidewater.plans import jobs
from tidewater.session import is_folder, scratch_path, store_table, task_parallelism
from tidewater.sources import grid
from tidewater.sources import log as log_source
from tidewater.streaming import incremental
from tidewater.streaming import jobs as stream_jobs
from tidewater.sources.tables import read_table, spread, table_path


# ---- inputs ---------------------------------------------------------------------------

def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "reef_messages"))


def scored(spark: SparkSession, data_dir: str, keep=("partition", "offset")) -> DataFrame:
    return msg.score_observations(messages(spark, data_dir), keep=keep)


def keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored readings without log positions, for jobs that only aggregate them."""
    return scored(spark, data_dir, keep=())


def zone_risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return zn.zone_risk(keyed(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reef_zones")


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "budget_scenarios")


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc.funding_order(alloc.allocation_inputs(keyed(spark, data_dir), catalog(spark, data_dir)))


def sweep_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc.sweep(order_rows(spark, data_dir), scenarios(spark, data_dir))


# ---- messages and zones ------------------------------------------------------------------

def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.decode(messages(spark, data_dir))


def score_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(spark, data_dir)


def zone_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_risk_rows(spark, data_dir)


def zone_risk_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return zn.zone_risk_by_source(keyed(spark, data_dir))


def zone_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zn.identity_conflicts(keyed(spark, data_dir))


def zone_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = msg.with_event_time(scored(spark, data_dir, keep=("value",)))
    return zn.data_quality(rows)


def bleaching_risk_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    return zn.bleaching_recheck(scored(spark, data_dir))


def daily_zone_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return zn.windowed_risk(msg.with_event_time(keyed(spark, data_dir)), "1 day")


def sliding_zone_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return zn.windowed_risk(msg.with_event_time(keyed(spark, data_dir)), "7 days", "1 day")


def fleet_overview_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_zone_risk(spark, data_dir).withColumn("day", utc_day(F.col("window_start")))
    return rep.overview(daily, by=("day",)).select("day", "n_zones", "mean_sst", "n_at_risk", "max_risk_score")


def scored_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.preview(scored(spark, data_dir), 20)


def bleaching_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of days above the bleaching line per zone."""
    return zn.bleaching_episodes(daily_zone_risk(spark, data_dir))


def curated_readings(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Replace the table of trusted readings: valid, tied to catalogued zones, copies merged."""
    target = table_path or scratch_path(spark, "curated_readings")
    return jobs.curate(messages(spark, data_dir), catalog(spark, data_dir), target)


def _measured_days(raw_log: DataFrame, zones: DataFrame) -> DataFrame:
    return series.measured_days(curation.curated_readings(raw_log, zones))


def complete_daily_sst(spark: SparkSession, data_dir: str, first_day: str = "2026-01-01", last_day: str = "2026-12-31") -> DataFrame:
    """A temperature for every catalogued zone and day, from measured readings alone."""
    zones = catalog(spark, data_dir)
    return series.complete_days(_measured_days(messages(spark, data_dir), zones), zones, first_day, last_day)


def heat_stress_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat stress of the last twelve weeks per catalogued zone and day."""
    return series.heat_stress(complete_daily_sst(spark, data_dir))


def forecast_from(raw_log: DataFrame, zones: DataFrame, first_day: str, days: int) -> DataFrame:
    """Forecast ``days`` days from ``first_day`` on, with only what the log held when that day began in UTC."""
    known = raw_log.where(F.col("timestamp") < F.lit(f"{first_day}T00:00:00Z").cast("timestamp"))
    last_day = date.fromisoformat(first_day) + timedelta(days - 1)
    # The fitted season and the zones' own departures both read the measured days.
    measured = store_table(_measured_days(known, zones), "measured_days")
    return series.forecast(measured, zones, first_day, last_day.isoformat())


def bleaching_forecast(spark: SparkSession, data_dir: str, first_day: str = "2026-12-01", days: int = 30) -> DataFrame:
    """Expected temperature and bleaching risk of every catalogued zone for the coming days."""
    return forecast_from(messages(spark, data_dir), catalog(spark, data_dir), first_day, days)


# ---- dashboard -----------------------------------------------------------------------------

def reef_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.status_table(zone_risk_rows(spark, data_dir))


def zone_threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.threshold_flags(zone_risk_rows(spark, data_dir))


def fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.overview(zone_risk_rows(spark, data_dir))


def risk_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.label_counts(reef_status_table(spark, data_dir))


def rank_zones_by_risk(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    return rep.rank_by_risk(zone_risk_rows(spark, data_dir), k)


# ---- planning ------------------------------------------------------------------------------

def allocation_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc.allocation_inputs(keyed(spark, data_dir), catalog(spark, data_dir))


def uncatalogued_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc.uncatalogued(keyed(spark, data_dir), catalog(spark, data_dir))


def zones_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc.zones_without_readings(keyed(spark, data_dir), catalog(spark, data_dir))


def funding_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_rows(spark, data_dir).select(
        "rank", "reef_id", "weight", "unit_cost", "capacity", "full_cost", "start_budget", "end_budget"
    )


def allocate_budget(spark: SparkSession, data_dir: str, budget: float = DEFAULTS.default_budget) -> DataFrame:
    return alloc.allocate(order_rows(spark, data_dir), budget)


def budget_sweep(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Plan every budget and store two tables: the allocations by scenario, and a summary row each."""
    base = (out_path or scratch_path(spark, "budget_sweep")).rstrip("/")
    return jobs.write_sweep(sweep_rows(spark, data_dir), scenarios(spark, data_dir), base)


def plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc.scenario_summary(order_rows(spark, data_dir), scenarios(spark, data_dir))


def spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc.spend_share(sweep_rows(spark, data_dir))


def funded_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc.funded(sweep_rows(spark, data_dir))


def unfunded_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc.unfunded(sweep_rows(spark, data_dir))


def rank_allocation_by_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc.rank_by_impact(sweep_rows(spark, data_dir)).select(
        "scenario_id", "rank", "reef_id", "impact", "area_restored"
    )


def budget_for_impact_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least money for each percentage of the impact that restoring all zones would have."""
    return alloc.cost_of_impact(allocation_inputs(spark, data_dir))


# ---- grid service and producer ----------------------------------------------------------------

def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_responses")


def grid_requests(spark: SparkSession, data_dir: str, first_day: str = "2026-01-01",
                  last_day: str = "2026-12-31", base_url: str = grid.DEFAULT_BASE_URL) -> DataFrame:
    return grid.grid_requests(catalog(spark, data_dir), first_day, last_day, base_url)


def decode_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.decode_grid(responses(spark, data_dir))


def fill_missing_sst(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.fill_missing(grid.decode_grid(responses(spark, data_dir)))


def grid_fallback_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.fallback_by_day(grid.decode_grid(responses(spark, data_dir)))


def sst_ingest_round(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Build every round's messages from the stored grid answers and publish them."""
    rows = store_table(jobs.ingest_round(responses(spark, data_dir), catalog(spark, data_dir)), "round")
    target = log_path or scratch_path(spark, "sst_log")
    jobs.publish_round(rows, target)
    return rows.drop("request_day")


def backfill_measured_sst(spark: SparkSession, data_dir: str, log_path: str | None = None,
                          first_day: str = "2026-01-01", last_day: str = "2026-12-31", live: bool = False) -> DataFrame:
    """Publish measured temperatures that the log lacks, from the live grid service or stored answers."""
    def fetch(requests: DataFrame) -> DataFrame:
        # Stored, as they are counted first and finding them reads the whole log.
        return grid.fetch(store_table(requests, "requests"), partitions=task_parallelism(spark))

    answer = fetch if live else grid.stored_answers(responses(spark, data_dir))
    add = jobs.add_to_log(log_path or scratch_path(spark, "sst_log"))
    return jobs.backfill_measured(messages(spark, data_dir), catalog(spark, data_dir), first_day, last_day, answer, add)


# ---- jobs ----------------------------------------------------------------------------------

def zone_risk_batch_job(spark: SparkSession, data_dir: str, zone_risk_path: str | None = None) -> DataFrame:
    target = zone_risk_path or scratch_path(spark, "zone_risk")
    return jobs.zone_risk_batch_job(messages(spark, data_dir), target, show=True)


def audit_zone_risk_output(spark: SparkSession, data_dir: str, zone_risk_path: str | None = None) -> DataFrame:
    target = zone_risk_path or scratch_path(spark, "zone_risk")
    return jobs.audited_zone_risk(messages(spark, data_dir), target)


def budget_plan_job(spark: SparkSession, data_dir: str, work_path: str | None = None,
                    budget: float = DEFAULTS.default_budget) -> DataFrame:
    base = (work_path or scratch_path(spark, "budget_plan")).rstrip("/")
    jobs.write_zone_scores(keyed(spark, data_dir), f"{base}/zone_scores")
    return jobs.budget_plan_job(spark, f"{base}/zone_scores", catalog(spark, data_dir), f"{base}/plan", budget)


def daily_conservation_run(spark: SparkSession, data_dir: str, run_day: str = "2026-12-31",
                           work_path: str | None = None) -> DataFrame:
    base = work_path or scratch_path(spark, "daily_run")
    return jobs.daily_run(spark, messages(spark, data_dir), responses(spark, data_dir),
                          catalog(spark, data_dir), run_day, base)


# ---- linear programs -------------------------------------------------------------------------

def lp_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return lp_tables.assemble(lp_tables.read_lp_tables(spark, data_dir))


def validate_lps(spark: SparkSession, data_dir: str) -> DataFrame:
    return lp_tables.validate(lp_problems(spark, data_dir))


def standardize_lps(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = lp_tables.with_validation(lp_problems(spark, data_dir)).filter("valid")
    return lp_standard.standardize(valid).select(*lp_standard.STANDARD_COLUMNS)


def solve_lps_dantzig(spark: SparkSession, data_dir: str) -> DataFrame:
    return lp_solve.solve_tables(lp_tables.read_lp_tables(spark, data_dir), "dantzig")


def solve_lps_bland(spark: SparkSession, data_dir: str) -> DataFrame:
    return lp_solve.solve_tables(lp_tables.read_lp_tables(spark, data_dir), "bland")


def solve_lps_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    return lp_solve.solve_tables(lp_tables.read_lp_tables(spark, data_dir), "auto")


def lp_dual_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one more unit of each constraint's right side is worth, for every solved problem."""
    return lp_solve.dual_prices(lp_tables.read_lp_tables(spark, data_dir))


def lp_batch_solve(spark: SparkSession, data_dir: str, results_path: str | None = None) -> DataFrame:
    """Solve every stored problem and write the results table; returns the stored rows."""
    target = results_path or scratch_path(spark, "lp_results")
    results = lp_solve.solve_tables(lp_tables.read_lp_tables(spark, data_dir), "auto")
    results.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*lp_solve.RESULT_COLUMNS)


def lp_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lp_solve.status_counts(lp_batch_solve(spark, data_dir))


def _two_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = lp_geometry.two_variable(lp_problems(spark, data_dir))
    return lp_geometry.with_feasible(lp_geometry.with_vertices(lines))


def lp_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return lp_geometry.vertex_rows(_two_variable(spark, data_dir), "vertices")


def lp_feasible_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return lp_geometry.vertex_rows(_two_variable(spark, data_dir), "feasible")


def lp_best_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    return lp_geometry.best_vertex(_two_variable(spark, data_dir)).drop("optimal_points")


def lp_optimal_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return lp_geometry.optimal_set(lp_geometry.best_vertex(_two_variable(spark, data_dir)))


def formulate_allocation_lp(spark: SparkSession, data_dir: str, tables_path: str | None = None) -> DataFrame:
    """Write every scenario's allocation problem as LP tables; returns the cells."""
    lp = lp_formulate.formulate(allocation_inputs(spark, data_dir), scenarios(spark, data_dir))
    base = (tables_path or scratch_path(spark, "allocation_lp")).rstrip("/")
    for name, df in (("lp_problems", lp.problems), ("lp_vars", lp.vars), ("lp_rows", lp.rows), ("lp_coefs", lp.coefs)):
        df.write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    return spark.read.parquet(f"{base}/lp_coefs.parquet").select("problem_id", "row_id", "var_id", "coef", "reef_id")


def allocation_by_simplex(spark: SparkSession, data_dir: str, tables_path: str | None = None) -> DataFrame:
    """Solve the written allocation problems as general LPs (bounded simplex)."""
    base = (tables_path or scratch_path(spark, "allocation_lp")).rstrip("/")
    formulate_allocation_lp(spark, data_dir, base)
    solved = lp_formulate.solve_bounded(lp_tables.read_lp_tables(spark, base))
    return solved.select(F.col("problem_id").alias("scenario_id"), "status", "objective", "solution")


# ---- streaming -----------------------------------------------------------------------------

def message_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored log as a stream, whether it is one file or a folder of files."""
    path = table_path(data_dir, "reef_messages")
    if is_folder(spark, path):
        return log_source.read_log_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    # A stream reads folders only, so a single file is picked by its name.
    return log_source.read_log_stream(spark, data_dir, file_glob="reef_messages.parquet",
                                      max_files_per_trigger=max_files_per_trigger)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_zone_risk(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    base = (work_path or scratch_path(spark, "stream_zone_risk")).rstrip("/")
    _finish(stream_jobs.stream_zone_risk(message_stream(spark, data_dir), f"{base}/zone_risk", f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/zone_risk")


def stream_decode_land(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    base = (work_path or scratch_path(spark, "stream_land")).rstrip("/")
    _finish(stream_jobs.stream_decode_land(message_stream(spark, data_dir), f"{base}/observations", f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/observations")


def archive_topic(spark: SparkSession, data_dir: str, archive_path: str | None = None) -> DataFrame:
    """Add the topic's new records to the archive; returns the whole archive."""
    base = (archive_path or scratch_path(spark, "archive")).rstrip("/")
    _finish(stream_jobs.archive_topic(message_stream(spark, data_dir), f"{base}/records", f"{base}/_checkpoint"))
    schema = "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary, archive_day date"
    return spark.read.schema(schema).parquet(f"{base}/records")


def stream_current_conditions(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    base = (work_path or scratch_path(spark, "stream_conditions")).rstrip("/")
    _finish(stream_jobs.stream_current_conditions(message_stream(spark, data_dir), f"{base}/conditions", f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/conditions")


def stream_validate_messages(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    base = (work_path or scratch_path(spark, "stream_validate")).rstrip("/")
    _finish(stream_jobs.stream_validate(message_stream(spark, data_dir), f"{base}/clean", f"{base}/quarantine",
                                        f"{base}/_checkpoint"))
    # Either table may be empty, from which neither a schema nor the batches can be read.
    results = spark.read.schema("partition int, offset bigint, reef_id string, valid boolean, reason string, batch_id int")
    return results.parquet(f"{base}/clean").unionByName(results.parquet(f"{base}/quarantine"))


def stream_windowed_risk(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    base = (work_path or scratch_path(spark, "stream_windows")).rstrip("/")
    _finish(stream_jobs.stream_windowed_risk(message_stream(spark, data_dir), f"{base}/windows", f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/windows")


def stream_budget_plan(spark: SparkSession, data_dir: str, work_path: str | None = None,
                       budget: float = DEFAULTS.default_budget) -> DataFrame:
    base = (work_path or scratch_path(spark, "stream_plan")).rstrip("/")
    _finish(stream_jobs.stream_budget_plan(message_stream(spark, data_dir), catalog(spark, data_dir),
                                           f"{base}/plan", f"{base}/_checkpoint", budget))
    return spark.read.parquet(f"{base}/plan/allocation")


def zone_risk_incremental(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Fold new log offsets into stored totals; a second run with nothing new changes nothing."""
    base = (state_path or scratch_path(spark, "zone_risk_incremental")).rstrip("/")
    log = messages(spark, data_dir)
    incremental.update(log, f"{base}/state", f"{base}/zone_risk")
    return incremental.update(log, f"{base}/state", f"{base}/zone_risk")


# ---- log audits and validation -----------------------------------------------------------------

def log_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audit.partition_summary(messages(spark, data_dir))


def repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audit.repeated_messages(messages(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = messages(spark, data_dir).withColumnRenamed("timestamp", "log_time")
    landed = msg.with_event_time(msg.decode(raw, keep=("partition", "offset", "log_time")))
    return log_audit.arrival_lateness(landed)


def validate_messages(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    base = (work_path or scratch_path(spark, "validate")).rstrip("/")
    return jobs.validate_job(messages(spark, data_dir), f"{base}/clean", f"{base}/quarantine", show_counts=True)


def repair_quarantine(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Validate the log, then recover the rejects that can be mended; returns the recovered readings."""
    base = (work_path or scratch_path(spark, "repair")).rstrip("/")
    jobs.validate_job(messages(spark, data_dir), f"{base}/clean", f"{base}/quarantine")
    return jobs.repair_quarantine(spark, f"{base}/clean", f"{base}/quarantine").drop("timestamp")


def republish_clean_messages(spark: SparkSession, data_dir: str, topic_path: str | None = None) -> DataFrame:
    target = topic_path or scratch_path(spark, "clean_topic")
    jobs.republish_clean(messages(spark, data_dir), target)
    stored = spark.read.parquet(target)
    return stored.select("source_partition", "source_offset", *msg.FIELDS, "value")


# ---- further planning views ---------------------------------------------------------------

def zone_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warming trend per zone id from its daily mean SSTs."""
    return zn.sst_trend(daily_zone_risk(spark, data_dir))


def scenario_marginal_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scenario, the next zone to fund and the impact weight one more dollar buys."""
    return alloc.marginal_value(order_rows(spark, data_dir), scenarios(spark, data_dir))
