"""Dashboard reports over the zone risk table: status, flags, headline figures, ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import DEFAULTS, PlanParams
from tidewater.functions.scoring import abbreviate, risk_label
from tidewater.operators.ordered import ordered_prefix

LABELS = ("Normal", "Watch", "High Risk", "Critical")


def status_table(zone_risk: DataFrame, p: PlanParams = DEFAULTS) -> DataFrame:
    """Display columns of the zone status table with a status label per zone."""
    return zone_risk.select(
        "reef_id",
        F.col("name").alias("zone_name"),
        "lat",
        "lon",
        F.col("avg_sst").alias("temperature_c"),
        F.col("avg_risk_score").alias("risk_score"),
        F.col("avg_bleaching_risk").alias("bleaching_risk"),
        risk_label(F.col("avg_risk_score"), p).alias("status"),
    )


def threshold_flags(zone_risk: DataFrame, p: PlanParams = DEFAULTS) -> DataFrame:
    """Chart data: short display name, at-risk flag and whether mean SST tops the bleaching line."""
    return zone_risk.select(
        "reef_id", "name", "lat", "lon",
        abbreviate(F.col("name")).alias("short_name"),
        "avg_risk_score", "avg_sst",
        (F.col("avg_risk_score") > p.at_risk_above).alias("at_risk"),
        (F.col("avg_sst") > p.bleaching_line_c).alias("above_bleaching_line"),
    )


def overview(zone_risk: DataFrame, p: PlanParams = DEFAULTS, by: tuple[str, ...] = ()) -> DataFrame:
    """Headline figures: zone count, unweighted mean zone SST, zones at risk, highest score."""
    grouped = zone_risk.groupBy(*by) if by else zone_risk.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_zones"),
        F.avg("avg_sst").alias("mean_sst"),
        F.count_if(F.col("avg_risk_score") > p.at_risk_above).cast("bigint").alias("n_at_risk"),
        F.max("avg_risk_score").alias("max_risk_score"),
    )


def label_counts(status: DataFrame) -> DataFrame:
    """Zones per status label, all four labels present, with the count of zero scores."""
    spark = status.sparkSession
    labels = spark.createDataFrame([(s, i) for i, s in enumerate(LABELS)], "status string, _ord int")
    counts = status.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_zones"), F.count_if(F.col("risk_score") == 0).alias("n_zero_risk")
    )
    # The label table has four rows, so broadcasting it is always safe.
    return F.broadcast(labels).join(counts, "status", "left").select(
        "status",
        F.coalesce("n_zones", F.lit(0)).cast("bigint").alias("n_zones"),
        F.coalesce("n_zero_risk", F.lit(0)).cast("bigint").alias("n_zero_risk"),
    )


def rank_by_risk(zone_risk: DataFrame, k: int | None = None) -> DataFrame:
    """Zones by mean score descending, then id, name, lat, lon ascending (nulls last).

    The full ranking is distributed (``ordered_prefix``); with ``k`` set, Spark plans a
    top-k per partition before the single merge, so only k rows per partition move.
    """
    order = [F.col("avg_risk_score").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ("reef_id", "name", "lat", "lon")]
    columns = ["reef_id", "name", "lat", "lon", "avg_risk_score", "avg_sst"]
    if k is not None:
        top = zone_risk.orderBy(*order).limit(k)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), *columns)
    ranked = ordered_prefix(zone_risk.select(*columns), order)
    return ranked.select(F.col("rank").cast("bigint"), *columns)


def preview(scored: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` scored readings in log order (partition, offset), six display columns."""
    first = scored.orderBy("partition", "offset").limit(n)
    w = Window.orderBy("partition", "offset")
    return first.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "partition", "offset", "reef_id", "name", "sst_celsius", "bleaching_risk", "risk_score", "data_source",
    )


def _zone_risk_sql() -> str:
    from tidewater.operators.zones import ZONE_RISK_SQL

    return ZONE_RISK_SQL


_ZR = _zone_risk_sql()

# DuckDB statements over a view ``reef_messages`` of the raw log.
STATUS_TABLE_SQL = f"""
SELECT reef_id, name AS zone_name, lat, lon, avg_sst AS temperature_c, avg_risk_score AS risk_score,
  avg_bleaching_risk AS bleaching_risk,
  CASE WHEN avg_risk_score >= 0.5 THEN 'Critical' WHEN avg_risk_score >= 0.1 THEN 'High Risk'
       WHEN avg_risk_score >= 0.02 THEN 'Watch' ELSE 'Normal' END AS status
FROM ({_ZR})
"""

THRESHOLD_FLAGS_SQL = f"""
SELECT reef_id, name, lat, lon, replace(name, 'Great Barrier Reef', 'GBR') AS short_name, avg_risk_score, avg_sst,
  avg_risk_score > 0.02 AS at_risk, avg_sst > 29 AS above_bleaching_line
FROM ({_ZR})
"""

OVERVIEW_SQL = f"""
SELECT count(*) AS n_zones, avg(avg_sst) AS mean_sst, count(*) FILTER (WHERE avg_risk_score > 0.02) AS n_at_risk,
  max(avg_risk_score) AS max_risk_score
FROM ({_ZR})
"""

LABEL_COUNTS_SQL = f"""
WITH s AS ({STATUS_TABLE_SQL}), l(status) AS (VALUES ('Normal'), ('Watch'), ('High Risk'), ('Critical'))
SELECT l.status, count(s.status) AS n_zones, count(*) FILTER (WHERE s.risk_score = 0) AS n_zero_risk
FROM l LEFT JOIN s ON l.status = s.status GROUP BY l.status
"""

RANK_BY_RISK_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_risk_score DESC NULLS LAST, reef_id NULLS LAST, name NULLS LAST,
                                   lat NULLS LAST, lon NULLS LAST) AS rank,
  reef_id, name, lat, lon, avg_risk_score, avg_sst
FROM ({_ZR})
"""
