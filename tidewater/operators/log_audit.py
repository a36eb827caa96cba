"""Audits of the raw message log: partitions, repeated deliveries and arrival delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Delay bands, in order: upper bound in seconds (exclusive) and name.
DELAY_BANDS = ((60, "under_1m"), (3600, "1m_to_1h"), (86400, "1h_to_1d"))


def partition_summary(log: DataFrame) -> DataFrame:
    """Per partition: message count, null values, offset range and log time range."""
    return log.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def repeated_messages(log: DataFrame) -> DataFrame:
    """Payloads delivered more than once, compared as exact bytes, with where they first appeared.

    Grouping is by the raw bytes; Spark pre-aggregates repeats within each map task
    before the shuffle.
    """
    first = F.min(F.struct("partition", "offset"))
    groups = log.filter(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("n_copies"), first.alias("_first"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
    )
    return groups.filter(F.col("n_copies") >= 2).select(
        F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"),
        "value", "n_copies", "first_time", "last_time",
    )


def arrival_lateness(landed: DataFrame) -> DataFrame:
    """Messages per delay band (log time minus reading time) and the largest delay in each.

    ``landed`` carries the log's own record time as ``log_time`` next to ``event_time``.
    """
    delay = (F.unix_micros(F.col("log_time")) - F.unix_micros(F.col("event_time"))) / 1e6
    band = F.when(F.col("event_time").isNull(), "no_event_time").when(delay < 0, "early")
    for upper, name in DELAY_BANDS:
        band = band.when(delay < upper, name)
    band = band.otherwise("over_1d")
    return landed.select(band.alias("band"), delay.alias("delay")).groupBy("band").agg(
        F.count(F.lit(1)).alias("n_messages"), F.max("delay").alias("max_delay_s"),
    )


# DuckDB statements over a view ``reef_messages`` of the raw log.
PARTITION_SUMMARY_SQL = """
SELECT "partition", count(*) AS n_messages, count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM reef_messages GROUP BY "partition"
"""

REPEATED_MESSAGES_SQL = """
SELECT min({'p': "partition", 'o': "offset"}).p AS first_partition, min({'p': "partition", 'o': "offset"}).o AS first_offset,
       value, count(*) AS n_copies, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM reef_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""
