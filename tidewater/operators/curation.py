"""Trusted readings: valid messages, each counted once and tied to one catalogued zone.

Operators and sensors misspell zone ids (other case, padding), and the same message may be
delivered more than once. Curated readings carry the catalog's id, name and position.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timefmt import event_time
from tidewater.operators import messages as msg

COLUMNS = ["partition", "offset", "reef_id", "source_reef_id", "in_catalog", "name", "lat", "lon",
           "sst_celsius", "bleaching_risk", "data_source", "event_time"]


def merge_copies(checked: DataFrame) -> DataFrame:
    """One row per distinct ``value``, that of the least (partition, offset).

    Copies are told by a digest of their bytes, and partial aggregation keeps one row of each
    per task, so a payload sent very often does not fill one task.
    """
    kept = [c for c in checked.columns if c not in ("partition", "offset", "value")]
    first = F.min_by(F.struct("partition", "offset", *kept), F.struct("partition", "offset")).alias("first")
    return checked.groupBy(F.sha2("value", 256).alias("digest")).agg(first).select("first.*")


def spelling(reef_id: Column) -> Column:
    """An id without the spaces around it and with ASCII letters in lower case."""
    return F.translate(F.trim(reef_id), string.ascii_uppercase, string.ascii_lowercase)


def resolve_zones(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Give readings the catalog's id, name and position where the catalog knows their zone.

    An id that the catalog has exactly stands for itself. Another stands for the one catalog id
    that differs only in spelling; if there are several such ids, or none, it is left alone.
    """
    catalog = zones.select("reef_id", F.struct("reef_id", "name", "lat", "lon").alias("zone"))
    alike = catalog.groupBy(spelling(F.col("reef_id")).alias("_spelling")).agg(F.count(F.lit(1)).alias("n"), F.first("zone").alias("_alike"))
    found = (readings.join(catalog.withColumnRenamed("zone", "_same"), "reef_id", "left")
             .withColumn("_spelling", F.when(F.col("_same").isNull(), spelling(F.col("reef_id"))))
             .join(alike.where("n = 1").drop("n"), "_spelling", "left"))
    zone = F.coalesce("_same", "_alike")
    own = {c: F.when(zone.isNull(), F.col(c)).otherwise(zone[c]) for c in ("reef_id", "name", "lat", "lon")}
    return found.withColumns(own | {"source_reef_id": F.col("reef_id"), "in_catalog": zone.isNotNull()}).drop("_spelling", "_same", "_alike")


def curated_readings(raw_log: DataFrame, zones: DataFrame) -> DataFrame:
    """The trusted readings of a message log, one row each. Values are not range-checked."""
    valid = msg.validate(raw_log, keep=("partition", "offset")).where("valid").drop("valid", "reason")
    readings = merge_copies(valid).withColumn("event_time", event_time(F.col("timestamp")))
    return resolve_zones(readings, zones).select(*COLUMNS)
