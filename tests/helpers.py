"""Builders of small input tables for tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

LOG_DDL = "partition int, offset bigint, timestamp timestamp, timestampType int, topic string, key binary, value binary"


def log_rows(spark: SparkSession, values: list, partition: int = 0, start: int = 0,
             at: datetime | None = None) -> DataFrame:
    """A raw log with the given values (dicts are JSON-encoded, bytes and None kept)."""
    at = at or datetime(2026, 6, 1, tzinfo=timezone.utc)
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v).encode()
        elif isinstance(v, str):
            v = v.encode()
        rows.append((partition, start + i, at, 0, "reef-sst-readings", None, v))
    return spark.createDataFrame(rows, LOG_DDL)


def reading(reef_id="GBR_01", name="Zone", lat=-16.0, lon=145.5, sst=29.5, bleach=None,
            source="NOAA_ERDDAP", ts="2026-05-17T06:00:00+00:00", **extra) -> dict:
    if bleach is None and sst is not None:
        bleach = 0.0 if sst <= 29 else 1.0 if sst >= 31 else round((sst - 29) / 2, 4)
    out = {"reef_id": reef_id, "name": name, "lat": lat, "lon": lon, "sst_celsius": sst,
           "bleaching_risk": bleach, "data_source": source, "timestamp": ts}
    out.update(extra)
    return out
