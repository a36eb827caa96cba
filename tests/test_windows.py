"""Daily and sliding windows against a plain-Python computation over the same scored rows,
and the streamed budget plan against the batch plan."""

import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.frames import mismatches
from tidewater.operators import messages as msg
from tidewater.operators import zones as zn
from tidewater.plans import runs

_TS = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def _instant(text):
    if text is None or not _TS.match(text):
        return None
    t = text.replace(" ", "T", 1)
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    if not re.search(r"[+-]\d{2}:\d{2}$", t):
        t += "+00:00"
    try:
        return datetime.fromisoformat(t).astimezone(timezone.utc)
    except ValueError:
        return None


def _mean(values):
    if not values:
        return None
    total = sum(Decimal(repr(v)) for v in values)
    return float((total / len(values)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def _usable(v):
    return v is not None and v == v


def _expected(rows, size_days):
    groups = defaultdict(list)
    for r in rows:
        t = _instant(r.timestamp)
        if t is None:
            continue
        day = datetime(t.year, t.month, t.day)
        for back in range(size_days):
            groups[(r.reef_id, day - timedelta(days=back))].append(r)
    out = []
    for (rid, start), g in groups.items():
        ssts = [r.sst_celsius for r in g if _usable(r.sst_celsius)]
        anomalies = [Decimal(repr(r.sst_celsius)) - (Decimal(28) - Decimal("0.1") * abs(Decimal(repr(r.lat))))
                     for r in g if _usable(r.sst_celsius) and _usable(r.lat)]
        anom = None
        if anomalies:
            anom = float((sum(anomalies) / len(anomalies)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
        out.append((rid, start, start + timedelta(days=size_days), len(g), _mean(ssts), max(ssts) if ssts else None,
                    _mean([r.risk_score for r in g]), anom))
    return out


@pytest.mark.parametrize("job,size", [("daily_zone_risk", 1), ("sliding_zone_risk", 7)])
def test_windows_match_python(spark, sf0001, job, size):
    import pandas as pd

    rows = runs.scored(spark, sf0001).collect()
    expected = pd.DataFrame(_expected(rows, size), columns=["reef_id", "window_start", "window_end", "n_readings",
                                                            "avg_sst", "max_sst", "avg_risk_score", "avg_anomaly"])
    got = getattr(runs, job)(spark, sf0001).toPandas()
    expected["n_readings"] = expected["n_readings"].astype("int64")
    assert mismatches(expected, got) == []


def test_stream_budget_plan_equals_batch(spark, sf0001, work_dir):
    streamed = runs.stream_budget_plan(spark, sf0001, work_dir).toPandas()
    batch = runs.allocate_budget(spark, sf0001).toPandas()
    assert mismatches(batch, streamed[list(batch.columns)]) == []


def test_stream_zone_risk_equals_batch(spark, sf0001, work_dir):
    streamed = runs.stream_zone_risk(spark, sf0001, work_dir).toPandas()
    batch = runs.zone_risk(spark, sf0001).toPandas()
    assert mismatches(batch, streamed[list(batch.columns)]) == []


def test_tasks_that_merge_sliding_windows_grow_in_number(spark, monkeypatch):
    days = spark.range(60).selectExpr("concat('Z', id) as reef_id", "timestamp_seconds(1767225600 + id * 86400) as event_time",
                                      "29.5D as sst_celsius", "1D as lat", "0.5D as risk_score")
    monkeypatch.setattr(zn, "TASK_WINDOWS", 7, raising=False)
    windows = zn.windowed_risk(days, "7 days", "1 day")
    assert windows.count() == 420 and windows.rdd.getNumPartitions() == 60
