"""Jobs over a handful of messages, with results worked out by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tests.helpers import log_rows, reading
from tidewater.plans import runs

# Made-up readings; all reach the log at 2026-06-01 00:00 UTC.
READINGS = [
    reading(None, sst=30.0, ts="junk"),
    reading("A", sst=30.0, ts="2026-05-31T23:59:30Z"),
    reading("A", sst=30.0, ts="2026-05-31T23:59:30Z"),
    reading("A", sst=None, source="mock", ts="2026-05-31T23:00:00Z"),
    reading("B", sst=28.0, ts="2026-05-31T00:00:00Z"),
    reading("B", sst=32.0, ts="2026-06-01T00:00:01Z"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("messages"))
    log_rows(spark, READINGS).write.parquet(f"{path}/reef_messages.parquet")
    return path


def test_arrival_lateness(spark, folder):
    got = {r.band: (r.n_messages, r.max_delay_s) for r in runs.arrival_lateness(spark, folder).collect()}
    assert got == {"no_event_time": (1, None), "under_1m": (2, 30.0), "1h_to_1d": (1, 3600.0), "over_1d": (1, 86400.0), "early": (1, -1.0)}


def test_zone_data_quality(spark, folder):
    a = next(r for r in runs.zone_data_quality(spark, folder).collect() if r.reef_id == "A")
    assert (a.n_messages, a.n_noaa, a.n_mock, a.n_other_source, a.n_null_sst, a.n_resent) == (3, 2, 1, 0, 1, 1)


def test_scored_preview_follows_the_log(spark, folder):
    got = [(r.rank, r.offset, r.reef_id, r.risk_score) for r in runs.scored_preview(spark, folder).orderBy("rank").collect()]
    # 30 degrees: 0.4 * 3/4 + 0.6 * 0.5; 28 degrees: 0.4 * 1/4; 32 degrees: all of both parts.
    assert got == [(1, 1, "A", 0.6), (2, 2, "A", 0.6), (3, 3, "A", 0.0), (4, 4, "B", 0.1), (5, 5, "B", 1.0)]


def test_fleet_overview_by_day(spark, folder):
    got = {str(r.day): (r.n_zones, r.mean_sst, r.n_at_risk, r.max_risk_score) for r in runs.fleet_overview_by_day(spark, folder).collect()}
    assert got == {"2026-05-31": (2, 29.0, 2, 0.4), "2026-06-01": (1, 32.0, 1, 1.0)}
