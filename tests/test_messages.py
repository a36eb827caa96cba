"""Decoding, validation and re-encoding of messages, including malformed input.

Messages here are made up for the tests; malformed bytes are deliberately corrupted.
"""

import json

from pyspark.sql import functions as F

from tests.helpers import log_rows, reading
from tidewater.functions.timefmt import event_time
from tidewater.operators import messages as msg
from tidewater.operators import zones as zn


ODD = [
    reading(),
    b"{oops",
    b"",
    b"null",
    b"[]",
    None,
    b'{"reef_id": "X\xff\xfe", "sst_celsius": 29.0}',
    b'{"reef_id": "A", "sst_celsius": "hot", "lat": "1.5", "name": "n"}',
    b'{"reef_id": "B", "sst_celsius": NaN, "bleaching_risk": 0.1}',
    b'{"reef_id": 12, "sst_celsius": "NaN"}',
    b'{"reef_id": "C", "sst_celsius": 29.5',
    b'{"reef_id": "   ", "sst_celsius": 29.5}',
    b'{"reef_id": "D", "sst_celsius": 29.5, "timestamp": "2026-05-17 06:00:00", "depth_m": 3}',
    b'{"reef_id": "E", "name": "\\u00c9t\\u00e9", "sst_celsius": 30.0, "timestamp": "2026-02-30T06:00:00Z"}',
]


def test_decode_keeps_types_exact(spark):
    rows = {r.offset: r for r in msg.decode(log_rows(spark, ODD)).collect()}
    assert rows[0].reef_id == "GBR_01" and rows[0].sst_celsius == 29.5
    for off in (1, 2, 3, 4, 5, 6, 10):
        assert all(rows[off][f] is None for f in msg.FIELDS), off
    assert (rows[7].reef_id, rows[7].name, rows[7].sst_celsius, rows[7].lat) == ("A", "n", None, None)
    assert rows[8].sst_celsius != rows[8].sst_celsius  # NaN stays NaN
    assert (rows[9].reef_id, rows[9].sst_celsius) == (None, None)
    assert rows[11].reef_id == "   "
    assert rows[13].name == "Été"


def test_validation_reasons(spark):
    rows = {r.offset: r for r in msg.validate(log_rows(spark, ODD)).collect()}
    expect = {0: None, 1: "unparseable", 2: "unparseable", 3: "unparseable", 4: "unparseable", 5: "unparseable",
              6: "unparseable", 7: "bad_field", 8: "no_sst", 9: "bad_field", 10: "unparseable",
              11: "no_reef_id", 12: "bad_timestamp", 13: "bad_timestamp"}
    assert {k: rows[k].reason for k in expect} == expect
    assert rows[0].valid and not rows[7].valid


def test_event_time_forms(spark):
    cases = ["2026-05-17T06:00:00Z", "2026-05-17T08:00:00+02:00", "2026-05-17 06:00:00", "2026-05-17T06:00:00.5",
             "2026-05-17", "junk", "", None, "2026-02-30T06:00:00Z"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r.e for r in df.select(event_time(F.col("t")).alias("e")).collect()]
    assert got[0] == got[1] == got[2]
    assert got[3] is not None
    assert got[4:] == [None] * 5


def test_zone_risk_counts_missing_reading_as_zero(spark):
    raw = log_rows(spark, [reading(sst=30.0), reading(sst=None, bleach=None)])
    row = zn.zone_risk(msg.score_observations(raw)).collect()[0]
    assert (row.avg_sst, row.avg_risk_score, row.n_messages) == (30.0, 0.3, 2)


def test_encoded_message_decodes_back(spark):
    raw = log_rows(spark, [reading(name="Ré \"quoted\"", sst=None), reading(lat=float("nan"))])
    decoded = msg.decode(raw)
    encoded = decoded.select("partition", "offset", msg.encode(decoded).alias("v"))
    again = msg.decode(encoded.select("partition", "offset", F.encode("v", "UTF-8").alias("value")))
    a = sorted(map(tuple, decoded.collect()), key=lambda r: r[1])
    b = sorted(map(tuple, again.collect()), key=lambda r: r[1])
    assert repr(a) == repr(b)
    assert set(json.loads(encoded.collect()[0].v)) == set(msg.FIELDS)


def test_decode_matches_python_json_on_stored_log(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/reef_messages.parquet")
    ours = {(r.partition, r.offset): tuple(r)[2:] for r in msg.decode(raw).collect()}

    def expect(value):
        try:
            obj = json.loads(bytes(value).decode("utf-8")) if value is not None else None
        except (UnicodeDecodeError, ValueError):
            obj = None
        if not isinstance(obj, dict):
            return (None,) * 8
        out = []
        for f in msg.FIELDS:
            v = obj.get(f)
            if f in msg.STRING_FIELDS:
                out.append(v if isinstance(v, str) else None)
            else:
                out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
        return tuple(out)

    for r in raw.select("partition", "offset", "value").collect():
        assert repr(ours[(r.partition, r.offset)]) == repr(expect(r.value)), (r.partition, r.offset)


def test_sst_trend_of_a_warming_zone(spark):
    from datetime import datetime, timedelta, timezone

    start = datetime(2026, 1, 1, 6, tzinfo=timezone.utc)
    values = [reading(sst=25.0 + 0.01 * d, ts=(start + timedelta(days=d)).isoformat()) for d in range(0, 100, 5)]
    daily = zn.windowed_risk(msg.with_event_time(msg.score_observations(log_rows(spark, values))), "1 day")
    row = zn.sst_trend(daily).collect()[0]
    assert row.n_days == 20 and abs(row.trend_c_per_year - 3.6525) < 1e-6


def test_non_string_values_and_trailing_text(spark):
    # Made-up messages with JSON values of the wrong kind in string fields.
    values = [b'{"reef_id": "A", "name": true, "sst_celsius": 29.5}', b'{"reef_id": "B", "name": "true", "data_source": {"x": 1}}',
              b'{"reef_id": "C", "name": "[x]", "timestamp": [1]}', b'{"reef_id": "D"} junk', b'{"reef_id": "E"}  \n',
              b'{"reef_id": false}']
    raw = log_rows(spark, values)
    got = {r.offset: (r.reef_id, r.name, r.data_source, r.timestamp) for r in msg.decode(raw).collect()}
    assert got == {0: ("A", None, None, None), 1: ("B", "true", None, None), 2: ("C", "[x]", None, None),
                   3: (None, None, None, None), 4: ("E", None, None, None), 5: (None, None, None, None)}
    reasons = {r.offset: r.reason for r in msg.validate(raw).collect()}
    assert reasons == {0: "bad_field", 1: "bad_field", 2: "bad_field", 3: "unparseable", 4: "no_sst", 5: "bad_field"}
