"""Recovery of rejected messages, on made-up faulty messages and against a plain-Python version."""

import json
import re
from datetime import datetime, timezone

from tests.helpers import LOG_DDL, reading
from tidewater.operators import messages as msg
from tidewater.plans import jobs, runs

AT = datetime(2026, 6, 1, tzinfo=timezone.utc)


def _log(spark, rows):
    values = [(0, k, AT, 0, "t", key, v if isinstance(v, bytes) else json.dumps(v).encode()) for k, (key, v) in enumerate(rows)]
    return spark.createDataFrame(values, LOG_DDL)


def test_faults_that_can_be_mended(spark, work_dir):
    no_id = {k: v for k, v in reading().items() if k != "reef_id"}
    good = [(b"K", no_id), (b"K", reading(None)), (b"K", reading(" \t")), (None, reading(sst="29,5", bleach=0.25)), (None, reading(sst=" -1.5 ", bleach="0", lat="7")),
            (None, reading(ts="2026-05-17 06:00:00")), (b"K", reading("", lon="1,5", ts="2026-05-17T06:00:00"))]
    bad = [(None, no_id), (b" ", reading("")), (b"\xff", reading("")), (b"K", reading(5)), (None, reading(sst="1e3", bleach=0)), (None, reading(sst="+1", bleach=0)), (None, reading(sst="\t1", bleach=0)),
           (None, reading(lat="1.")), (None, reading(lat=True)), (None, reading(lat=[1])), (None, reading(name=5, ts="2026-05-17 06:00:00")), (None, reading(sst=None)), (None, reading(ts="2026-02-30 06:00:00")),
           (None, reading(sst="NaN", bleach=0)), (b"K", b"{"), (b"K", b'"text"')]
    raw = _log(spark, [*good, *bad, (b"K", reading("valid"))])
    clean, quarantine = f"{work_dir}/clean", f"{work_dir}/quarantine"
    jobs.validate_job(raw, clean, quarantine)
    before = spark.read.parquet(quarantine)
    before.write.parquet(f"{work_dir}/before")
    got = {r.offset: r for r in jobs.repair_quarantine(spark, clean, quarantine).collect()}
    assert sorted(got) == list(range(len(good)))
    assert [got[k].reef_id for k in range(7)] == ["K", "K", "K", "GBR_01", "GBR_01", "GBR_01", "K"]
    assert (got[3].sst_celsius, got[4].sst_celsius, got[4].bleaching_risk, got[4].lat, got[6].lon) == (29.5, -1.5, 0.0, 7.0, 1.5)
    assert [got[k].reason for k in (0, 3, 5)] == ["no_reef_id", "bad_field", "bad_timestamp"]

    def stored():
        return [sorted(r.offset for r in spark.read.parquet(p).collect()) for p in (clean, quarantine)]

    expected = [[*range(len(good)), len(good) + len(bad)], list(range(len(good), len(good) + len(bad)))]
    assert stored() == expected
    assert jobs.repair_quarantine(spark, clean, quarantine).count() == 0 and stored() == expected
    # As after a run that failed between its two writes.
    spark.read.parquet(f"{work_dir}/before").write.mode("overwrite").parquet(quarantine)
    assert jobs.repair_quarantine(spark, clean, quarantine).count() == len(good) and stored() == expected


def _mended(row):
    """The zone id and numbers of a mended message, or None."""
    fields = json.loads(bytes(row.value).decode())
    for f in msg.NUMBER_FIELDS:
        v = fields.get(f)
        if isinstance(v, str) and re.fullmatch(r"-?[0-9]+([.,][0-9]+)?", v.strip(" ")):
            fields[f] = float(v.strip(" ").replace(",", "."))
        elif v is not None and (isinstance(v, (str, bool)) or not isinstance(v, (int, float))):
            return None
    if fields.get("reef_id") is None or (isinstance(fields["reef_id"], str) and not fields["reef_id"].strip()):
        fields["reef_id"] = bytes(row.key).decode(errors="replace") if row.key is not None else ""
    texts = [fields.get(f) for f in msg.STRING_FIELDS]
    if any(t is not None and not isinstance(t, str) for t in texts) or not fields["reef_id"].strip() or "�" in fields["reef_id"]:
        return None
    sst = fields.get("sst_celsius")
    return None if sst is None or sst != sst or row.event_time is None else (fields["reef_id"], *[fields.get(f) for f in msg.NUMBER_FIELDS])


def test_recovered_messages_match_plain_python(spark, sf001):
    raw = runs.messages(spark, sf001)
    rejects = msg.with_event_time(msg.validate(raw, keep=("partition", "offset", "key"))).where("reason <> 'unparseable'")
    expected = {(r.partition, r.offset): m for r in rejects.collect() if (m := _mended(r)) is not None}
    got = runs.repair_quarantine(spark, sf001)
    rows = {(r.partition, r.offset): (r.reef_id, *[r[f] for f in msg.NUMBER_FIELDS]) for r in got.collect()}
    assert len(rows) == got.count() > 0 and str(rows.keys() ^ expected.keys()) == "set()"
    assert all(str(rows[k]) == str(tuple(float(v) if isinstance(v, int) else v for v in expected[k])) for k in rows)
