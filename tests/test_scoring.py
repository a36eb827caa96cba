import math

import pytest
from pyspark.sql import functions as F

from tidewater.functions.numeric import mean_half_up
from tidewater.functions.scoring import abbreviate, bleaching_risk, objective_weight, risk_label, risk_score, sst_baseline

SCORES = [(26, 0, 0), (27, 0, 0), (28, 0, 0.1), (29, 0, 0.2), (29.5, 0.25, 0.4), (30, 0.5, 0.6),
          (31, 1, 1), (33, 1, 1)]


def test_bleaching_and_score_table(spark):
    df = spark.createDataFrame([(float(s),) for s, _, _ in SCORES] + [(None,)], "sst double")
    rows = df.select("sst", bleaching_risk(F.col("sst")).alias("b")).select(
        "sst", "b", risk_score(F.col("sst"), F.col("b")).alias("r")).collect()
    got = {r.sst: (r.b, r.r) for r in rows}
    for sst, b, r in SCORES:
        assert got[float(sst)] == (pytest.approx(b), pytest.approx(r))
    assert got[None] == (None, 0.0)


def test_score_guards_missing_and_unclipped_bleaching(spark):
    df = spark.createDataFrame(
        [(None, 0.5), (29.0, None), (float("nan"), 0.5), (30.0, float("nan")), (30.0, 2.0), (30.0, -1.0)],
        "sst double, b double")
    got = [r.r for r in df.select(risk_score(F.col("sst"), F.col("b")).alias("r")).collect()]
    assert got == [0.0, 0.0, 0.0, 0.0, pytest.approx(0.3 + 1.2), pytest.approx(0.3 - 0.6)]


def test_labels_at_thresholds(spark):
    cases = [(0.0199, "Normal"), (0.02, "Watch"), (0.0999, "Watch"), (0.1, "High Risk"),
             (0.4999, "High Risk"), (0.5, "Critical")]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s double")
    assert [r.l for r in df.select(risk_label(F.col("s")).alias("l")).collect()] == [l for _, l in cases]


def test_weight_baseline_and_short_name(spark):
    df = spark.createDataFrame([(0.02, -16.0, "Great Barrier Reef North"), (0.0, 27.0, "Coral Sea"),
                                (0.0005, 0.0, None), (float("nan"), 15.0, "Great Barrier Reef and Great Barrier Reef")],
                               "r double, lat double, name string")
    rows = df.select(objective_weight(F.col("r")).alias("w"), sst_baseline(F.col("lat")).alias("b"),
                     abbreviate(F.col("name")).alias("n")).collect()
    assert [r.w for r in rows] == [0.02, 0.001, 0.0005, 0.001]
    assert [round(r.b, 6) for r in rows] == [26.4, 25.3, 28.0, 26.5]
    assert [r.n for r in rows] == ["GBR North", "Coral Sea", None, "GBR and GBR"]


def test_mean_half_up_is_exact_for_large_groups(spark):
    # 10001 values: one 0.0001 above 0 and the rest 0 give a mean just below 0.00005,
    # which a floating average rounded after an intermediate step would push up.
    df = spark.createDataFrame([("a", 0.0001)] + [("a", 0.0)] * 10000 + [("b", -0.00015), ("b", -0.00015)],
                               "k string, v double")
    out = df.groupBy("k").agg(mean_half_up(F.sum(F.col("v").cast("decimal(20,8)")), F.count("v")).alias("m"))
    got = {r.k: r.m for r in out.collect()}
    assert got["a"] == 0.0
    assert math.isclose(got["b"], -0.0002)
