"""Thermal risk formulas as native column expressions (no Python UDF in the hot path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.config import DEFAULTS, PlanParams, SHORT_NAMES


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def bleaching_risk(sst: Column, p: PlanParams = DEFAULTS) -> Column:
    """0 up to the lower SST, 1 from the upper SST, linear between, 4 places. Null stays null."""
    span = p.bleaching_high_c - p.bleaching_low_c
    return (
        F.when(sst.isNull() | F.isnan(sst), F.lit(None).cast("double"))
        .when(sst <= p.bleaching_low_c, F.lit(0.0))
        .when(sst >= p.bleaching_high_c, F.lit(1.0))
        .otherwise(F.round((sst - p.bleaching_low_c) / span, 4))
    )


def risk_score(sst: Column, bleaching: Column, p: PlanParams = DEFAULTS) -> Column:
    """Composite score 0.4*clip((sst-27)/4, 0, 1) + 0.6*bleaching, rounded to 4 places.

    A missing or NaN input scores 0. The bleaching input is used as given (not clipped).
    The null guard comes first: ``least``/``greatest`` skip nulls and would turn a null
    SST into the maximum thermal term.
    """
    thermal = F.least(F.greatest((sst - p.thermal_base_c) / p.thermal_span_c, F.lit(0.0)), F.lit(1.0))
    score = F.round(p.thermal_weight * thermal + p.bleaching_weight * bleaching, 4)
    return F.when(_usable(sst) & _usable(bleaching), score).otherwise(F.lit(0.0))


def risk_label(score: Column, p: PlanParams = DEFAULTS) -> Column:
    """Status label of a score: Critical, High Risk, Watch or Normal."""
    return (
        F.when(score >= p.critical_at, "Critical")
        .when(score >= p.high_risk_at, "High Risk")
        .when(score >= p.watch_at, "Watch")
        .otherwise("Normal")
    )


def abbreviate(name: Column, mapping: dict[str, str] | None = None) -> Column:
    """Replace every occurrence of each long form by its short form (case-sensitive)."""
    out = name
    for long_form, short_form in (mapping or SHORT_NAMES).items():
        out = F.replace(out, F.lit(long_form), F.lit(short_form))
    return out


def objective_weight(risk: Column, p: PlanParams = DEFAULTS) -> Column:
    """The zone's risk when positive, else the fallback weight (NaN counts as not positive)."""
    return F.when(_usable(risk) & (risk > 0), risk).otherwise(F.lit(p.fallback_weight))


def sst_baseline(lat: Column, p: PlanParams = DEFAULTS) -> Column:
    """Latitude baseline SST: 28 - 0.1 * abs(lat)."""
    return F.lit(p.baseline_c) - F.lit(p.baseline_per_degree) * F.abs(lat)


def stamp(df, as_of=None, name: str = "processed_at"):
    """Add a processing time column: one instant for the whole query, or ``as_of`` if given."""
    value = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return df.withColumn(name, value)
