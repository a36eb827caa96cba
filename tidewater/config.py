"""Thresholds, weights and defaults shared by the scoring and planning operators."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PlanParams:
    # Bleaching risk: 0 at or below the lower SST, 1 at or above the upper SST, linear between.
    bleaching_low_c: float = 29.0
    bleaching_high_c: float = 31.0
    # Composite score: thermal part clip((sst - 27) / 4, 0, 1), weighted 0.4; bleaching part 0.6.
    thermal_base_c: float = 27.0
    thermal_span_c: float = 4.0
    thermal_weight: float = 0.4
    bleaching_weight: float = 0.6
    # Status labels by score, highest first: Critical, High Risk, Watch, else Normal.
    critical_at: float = 0.5
    high_risk_at: float = 0.1
    watch_at: float = 0.02
    # A zone is "at risk" on the dashboard when its score is strictly above this.
    at_risk_above: float = 0.02
    # Mean SST above this line is drawn as bleaching-prone.
    bleaching_line_c: float = 29.0
    # Latitude baseline used to fill missing readings: 28 - 0.1 * abs(lat).
    baseline_c: float = 28.0
    baseline_per_degree: float = 0.1
    # Objective weight for zones with no positive risk, so spare budget is still spent.
    fallback_weight: float = 0.001
    # Catalog defaults for zones without cost or capacity.
    default_unit_cost: int = 15000
    default_capacity: int = 100
    # Default planning budget (USD).
    default_budget: float = 500_000.0
    # Grid service: unit of the 4th cell of the first row.
    grid_unit: str = "K"


DEFAULTS = PlanParams()

# Zone name abbreviations used on the dashboard charts (full text -> short text).
SHORT_NAMES = {"Great Barrier Reef": "GBR"}
