"""Rule thresholds, in one frozen object so jobs can be re-run with other values."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    # Structuring: transfers in this currency and inclusive band; alert from min_txn.
    structuring_currency: str = "PLN"
    structuring_low: str = "10000.00"
    structuring_high: str = "14999.00"
    structuring_min_txn: int = 3
    structuring_points_per_txn: int = 5
    structuring_cap: int = 40

    # High-risk jurisdictions (FATF / EU high-risk list used by the rules).
    high_risk_countries: tuple[str, ...] = ("IR", "KP", "RU", "BY", "CY")
    high_risk_unit: int = 5000
    high_risk_cap: int = 40

    # Velocity: more than max_per_day transfers by one sender on a calendar day.
    velocity_max_per_day: int = 4
    velocity_points_per_txn: int = 3
    velocity_cap: int = 20
    velocity_report_limit: int = 10

    # Score levels.
    score_cap: int = 100
    level_high: int = 70
    level_medium: int = 40

    # Account profile value segments.
    segment_high: int = 100000
    segment_medium: int = 50000

    # Daily trend: moving mean over this many rows; anomaly above factor x mean.
    trend_rows: int = 7
    trend_factor: int = 2

    # Top flows report.
    top_flows_k: int = 10

    # Graph network roles (first matching rule wins, strict comparisons).
    consolidator_pagerank: float = 0.06
    distributor_pagerank: float = 0.04
    hub_betweenness: float = 0.15
    central_pagerank: float = 0.07
    top_degree_k: int = 5

    # PageRank.
    damping: float = 0.85
    pagerank_tol: float = 1e-6
    pagerank_max_iter: int = 100
    pagerank_fixed_steps: int = 20

    # SAR drafts.
    sar_levels: tuple[str, ...] = ("HIGH", "MEDIUM")
    sar_top_k: int = 5


DEFAULT = Thresholds()

# Recommended action per risk level.
LEVEL_ACTIONS = {
    "HIGH": "SAR submission to GIIF",
    "MEDIUM": "Enhanced Due Diligence",
    "LOW": "Standard monitoring",
}
