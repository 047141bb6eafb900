"""Portfolio configuration: therapy groups, their member measures and the thresholds.

Operators never name a drug class themselves; they read the groups from a
``PortfolioConfig``. ``PHARMACY`` is the chain's configuration and the default
everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TherapyGroup:
    """One therapy group: its label, its member measure columns and its output names."""

    label: str
    measures: tuple[str, ...]
    daily_total: str
    monthly_total: str


@dataclass(frozen=True)
class PortfolioConfig:
    """Groups in tie-break order, plus the thresholds of the daily job and reports."""

    groups: tuple[TherapyGroup, ...]
    weekend_days: tuple[str, ...] = ("Saturday", "Sunday")
    underperformance_ratio: float = 0.8
    zero_days_warn_at: int = 10
    min_records: int = 100
    strong_growth_pct: float = 10.0
    risk_threshold_pct: float = 50.0
    main_bucket: str = "rx-landing-zone"
    late_after_hours: int = 24

    @property
    def measures(self) -> tuple[str, ...]:
        """All measure columns, in group order."""
        return tuple(m for g in self.groups for m in g.measures)

    @property
    def class_codes(self) -> tuple[str, ...]:
        """Drug class codes as tills send them after normalising: the upper-cased measure names."""
        return tuple(m.upper() for m in self.measures)


# The chain's eight drug classes (measure columns are the lower-cased class codes)
# in four therapy groups, listed in tie-break order: Anti-Inflammatory (M01AB, M01AE),
# Analgesics (N02BA, N02BE), CNS Drugs (N05B, N05C), Respiratory (R03, R06).
PHARMACY = PortfolioConfig(
    groups=(
        TherapyGroup("Anti-Inflammatory", ("m01ab", "m01ae"), "anti_inflammatory_total", "anti_inflammatory"),
        TherapyGroup("Analgesics", ("n02ba", "n02be"), "analgesics_total", "analgesics"),
        TherapyGroup("CNS Drugs", ("n05b", "n05c"), "cns_drugs_total", "cns_drugs"),
        TherapyGroup("Respiratory", ("r03", "r06"), "respiratory_total", "respiratory"),
    )
)
