"""Thresholds and constants of the cleaning, pricing and geo jobs.

They live in frozen dataclasses so a job can run with other market rules
without editing code; the defaults are the rules the published pipeline uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CleaningRules:
    """Bands and fills applied by the listing cleaning job, in this order."""

    price_min: int = 5_000
    price_max: int = 1_000_000
    area_min: float = 150.0
    area_max: float = 10_000.0
    sqft_per_bedroom: float = 450.0
    bhk_min: int = 1
    bhk_max: int = 6
    unit_price_min: float = 20.0
    unit_price_max: float = 600.0
    unit_price_decimals: int = 1
    distance_decimals: int = 2


@dataclass(frozen=True)
class TierRules:
    """Locality tiers: value cuts at the terciles of locality medians."""

    labels: tuple[str, str, str] = ("budget", "mid", "premium")
    compare_decimals: int = 6


@dataclass(frozen=True)
class ModelRules:
    """Rent model settings: features, folds and the pricing verdict band."""

    numeric_features: tuple[str, ...] = (
        "log_area", "bhk", "floor", "floor_missing", "metro_km", "median_rps_loo",
    )
    categorical_features: tuple[str, ...] = ("furnishing", "tier")
    unknown_level: str = "unknown"
    n_folds: int = 5
    seed: int = 42
    pinv_rcond: float = 1e-10
    verdict_pct: float = 15.0


# The three pricing verdict labels shown on the dashboard and in exports.
VERDICT_ABOVE = "Listed above model (check overpricing)"
VERDICT_BELOW = "Listed below model (possible underpricing)"
VERDICT_IN_LINE = "In line with model"


@dataclass(frozen=True)
class TriageRules:
    """Routing rule of the pricing memo: which listings a person must price."""

    max_auto_bhk: int = 3
    min_locality_listings: int = 5
    review_gap_rupees: int = 29_000


@dataclass(frozen=True)
class GeoRules:
    """Defaults of the transit-line and ward-risk builders."""

    default_line_color: str = "#6366f1"
    default_line_status: str = "unknown"
    default_ward_risk: str = "medium"
    station_railway_values: tuple[str, ...] = ("station", "subway_entrance")
    route_values: tuple[str, ...] = ("subway", "monorail")


@dataclass(frozen=True)
class ScaleLimits:
    """Size bounds under which a lookup side is shipped whole to every task."""

    max_broadcast_stations: int = 50_000
    max_broadcast_bytes: int = 256 * 1024 * 1024


@dataclass(frozen=True)
class Settings:
    cleaning: CleaningRules = field(default_factory=CleaningRules)
    tiers: TierRules = field(default_factory=TierRules)
    model: ModelRules = field(default_factory=ModelRules)
    triage: TriageRules = field(default_factory=TriageRules)
    geo: GeoRules = field(default_factory=GeoRules)
    limits: ScaleLimits = field(default_factory=ScaleLimits)


DEFAULT = Settings()
