"""Allocation policies: fuel burn rates and weights used to allocate carrier costs to routes."""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from aeromargin.errors import PolicyError


class CostBucket(NamedTuple):
    """A cost category and its column names in the financials and economics tables."""

    name: str
    expense: str
    cost: str


FUEL = CostBucket("fuel", "fuel_expense", "fuel_cost")
LABOR = CostBucket("labor", "labor_expense", "labor_cost")
MAINTENANCE = CostBucket("maintenance", "maint_expense", "maint_cost")
STATION = CostBucket("station_other", "station_other", "station_cost")

OPERATING_BUCKETS = (LABOR, MAINTENANCE, STATION)
BUCKETS = (FUEL, *OPERATING_BUCKETS)
OPERATING_EXPENSES = [bucket.expense for bucket in OPERATING_BUCKETS]
EXPENSES = [bucket.expense for bucket in BUCKETS]
COSTS = [bucket.cost for bucket in BUCKETS]

# The two cost drivers a policy can weight per bucket. Fuel is always allocated by modelled burn.
WEIGHTED_ACTIVITIES = {
    LABOR.name: ("block_hours", "departures"),
    MAINTENANCE.name: ("block_hours", "departures"),
    STATION.name: ("departures", "pax"),
}

Setting = tuple[str, str, float | None]


@dataclass(frozen=True)
class AllocationPolicy:
    """Hourly fuel burn rates by aircraft type and activity weights by cost bucket.

    Weights are not normalized. If a bucket's weights do not sum to 1, neither do its allocated
    shares, and reconciliation reports the difference.
    """

    burn_rates: Mapping[str, float] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_settings = sorted(
            f"{bucket}.{activity}"
            for bucket, weights in self.weights.items()
            for activity in weights
            if activity not in WEIGHTED_ACTIVITIES.get(bucket, ())
        )
        if unknown_settings:
            raise PolicyError(f"unknown setting: {', '.join(unknown_settings)}")

    @property
    def fallback_burn_rate(self) -> float:
        """The burn rate for unlisted aircraft types: the lowest configured rate, or 1 if none."""
        return float(min(self.burn_rates.values(), default=1.0))

    def weight(self, bucket: str, activity: str) -> float:
        """Return the weight of an activity in a bucket, defaulting to 0."""
        return float(self.weights.get(bucket, {}).get(activity, 0.0))

    @classmethod
    def from_settings(cls, settings: Iterable[Setting]) -> "AllocationPolicy":
        """Build from ``(cost_bucket, setting, amount)`` rows.

        Null and non-finite amounts are treated as unset.
        """
        burn_rates, weights = {}, {}
        for bucket, name, amount in settings:
            is_valid = amount is not None and math.isfinite(amount)
            if bucket != FUEL.name:
                weights.setdefault(bucket, {})[name] = (
                    float(amount) if is_valid else 0.0
                )
            elif is_valid:
                burn_rates[name] = float(amount)
        return cls(burn_rates, weights)

    @classmethod
    def from_mapping(cls, config: Mapping[str, Mapping]) -> "AllocationPolicy":
        """Build from ``{"fuel": {"burn_rate_hr": {...}}, "labor": {"weights": {...}}, ...}``.

        Aircraft types are converted to strings, so numeric codes still match.
        """

        def iter_settings() -> Iterator[Setting]:
            for bucket, section in config.items():
                key = "burn_rate_hr" if bucket == FUEL.name else "weights"
                if key not in section:
                    raise PolicyError(f"section {bucket} has no {key}")
                for name, amount in (section[key] or {}).items():
                    yield bucket, str(name), (
                        None if amount in (None, "") else float(amount)
                    )

        return cls.from_settings(iter_settings())


# The standard hourly burn rates (placeholders, in kg) and activity weights.
STANDARD_POLICY = AllocationPolicy(
    burn_rates={"B737-700": 800.0, "B737-800": 880.0, "B737-8": 890.0},
    weights={
        LABOR.name: {"block_hours": 0.7, "departures": 0.3},
        MAINTENANCE.name: {"block_hours": 1.0, "departures": 0.0},
        STATION.name: {"departures": 0.5, "pax": 0.5},
    },
)
