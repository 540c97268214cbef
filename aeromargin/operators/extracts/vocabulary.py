"""Source column aliases for each feed's fields."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from aeromargin.errors import ArgumentError
from aeromargin.operators.conform import TRAFFIC_MEASURES
from aeromargin.policy import LABOR, MAINTENANCE, STATION

Names = tuple[str, ...]


def _default_aliases(*fields: str) -> dict[str, Names]:
    return {field: (field.upper(),) for field in fields}


_CARRIER_ALIASES = ("CARRIER", "UNIQUECARRIER", "AIRLINEID")

# Maps each feed's fields to their normalised source column names, in priority order.
# The first two fields of every feed are the year and the period (month or quarter).
FEED_FIELDS = {
    "traffic": _default_aliases(
        "year", "month", "carrier", "origin", "dest", "aircraft_type", *TRAFFIC_MEASURES
    ),
    "fuel": {
        **_default_aliases("year", "month"),
        "carrier": _CARRIER_ALIASES,
        "gallons": (
            "STDOMGALLONS",
            "SDOMGALLONS",
            "SDOMT_GALLONS",
            "TDOMTGALLONS",
            "TSGALLONS",
            "TOTALGALLONS",
        ),
        "cost": (
            "STDOMCOST",
            "SDOMCOST",
            "SDOMT_COST",
            "TDOMTCOST",
            "TSCOST",
            "TOTALCOST",
        ),
    },
    "costs": {**_default_aliases("year", "quarter"), "carrier": _CARRIER_ALIASES},
    "tickets": {
        **_default_aliases("year", "quarter", "origin", "dest"),
        "carrier": (
            "REPORTING_CARRIER",
            "RPCARRIER",
            "CARRIER",
            "UNIQUECARRIER",
            "AIRLINE_ID",
        ),
        "passengers": ("PASSENGERS", "PAX"),
        "total_fare": ("MARKET_FARE", "MKTFARE"),
        "average_fare": ("AVERAGE_FARE", "AVG_FARE", "FARE"),
    },
}
OPTIONAL_FIELDS = ("total_fare", "average_fare")

# Each cost bucket uses all of its preferred columns present in a file. If there are none, it falls
# back to every column whose name contains one of the bucket's fragments.
PREFERRED_COST_COLUMNS = {
    LABOR.name: (
        "PILOT_FLY_OPS",
        "OTH_FLT_FLY_OPS",
        "BENEFITS_FLY_OPS",
        "PILOTFLYOPS",
        "OTHFLTFLYOPS",
        "BENEFITSFLYOPS",
    ),
    MAINTENANCE.name: ("TOT_DIR_MAINT", "TOTDIRMAINT"),
    STATION.name: ("TOT_AIR_OP_EXPENSES", "TOTAIROPEXPENSES"),
}
COST_COLUMN_FRAGMENTS = {
    LABOR.name: (
        "PILOT",
        "OTH(ER)?_?FLT",
        "BENEFIT",
        "PERSONNEL",
        "WAGE",
        "PAYROLL",
        "SALAR",
    ),
    MAINTENANCE.name: ("MAINT", "REPAIR", "OVERHAUL", "AIRWORTH", "MATERIALS"),
    STATION.name: ("TOTAIROPEXPENSES", "STATION", "GROUND", "HANDLING", "TRAFFIC"),
}


@dataclass(frozen=True)
class Vocabulary:
    """Source column names to match during a load, by feed and field and by cost bucket."""

    fields: Mapping[str, Mapping[str, Names]]
    cost_columns: Mapping[str, Names]

    def with_aliases(self, aliases: Iterable[str]) -> "Vocabulary":
        """Add names written as ``feed.field=NAME``, such as ``fuel.carrier=UNIQUE_CARRIER``.

        A field tries them after its own. Names given for a bucket, as in ``costs.labor=CREW_PAY``,
        take the place of its preferred ones.
        """
        fields = {feed: dict(names) for feed, names in self.fields.items()}
        bucket_overrides: dict[str, Names] = {}
        for alias in dict.fromkeys(aliases):
            match = re.fullmatch(r"(\w+)\.(\w+)=([A-Z0-9_ ]+)", alias)
            feed, field, name = match.groups() if match else (None, None, None)
            if field in fields.get(feed, ()):
                fields[feed][field] += (name,)
            elif feed == "costs" and field in self.cost_columns:
                bucket_overrides[field] = (*bucket_overrides.get(field, ()), name)
            else:
                raise ArgumentError(
                    f"{alias!r} is not feed.field=NAME for a known field."
                )
        return Vocabulary(fields, {**self.cost_columns, **bucket_overrides})


STANDARD_VOCABULARY = Vocabulary(FEED_FIELDS, PREFERRED_COST_COLUMNS)
