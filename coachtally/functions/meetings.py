"""The programme's business rules as column expressions over the `meetings` table."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachtally.functions.flags import (
    sum_expressions,
    any_of,
    boolean_to_int,
    threshold_indicator,
)

# Status and service type values as stored in the customer database.
ATTENDED = "Attended"
NO_SHOW = "No-show"
SCHEDULED = "Scheduled"
IN_PERSON = "In-person"
LIGHT_TOUCH = "Light-touch"
SERVICE_TYPES = (IN_PERSON, "Phone Call", "Taxes", "Inquiry", "Workshop", LIGHT_TOUCH)

# Source column for each outcome area. Debt and taxes are counts; the others are flags.
AREA_COLUMNS = {
    "debt": "debt_outcomes_c",
    "credit": "credit_outcome_c",
    "banking": "banking_outcome_c",
    "assets": "assets_outcome_c",
    "taxes": "taxes_outcomes_c",
}
COUNTED_AREAS = ("debt", "taxes")
AREAS = tuple(AREA_COLUMNS)

# Achieving the mission requires both a deficit-reduction and an asset-building outcome.
DEFICIT_AREAS = ("debt", "credit")
ASSET_AREAS = ("banking", "assets", "taxes")


def attended() -> Column:
    """Check whether the meeting was attended. The result is never null."""
    return F.col("status_c").eqNullSafe(ATTENDED)


def area_indicator(area: str) -> Column:
    """Return a 0/1 indicator for an outcome area. Null counts map to 0; null flags stay null."""
    column = AREA_COLUMNS[area]
    return (
        threshold_indicator(column) if area in COUNTED_AREAS else boolean_to_int(column)
    )


def reached(area: str) -> Column:
    """Check whether the meeting has an outcome in `area`. The result is never null."""
    return area_indicator(area).eqNullSafe(1)


def reached_any(areas: Iterable[str] = AREAS) -> Column:
    """Check whether the meeting has an outcome in any of `areas`."""
    return any_of(reached(area) for area in areas)


def count_areas_reached(areas: Iterable[str] = AREAS) -> Column:
    """Count the areas in which the meeting has an outcome."""
    return sum_expressions(reached(area).cast("int") for area in areas)


def first_reached_at(areas: Iterable[str]) -> Column:
    """Return the timestamp of a group's earliest meeting with an outcome in any of `areas`."""
    return F.min(F.when(reached_any(areas), F.col("date_time_c")))


def mission_achieved_at() -> Column:
    """Aggregate to the first time a customer had both deficit and asset outcomes; null if never."""
    deficit_at = first_reached_at(DEFICIT_AREAS)
    asset_at = first_reached_at(ASSET_AREAS)
    return F.when(
        deficit_at.isNotNull() & asset_at.isNotNull(), F.greatest(deficit_at, asset_at)
    )


def type_label(service_type: str) -> str:
    """Convert a service type to a snake_case column name, such as `phone_call`."""
    return service_type.lower().replace("-", "_").replace(" ", "_")
