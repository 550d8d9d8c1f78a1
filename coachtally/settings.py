"""Configuration for a reporting run."""

from dataclasses import dataclass
from datetime import date, timedelta

from coachtally.errors import SettingsError


@dataclass(frozen=True)
class Settings:
    """Parameters that can vary between runs of the same report.

    The defaults reproduce the programme's published figures. Several of its business rules are
    looser or stricter than might be expected; each can be overridden with a flag.

    Attributes:
        run_date: As-of date of the reports, interpreted as midnight at the start of the day.
        period_start: First day of the reporting period, normally 1 January.
        period_end: Exclusive end of the period, or None for no upper bound.
        trailing_days: Length of the recent window that ends at the run date.
        recent_end: Exclusive end of the recent window. If None, future meetings are included.
        coach_id: The coach whose caseload the two credit rosters list.
        meetings_target: Annual meeting target per coach.
        outcomes_target: Annual outcome target per coach.
        pull_statuses: Credit history statuses indicating that a credit report was pulled.
        pull_interval_months: Months after which a new pull is due.
        strict_filter: Count only attended meetings of real customers, for every meeting type.
        at_least_once: Count an outcome area toward the mission even if reached more than once.
        count_customers: Count customers who achieved the mission instead of their meetings.
        period_only: Compute target pacing from period totals instead of all-time totals.
        null_keys_match: Use a null-safe join on subject ID between outcome and banking rows.
        flags_as_int: Output outcome flags as 0/1 instead of booleans.
        display_headers: Publish the service and outcome tables with spreadsheet headers.
        row_labels: Prepend a row number column to the credit rosters and the meeting tables.
    """

    run_date: date
    period_start: date
    period_end: date | None = None
    trailing_days: int = 14
    recent_end: date | None = None
    coach_id: str = "K0"
    meetings_target: int = 640
    outcomes_target: int = 235
    pull_statuses: tuple[str, ...] = ("thin", "scored")
    pull_interval_months: int = 6
    strict_filter: bool = False
    at_least_once: bool = False
    count_customers: bool = False
    period_only: bool = False
    null_keys_match: bool = True
    flags_as_int: bool = False
    display_headers: bool = False
    row_labels: bool = False

    def __post_init__(self) -> None:
        if self.run_date < self.period_start:
            raise SettingsError(
                f"period start {self.period_start} lies after the run date"
            )
        if self.period_end is not None and self.period_end <= self.period_start:
            raise SettingsError(
                f"period end {self.period_end} must follow {self.period_start}"
            )
        if self.trailing_days < 1:
            raise SettingsError("trailing_days must be at least 1")

    @classmethod
    def on(cls, run_date: date | None = None, **overrides) -> "Settings":
        """Create settings for `run_date` (default: today), with the period starting 1 January."""
        run_date = run_date or date.today()
        return cls(
            run_date=run_date,
            **{"period_start": date(run_date.year, 1, 1), **overrides},
        )

    @property
    def recent_start(self) -> date:
        """First day of the recent window, which is also the date of the previous run."""
        return self.run_date - timedelta(days=self.trailing_days)


# Use a fixed run date so that calls with the default settings are reproducible.
DEFAULT_SETTINGS = Settings.on(date(2018, 10, 15))
