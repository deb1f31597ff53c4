"""Run timestamps and business rule settings for jobs."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta


@dataclass(frozen=True)
class Settings:
    """All job inputs other than tables, so that any run can be reproduced.

    Attributes:
        now: Local time of this run and its input snapshot. The default matches the sample data.
        last_run: Local time of the previous run.
        zone: Local time zone. Change timestamps in the tables are GMT.
        service_id: The service whose deactivations are reported.
        counting_rule_key: Key of the attribute indicating if a lot counts bookings optimistically.
        threshold: Percentage of booked spaces at or above which a lot is considered sold out.
        horizon_days: Number of days after today covered by the short-range reports.
        price_lookback_hours: Hours before the last run at which the price reports start.
        deactivation_lookback_hours: The equivalent lookback for the deactivation report.
        shift_price_cutoff: Convert the price cutoff to GMT. Otherwise the local time is compared
            directly with GMT change timestamps, which extends the lookback by the zone's offset.
    """

    now: datetime = datetime(2025, 3, 10, 6)
    last_run: datetime = datetime(2025, 3, 9, 15)
    zone: str = "America/Los_Angeles"
    service_id: int = 45
    counting_rule_key: int = 38
    threshold: int = 90
    horizon_days: int = 10
    price_lookback_hours: int = 12
    deactivation_lookback_hours: int = 2
    shift_price_cutoff: bool = False

    def __post_init__(self) -> None:
        if self.now.tzinfo or self.last_run.tzinfo:
            raise ValueError(
                "now and last_run are local clock times and must not carry a zone"
            )
        if self.now.microsecond:
            raise ValueError("run times are recorded to the second")
        if not 0 < self.threshold <= 100:
            raise ValueError(
                f"threshold must be a percentage above 0, not {self.threshold}"
            )
        if (
            min(
                self.horizon_days,
                self.price_lookback_hours,
                self.deactivation_lookback_hours,
            )
            < 0
        ):
            raise ValueError("the horizon and the look-backs must not be negative")

    @property
    def today(self) -> date:
        """The local date of this run."""
        return self.now.date()

    @property
    def horizon_end(self) -> date:
        """The last date that the short-range reports cover."""
        return self.today + timedelta(days=self.horizon_days)


DEFAULTS = Settings()
