"""Campaign configuration: dates, audiences and round definitions."""

from dataclasses import dataclass, replace
from datetime import date

# Default as-of date for jobs and reports.
AS_OF = date(2024, 6, 1)

# Date of the first daily run, and the hour at which every run starts.
FIRST_RUN = date(2023, 11, 1)
RUN_HOUR = 6

# A customer stays in the campaign for this many days after signing up.
CAMPAIGN_DAYS = 120

AUDIENCES = (1, 2, 3, 4, 5)

# Step numbers are multiples of this value, except for step 1 of the first round.
STEP_SPACING = 3

# Name of the worksheet that contains the offers: "hypotheses for the zero-orders chain".
OFFER_TAB = "Гипотезы для цепочки 0 заказов"


@dataclass(frozen=True)
class Round:
    """Configuration for one campaign round.

    Attributes:
        number: The ``round_no`` value for this round.
        label_row: Worksheet row containing the step labels, followed by one row per audience.
        schedule: All steps in ascending order, including those due outside the sign-up window.
        days_per_step: Step ``s`` is due ``s * days_per_step`` days after sign-up.
        oldest_days: Exclusive start of the sign-up window: midnight this many days before the run.
        newest_days: Optional exclusive end of the window: midnight this many days before the run.
        elapsed_age: Whether age is measured in full 24-hour periods up to midnight on the run date,
            rather than in calendar days.
        enrolls: Whether the round adds the previous day's sign-ups to the registry.
        by_period: Whether an age between two steps maps to the next step instead of to no step.
    """

    number: int
    label_row: int
    schedule: tuple[int, ...]
    days_per_step: int
    oldest_days: int
    newest_days: int | None = None
    elapsed_age: bool = False
    enrolls: bool = False
    by_period: bool = False

    @property
    def step_ages(self) -> list[int]:
        """The age in days at which each scheduled step is due."""
        return [step * self.days_per_step for step in self.schedule]

    @property
    def steps(self) -> tuple[int, ...]:
        """The steps reachable within the sign-up window, which the worksheet must label."""
        ages = range(self.newest_days or 0, self.oldest_days)
        return tuple(
            step for step, age in zip(self.schedule, self.step_ages) if age in ages
        )


ROUND_ONE = Round(
    number=1,
    label_row=3,
    schedule=(1, *range(STEP_SPACING, 61, STEP_SPACING)),
    days_per_step=1,
    oldest_days=61,
    enrolls=True,
)

ROUND_TWO = Round(
    number=2,
    label_row=14,
    schedule=tuple(range(STEP_SPACING, 61, STEP_SPACING)),
    days_per_step=2,
    oldest_days=CAMPAIGN_DAYS,
    newest_days=60,
    elapsed_age=True,
)

ROUNDS = (ROUND_ONE, ROUND_TWO)

ROUND_ONE_BY_PERIOD = replace(ROUND_ONE, by_period=True)
