"""Study configuration and defaults."""

from dataclasses import asdict, dataclass
from datetime import date

DAYS_PER_WINDOW_MONTH = 30
ENROLLMENT_MONTHS = tuple(range(1, 13))
CLAIM_WINDOWS = (7, 30, 60, 90)
ANY_CLAIM_WINDOWS = (30, 60, 90)
STAGE_NUMBERS = (0, 1, 2, 3)

# Parameters used only by reports. Changing them does not invalidate the stored cohorts.
REPORTING_PARAMETERS = frozenset(
    {
        "enrollment_months",
        "newborn_claim_days",
        "any_claim_days",
        "headline_stage",
        "min_delivery_gap_days",
    }
    | {
        "shared_claim_days",
        "max_episodes_per_mother",
        "max_claims_per_mother",
        "max_dobs_per_mother",
    }
)


@dataclass(frozen=True)
class StudyConfig:
    """Configurable study thresholds. All ranges are inclusive."""

    # Analysis years. Pooled statistics and person-year methods end at the last complete year.
    first_year: int = 2019
    last_year: int = 2025
    last_complete_year: int = 2024

    # Deliveries.
    episode_gap_days: int = 1
    min_maternal_age: int = 12
    max_maternal_age: int = 50
    min_delivery_gap_days: int = 270

    # Infants.
    earliest_dob: date = date(2019, 1, 1)
    earliest_enrollment_month: int = 201801
    horizon_days: int = 400
    claims_cutoff: date = date(2025, 6, 30)

    # Primary reporting windows for the infant tables.
    enrollment_months: int = 12
    newborn_claim_days: int = 30
    any_claim_days: int = 30

    # Staged method.
    days_before_dob: int = 7
    days_after_dob: int = 7
    headline_stage: int = 3

    # Mother-infant linkage. A shared claim number only matches within shared_claim_days of the delivery. An ID that
    # exceeds the episode, delivery claim or date-of-birth limit in the study period is treated as a placeholder ID.
    shared_claim_days: int = 7
    max_episodes_per_mother: int = 12
    max_claims_per_mother: int = 100
    max_dobs_per_mother: int = 10

    def __post_init__(self) -> None:
        choices = {
            "enrollment_months": ENROLLMENT_MONTHS,
            "newborn_claim_days": CLAIM_WINDOWS,
            "any_claim_days": CLAIM_WINDOWS,
            "headline_stage": STAGE_NUMBERS,
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )
        if not self.first_year <= self.last_complete_year <= self.last_year:
            raise ValueError(
                "last_complete_year must lie between first_year and last_year"
            )
        if self.min_maternal_age > self.max_maternal_age:
            raise ValueError("min_maternal_age must not exceed max_maternal_age")
        for name in ("episode_gap_days", "shared_claim_days"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if (
            min(
                self.max_episodes_per_mother,
                self.max_claims_per_mother,
                self.max_dobs_per_mother,
            )
            < 1
        ):
            raise ValueError(
                "a mother must be allowed at least one episode, claim and date of birth"
            )
        if self.horizon_days <= max(CLAIM_WINDOWS):
            raise ValueError(
                "horizon_days must be longer than the longest claim window"
            )

    @property
    def years(self) -> tuple[int, int]:
        return self.first_year, self.last_year

    @property
    def complete_years(self) -> tuple[int, int]:
        return self.first_year, self.last_complete_year

    @property
    def maternal_ages(self) -> tuple[int, int]:
        return self.min_maternal_age, self.max_maternal_age

    @property
    def enrollment_days(self) -> int:
        return self.enrollment_months * DAYS_PER_WINDOW_MONTH

    def as_text(self) -> dict[str, str]:
        """Return the parameters as strings, for methodology notes and run identifiers."""
        return {name: str(value) for name, value in asdict(self).items()}


DEFAULT_CONFIG = StudyConfig()
