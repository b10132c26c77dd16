"""Payer groups and mappings used in study reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, bool_or, coalesce, col, lit, when

MEDICAID = "Medicaid"
COMMERCIAL = "Commercial"
OTHER = "Other"
NOT_ENROLLED = "Not Enrolled"
TOTAL = "Total"

# Payer sort order for published tables, and the subset reported in the infant tables.
PAYER_ORDER = (MEDICAID, COMMERCIAL, OTHER, NOT_ENROLLED, TOTAL)
REPORTED_PAYERS = (MEDICAID, COMMERCIAL, TOTAL)
# Payer precedence when a person has multiple plans in the same month.
MONTH_PAYER_PRIORITY = (COMMERCIAL, MEDICAID, OTHER)

# Plan names in the enrollment tables, and insurer flags in the submitter table.
MEDICAID_PLANS = ("Medicaid",)
COMMERCIAL_PLANS = ("Commercial", "Com-Ers", "Com-ErsTrs", "Com-Trs")
MEDICAID_FLAG = "MD"
COMMERCIAL_FLAG = "C"


def map_plan_to_payer(plan_col: str) -> Column:
    """Map a plan name to its payer group by exact match. A null plan maps to Not Enrolled."""
    plan_name = col(plan_col)
    return (
        when(plan_name.isNull(), NOT_ENROLLED)
        .when(plan_name.isin(*MEDICAID_PLANS), MEDICAID)
        .when(plan_name.isin(*COMMERCIAL_PLANS), COMMERCIAL)
        .otherwise(OTHER)
    )


def aggregate_monthly_payer(plan_col: str) -> Column:
    """Aggregate a person-month's plans to the highest-priority payer group, or null if there are no plans."""
    return coalesce(
        *(
            when(bool_or(map_plan_to_payer(plan_col) == payer), payer)
            for payer in MONTH_PAYER_PRIORITY
        )
    )


def map_submitter_to_payer(medicaid_flag_col: str, commercial_flag_col: str) -> Column:
    """Map an insurer's flags to its payer group. Medicaid takes precedence if both flags are set."""
    return (
        when(col(medicaid_flag_col) == MEDICAID_FLAG, MEDICAID)
        .when(col(commercial_flag_col) == COMMERCIAL_FLAG, COMMERCIAL)
        .otherwise(OTHER)
    )


def map_not_enrolled_to_other(payer_col: str) -> Column:
    """Map Not Enrolled to Other, because published birth statistics have no unenrolled category."""
    return when(col(payer_col) == NOT_ENROLLED, OTHER).otherwise(col(payer_col))


def category_rank(label_col: str, categories: Sequence[str]) -> Column:
    """Return a label's 1-based position in ``categories``, for use as a custom sort key."""
    return array_position(lit(list(categories)), col(label_col))
