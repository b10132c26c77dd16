"""Data quality profiles of the jobs' intermediate tables, used to validate the cohort rules."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from claimcohorts.functions.payers import TOTAL
from claimcohorts.operators.summaries import count_values, with_empty_group, with_total
from claimcohorts.plans.cohorts import DELIVERIES, NEWBORNS
from claimcohorts.plans.infants import InfantJob
from claimcohorts.plans.staged import roll_up_person_years

DAYS_PROFILED = (-30, 60)


def value_frequencies(infant_job: InfantJob, flagged_hits: DataFrame) -> DataFrame:
    """Return value counts for the columns used by the cohort rules. Scans ``flagged_hits`` several times."""
    mothers, newborns = (
        flagged_hits.where(col("cohort") == cohort.label)
        for cohort in (DELIVERIES, NEWBORNS)
    )
    profiles = [
        count_values(infant_job.spine, "birth_year"),
        count_values(infant_job.segments, "min_age_in_seg"),
        count_values(infant_job.picks, "n_tied_at_min", "ins"),
        count_values(mothers, "age_at_dos"),
        count_values(roll_up_person_years(mothers), "baby_count"),
        count_values(
            newborns.where(col("days_from_dob").between(*DAYS_PROFILED)),
            "days_from_dob",
        ),
    ]
    return reduce(DataFrame.union, profiles)


def hits_by_flags(flagged_hits: DataFrame) -> DataFrame:
    """Count the staged method's hits and distinct persons by code type and date-of-birth flags."""
    grouped = flagged_hits.groupBy(
        "cohort", "code_type", "has_dob", "has_mult_dob", "qualifies"
    )
    return grouped.agg(
        expr("count(*) AS n_hits"), expr("count(DISTINCT pers_id) AS n_persons")
    )


def qualifying_share_by_code(flagged_hits: DataFrame) -> DataFrame:
    """Return the hit count and qualifying share per code. A low share indicates billing under the wrong person."""
    return flagged_hits.groupBy("cohort", "code_type", "code").agg(
        expr("count(*) AS n_hits"),
        expr("count(DISTINCT pers_id) AS n_persons"),
        expr("count_if(qualifies) AS n_qualifying"),
        expr("count_if(qualifies) / count(*) AS pct_qualifying"),
    )


def hits_before_birth(newborn_hits: DataFrame) -> DataFrame:
    """Count newborn-code hits dated before the infant's birth, which suggest an incorrect date of birth."""
    hits_with_total = with_empty_group(
        with_total(newborn_hits, "code_type"), "code_type", TOTAL
    )
    return hits_with_total.groupBy("code_type").agg(
        expr("count(pers_id) AS n_rows"),
        expr("count(DISTINCT pers_id) AS n_persons"),
        expr("count_if(days_from_dob < 0) AS n_pre_dob"),
    )
