"""The staged method: count person-years with code hits after each of three date-of-birth filters.

A hit ``qualifies`` if it occurs at childbearing age (deliveries) or near the date of birth (newborns). A
claim qualifies if any of its hits does. Columns ending in ``_ok`` cover qualifying claims only.
"""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, get, lit, when

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.functions.dates import age_years
from claimcohorts.functions.payers import NOT_ENROLLED, map_plan_to_payer
from claimcohorts.operators.funnels import explode_stages_reached
from claimcohorts.operators.joins import HeavyKeys, lookup_join
from claimcohorts.operators.sizes import estimated_bytes, fits_broadcast
from claimcohorts.plans.cohorts import (
    HIT_BABY_COUNT_SQL,
    DELIVERIES,
    NEWBORNS,
    CohortJob,
)
from claimcohorts.plans.job import Run, table
from claimcohorts.plans.persons import collapse_dob
from claimcohorts.sources.buckets import Buckets
from claimcohorts.sources.tables import CLAIM_TABLES, CODED_CLAIMS

STAGE_FILTERS = ("has_dob", "n_claims_ok > 0", "NOT has_mult_dob")
QUALIFYING_STAGE = 2
# Approximate number of claim lines per code hit; used only to choose the bucket count.
LINES_PER_HIT = 10


def flag_hits(
    hits: DataFrame,
    dob: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
    skewed_keys: HeavyKeys | None = None,
) -> DataFrame:
    """Add the person's date-of-birth flags to each hit. ``qualifies`` is null for a hit with a DOB but no service date."""
    hits_with_age = lookup_join(
        hits, collapse_dob(dob), ["pers_id"], "left", skewed_keys, costly=True
    ).withColumns(
        {
            "has_dob": expr("dob_derv IS NOT NULL"),
            "has_mult_dob": expr("mult_dob <=> 1"),
            "age_at_dos": age_years("dos", "dob_derv"),
            "days_from_dob": expr("datediff(dos, dob_derv)"),
        }
    )
    in_range = _by_cohort(
        deliveries=col("age_at_dos").between(*config.maternal_ages),
        newborns=col("days_from_dob").between(
            -config.days_before_dob, config.days_after_dob
        ),
    )
    return hits_with_age.withColumn("qualifies", col("has_dob") & in_range)


def roll_up_person_years(flagged_hits: DataFrame) -> DataFrame:
    """Aggregate hits to claims, then claims to person-years. Null IDs and years form their own groups."""
    group_cols = ("cohort", "year", "pers_id", "dob_derv", "has_dob", "has_mult_dob")
    claim_aggs = (
        HIT_BABY_COUNT_SQL,
        "bool_or(qualifies) AS qualifies",
        "max(age_at_dos) AS age_at_dos",
        "min(days_from_dob) AS days_from_dob",
        "min(dos) AS dos",
        "count(*) AS n_hits",
    )
    person_year_aggs = (
        "max(baby_count) AS baby_count",
        "max(if(qualifies, baby_count, NULL)) AS baby_count_ok",
        "bool_or(qualifies) AS any_claim_ok",
        "min(age_at_dos) AS min_age_at_dos",
        "max(age_at_dos) AS max_age_at_dos",
        "min(days_from_dob) AS min_days_from_dob",
        "max(days_from_dob) AS max_days_from_dob",
        "count(*) AS n_claims",
        "count_if(qualifies) AS n_claims_ok",
        "sum(n_hits) AS n_code_hits",
        "sum(if(qualifies, n_hits, 0)) AS n_code_hits_ok",
        "min(dos) AS first_dos",
        "max(dos) AS last_dos",
    )
    claims = flagged_hits.groupBy(*group_cols, "clm_id").agg(*map(expr, claim_aggs))
    return claims.groupBy(*group_cols).agg(*map(expr, person_year_aggs))


def attach_payers(
    person_years: DataFrame, enrollment: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join person-years in the complete years to enrollment, returning one row per person-year and distinct payer."""
    enrolled = enrollment.where(col("yr").between(*config.complete_years))
    payers = enrolled.select(
        expr("pers_id AS member"), "yr", map_plan_to_payer("prim_med_plan").alias("ins")
    ).distinct()
    in_range = person_years.where(col("year").between(*config.complete_years))
    # Compare years by subtraction so the year is not a join key, which avoids shuffling person-years bucketed by person.
    joined = in_range.join(payers, expr("pers_id = member AND year - yr = 0"), "left")
    return joined.select(*person_years.columns, "ins").fillna({"ins": NOT_ENROLLED})


def count_stages(
    person_year_payers: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the counts remaining at each cumulative stage. From the qualifying stage on, only qualifying claims count."""

    def sum_for_stage(column: str) -> Column:
        return expr(f"sum(if(stage_num < {QUALIFYING_STAGE}, {column}, {column}_ok))")

    stage_rows = explode_stages_reached(
        person_year_payers, [expr(condition) for condition in STAGE_FILTERS]
    )
    return stage_rows.groupBy("cohort", "year", "ins", "stage_num").agg(
        _stage_label(config).alias("stage"),
        expr("count(pers_id) AS n_persons"),
        sum_for_stage("baby_count").alias("n_babies"),
        expr("sum(baby_count) AS n_babies_asis"),
        sum_for_stage("n_claims").alias("n_claims"),
        sum_for_stage("n_code_hits").alias("n_code_hits"),
    )


def split_by_dob_status(person_year_payers: DataFrame) -> DataFrame:
    """Count unfiltered person-years separately for each date-of-birth status: missing, multiple or single."""
    status = "CASE WHEN NOT has_dob THEN 'No DOB' WHEN has_mult_dob THEN 'Multiple DOB' ELSE 'Single DOB' END"
    return person_year_payers.groupBy(
        "cohort", "year", "ins", expr(f"{status} AS dob_status")
    ).agg(
        expr("count(pers_id) AS n_persons"),
        expr("count(if(n_claims_ok > 0, pers_id, NULL)) AS n_persons_ok"),
        expr("sum(baby_count) AS n_babies"),
        expr("sum(n_claims) AS n_claims"),
        expr("sum(n_claims_ok) AS n_claims_ok"),
    )


def _by_cohort(deliveries: Column, newborns: Column) -> Column:
    return when(col("cohort") == DELIVERIES.label, deliveries).otherwise(newborns)


def _stage_label(config: StudyConfig) -> Column:
    before = config.days_before_dob
    after = config.days_after_dob
    window_text = (
        f"within {after} days of"
        if before == after
        else f"from {before} days before to {after} days after"
    )
    qualifying_label = _by_cohort(
        deliveries=lit(
            f"2. + claim with age {config.min_maternal_age}-{config.max_maternal_age} at DOS"
        ),
        newborns=lit(f"2. + claim {window_text} DOB"),
    )
    labels = [
        lit("0. All matched claims"),
        lit("1. + DOB present"),
        qualifying_label,
        lit("3. + single DOB only"),
    ]
    return get(array(*labels), "stage_num")


class StagedJob(CohortJob):
    """Run the staged method for both cohorts together."""

    name = "staged"
    reads = (*CODED_CLAIMS, "dob", "agg_yr_plan")
    stores = {
        "hits": "flagged_hits",
        "person_years": "person_years",
        "person_year_payers": "person_year_payers",
        "dob_split": "dob_status_split",
    }

    def layout(self, attribute: str) -> Buckets | None:
        if attribute not in ("hits", "person_years", "person_year_payers"):
            return None
        n_bytes = estimated_bytes(self.sources["medical_adj"]) // LINES_PER_HIT
        bucket_spec = Buckets.for_size("pers_id", n_bytes)
        return (
            replace(bucket_spec, spread_by="clm_id")
            if attribute == "hits"
            else replace(bucket_spec, in_place=True)
        )

    @table
    def hits(self) -> DataFrame:
        skewed_keys = self.sources.heavy_ids(*CLAIM_TABLES)
        return flag_hits(
            self.find_hits(), self.sources["dob"], self.config, skewed_keys
        )

    @table
    def person_years(self) -> DataFrame:
        """Hits aggregated to person-years. Stored hits are aggregated within buckets; only skewed keys are shuffled."""
        if not (hits_table := self.stored("hits")):
            return roll_up_person_years(self.hits)
        skewed_ids = (
            ()
            if fits_broadcast(self.hits)
            else self.sources.heavy_persons(*CLAIM_TABLES)
        )
        non_skewed, skewed = map(
            roll_up_person_years, hits_table.read_apart(skewed_ids)
        )
        return non_skewed.union(skewed)

    @table
    def person_year_payers(self) -> DataFrame:
        person_years_table = self.stored("person_years")
        person_years = (
            person_years_table.read_bucketed()
            if person_years_table
            else self.person_years
        )
        return attach_payers(person_years, self.sources["agg_yr_plan"], self.config)

    @table
    def dob_split(self) -> DataFrame:
        return split_by_dob_status(self.person_year_payers)

    @cached_property
    def stage_counts(self) -> DataFrame:
        return count_stages(self.person_year_payers, self.config)


class StagedDeliveryJob(StagedJob):
    """Count the mothers, babies and claims remaining after each filter, by year and payer."""

    name = "staged_deliveries"
    cohorts = (DELIVERIES,)
    stores = {**StagedJob.stores, "counts": "delivery_stage_counts"}

    @table
    def counts(self) -> DataFrame:
        measures = (
            "n_persons AS n_mothers",
            "n_babies",
            "n_babies_asis",
            "n_claims",
            "n_code_hits",
        )
        return self.stage_counts.selectExpr(
            "stage_num", "stage", "year", "ins", *measures
        )


class StagedNewbornJob(StagedJob):
    """Count the newborns and claims remaining after each filter, by year and payer."""

    name = "staged_newborns"
    cohorts = (NEWBORNS,)
    stores = {**StagedJob.stores, "counts": "newborn_stage_counts"}

    @table
    def counts(self) -> DataFrame:
        measures = ("n_persons AS n_newborns", "n_claims", "n_code_hits")
        return self.stage_counts.selectExpr(
            "stage_num", "stage", "year", "ins", *measures
        )


def get_staged_person_years(run: Run) -> DataFrame:
    """Return both cohorts' person-years with payer, from stored job outputs or else a single pass over the claims."""
    if run.output_dir is None:
        return run.job(StagedJob).person_year_payers
    return run.job(StagedDeliveryJob).person_year_payers.union(
        run.job(StagedNewbornJob).person_year_payers
    )
