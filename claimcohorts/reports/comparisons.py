"""Comparisons of claims-based counts with published births, and the effect of each staged-method filter."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.functions.payers import NOT_ENROLLED, TOTAL
from claimcohorts.operators.funnels import with_stage_effects
from claimcohorts.operators.summaries import sum_by_published_payer, sum_where
from claimcohorts.plans.benchmark import compare_to_benchmark
from claimcohorts.plans.cohorts import DELIVERIES, NEWBORNS
from claimcohorts.reports.headline import stack_counts

# Maps each compared measure to its source cohort and column.
MEASURES = {
    "mothers": (DELIVERIES, "n_persons"),
    "babies": (DELIVERIES, "n_babies"),
    "newborns": (NEWBORNS, "n_persons"),
}


def vital_comparison(
    delivery_counts: DataFrame,
    infant_windows: DataFrame,
    births: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compare babies delivered and infants with a newborn-code claim to published births (the main result)."""
    return compare_to_benchmark(
        stack_counts(delivery_counts, infant_windows, config), births
    )


def headline_stage(
    stage_counts: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    return stage_counts.where(col("stage_num") == config.headline_stage)


def select_headline_stage(
    stage_counts: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the headline-stage counts, raising ``ValueError`` unless deliveries have exactly one stage label.

    No label means the filters removed every person; multiple labels mean tables from different runs were mixed.
    Validation triggers an action on ``stage_counts``, so pass a materialized table.
    """
    headline = headline_stage(stage_counts, config)
    deliveries = headline.where(col("cohort") == DELIVERIES.label)
    labels = [row.stage for row in deliveries.select("stage").distinct().take(2)]
    if len(labels) != 1:
        raise ValueError(
            f"delivery stage {config.headline_stage} must have exactly one label, found {labels}"
        )
    return headline


def compare_measures(cohort_counts: DataFrame, births: DataFrame) -> DataFrame:
    """Compare mother, baby and newborn counts from one stage, or from the simple method, to published births."""
    measures = (
        when(col("cohort") == cohort.label, col(n)).alias(name)
        for name, (cohort, n) in MEASURES.items()
    )
    long_df = cohort_counts.select("year", "ins", *measures).unpivot(
        ["year", "ins"], None, "measure", "n"
    )
    return compare_to_benchmark(
        sum_by_published_payer(
            long_df.where("n IS NOT NULL"), ["measure", "year"], ["n"]
        ),
        births,
    )


def pivot_measure_totals(comparison: DataFrame) -> DataFrame:
    """Pivot the Total rows of `compare_measures` to one row per year, dropping years with no mother count."""
    pivot_exprs = (
        expr(f"max(if(measure = '{measure}', {column}, NULL)) AS {column}_{measure}")
        for measure in MEASURES
        for column in ("n", "diff", "pct_diff")
    )
    return (
        comparison.where(col("ins") == TOTAL)
        .groupBy("year", "vital_n")
        .agg(*pivot_exprs)
        .where("n_mothers IS NOT NULL")
    )


def stage_effects(stage_counts: DataFrame) -> DataFrame:
    """Compute the change in persons, babies and claims at each filter stage. Decreases are negative."""
    measures = ["n_persons", "n_babies", "n_babies_asis", "n_claims", "n_code_hits"]
    payer_counts = sum_by_published_payer(
        stage_counts, ["cohort", "year", "stage_num", "stage"], measures
    )
    projected = payer_counts.select(
        "cohort", "year", "ins", "stage_num", "stage", *measures
    )
    return with_stage_effects(
        projected, ["cohort", "year", "ins"], ["n_persons", "n_babies", "n_claims"]
    )


def claims_by_stage(effects: DataFrame) -> DataFrame:
    """Return claim counts and claims per person at each stage across all payers, from `stage_effects` output."""
    return effects.where(col("ins") == TOTAL).selectExpr(
        *("cohort", "year", "stage_num", "stage"),
        *(
            "n_claims",
            "n_claims_drop",
            "n_claims_pct_of_base",
            "n_code_hits",
            "n_persons",
        ),
        "try_divide(n_claims, n_persons) AS claims_per_person",
    )


def compare_stages_to_births(effects: DataFrame, births: DataFrame) -> DataFrame:
    """Compare each stage's baby and newborn counts to published births."""
    birth_count = when(col("cohort") == DELIVERIES.label, col("n_babies")).otherwise(
        col("n_persons")
    )
    return compare_to_benchmark(
        effects.select(
            "cohort", "stage_num", "stage", "year", "ins", birth_count.alias("n")
        ),
        births,
    )


def unenrolled_by_stage(stage_counts: DataFrame) -> DataFrame:
    """Compute the share of unenrolled persons at each stage. The other reports group them under Other."""
    is_unenrolled = col("ins") == NOT_ENROLLED
    n_persons = F.sum("n_persons")
    n_not_enrolled = sum_where("n_persons", is_unenrolled)
    return stage_counts.groupBy("cohort", "year", "stage_num", "stage").agg(
        n_persons.alias("n_persons"),
        n_not_enrolled.alias("n_not_enrolled"),
        try_divide(n_not_enrolled, n_persons).alias("pct_not_enrolled"),
        F.sum("n_claims").alias("n_claims"),
        sum_where("n_claims", is_unenrolled).alias("n_claims_not_enrolled"),
    )


def dob_status_shares(dob_split: DataFrame) -> DataFrame:
    """Aggregate counts by date-of-birth status and published payer, with each row's share of the yearly total."""
    measures = ["n_persons", "n_persons_ok", "n_babies", "n_claims", "n_claims_ok"]
    year_total = sum_where("n_persons", col("ins") == TOTAL).over(
        Window.partitionBy("cohort", "year")
    )
    return sum_by_published_payer(
        dob_split, ["cohort", "year", "dob_status"], measures
    ).select(
        "cohort",
        "year",
        "ins",
        "dob_status",
        *measures,
        try_divide("n_persons", year_total).alias("pct_of_year"),
    )
