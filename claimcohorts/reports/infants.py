"""Infant enrollment rates, and claim rates shortly after birth for infants enrolled within the window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    row_number,
)

from claimcohorts.config import (
    ANY_CLAIM_WINDOWS,
    CLAIM_WINDOWS,
    DEFAULT_CONFIG,
    StudyConfig,
)
from claimcohorts.functions.numbers import format_count, format_percent
from claimcohorts.functions.payers import REPORTED_PAYERS, category_rank
from claimcohorts.operators.funnels import Threshold, sweep_thresholds
from claimcohorts.operators.summaries import (
    period_label,
    share_of_group,
    with_empty_group,
    with_pooled_period,
    with_total,
)

DAYS_IN_YEAR = 365
TIMING_MEASURES = (
    "days_to_enroll",
    "days_to_first_nb_claim",
    "days_to_first_any_claim",
)
PERCENTILES = (25, 50, 75, 90, 99)

EVIDENCE_OVERLAP = """
    SELECT birth_year AS year, ins,
           IDENTIFIER(:newborn_flag) = 1 AS has_newborn_claim, IDENTIFIER(:any_flag) = 1 AS has_any_claim,
           count(*) AS n_infants
    FROM {infants}
    WHERE days_to_enroll <= :enrollment_days AND birth_year BETWEEN :first_year AND :last_year
    GROUP BY ALL
"""


def is_enrolled(config: StudyConfig) -> Column:
    """Return a predicate for infants whose nearest coverage is within the enrollment window of their birth."""
    return col("days_to_enroll") <= config.enrollment_days


def filter_birth_years(infants: DataFrame, years: tuple[int, int]) -> DataFrame:
    return infants.where(col("birth_year").between(*years))


def cohort_summary(
    infants: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the in-window enrollment rate and enrolled infants' early claim rates, per birth year and pooled."""
    periods = with_pooled_period(
        filter_birth_years(infants, config.years), "birth_year", config.complete_years
    )
    periods = with_empty_group(
        periods, "birth_year", period_label(config.complete_years)
    )
    counts = (
        periods.withColumn("enrolled", is_enrolled(config))
        .groupBy("birth_year")
        .agg(
            expr("count(pers_id) AS n_spine"),
            expr("count_if(enrolled) AS n_enrolled_in_window"),
            expr(
                f"count_if(enrolled AND nb_claim_{config.newborn_claim_days}d = 1) AS n_nb_claim"
            ),
            expr(
                f"count_if(enrolled AND any_claim_{config.any_claim_days}d = 1) AS n_any_claim"
            ),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_enrolled_in_window, n_spine) AS pct_enrolled",
        *map(_rate, ("nb_claim", "any_claim")),
    )


def waterfall(infants: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count the infants remaining after each inclusion criterion, per birth year."""
    is_enrolled_with_claim = is_enrolled(config) & (
        col("days_to_first_nb_claim") <= config.newborn_claim_days
    )
    counts = (
        filter_birth_years(infants, config.years)
        .groupBy("birth_year")
        .agg(
            count("*").alias("n_spine"),
            count("days_to_enroll").alias("n_ever_enrolled"),
            count_if(is_enrolled(config)).alias("n_enrolled_in_window"),
            count_if(is_enrolled_with_claim).alias("n_with_nb_claim"),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_enrolled_in_window, n_spine) AS pct_enrolled",
        "try_divide(n_with_nb_claim, n_enrolled_in_window) AS pct_claim",
    )


def claim_windows(
    infants: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count enrolled infants with a newborn-code claim or any claim in each window, by year and payer."""
    flags = {
        "nb_claim": f"nb_claim_{config.newborn_claim_days}d",
        "nb_claim_30d": "nb_claim_30d",
        **{f"any_{window}d": f"any_claim_{window}d" for window in ANY_CLAIM_WINDOWS},
    }
    enrolled = filter_birth_years(infants, config.years).where(is_enrolled(config))
    counts = (
        with_total(enrolled)
        .groupBy(expr("birth_year AS year"), "ins")
        .agg(
            expr("count(*) AS n_enrolled_in_window"),
            *(expr(f"sum({flag}) AS n_{name}") for name, flag in flags.items()),
        )
    )
    return counts.selectExpr("*", *map(_rate, flags))


def counts_for_display(window_counts: DataFrame) -> DataFrame:
    """Format the headline columns of `claim_windows` as text for the reported payers, numbered in display order."""
    display_window = Window.orderBy("year", category_rank("ins", REPORTED_PAYERS))
    return window_counts.where(col("ins").isin(*REPORTED_PAYERS)).select(
        row_number().over(display_window).alias("row_no"),
        "year",
        "ins",
        format_count("n_enrolled_in_window").alias("n_enrolled_in_window"),
        format_count("n_nb_claim").alias("n_nb_claim"),
        format_percent("n_nb_claim", "n_enrolled_in_window").alias("pct_nb_claim"),
    )


def newborn_window_counts(
    infants: DataFrame, enrolled_within_days: int = DAYS_IN_YEAR
) -> DataFrame:
    """Count enrolled infants with a newborn-code claim in each window, by birth year and payer."""
    return (
        infants.where(col("days_to_enroll") <= enrolled_within_days)
        .groupBy("birth_year", "ins")
        .agg(
            expr("count(*) AS n_infants"),
            *(expr(f"sum(nb_claim_{n}d) AS n_nb_{n}d") for n in CLAIM_WINDOWS),
        )
    )


def pooled_any_claim(
    infants: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the any-claim rate per window and reported payer, from counts pooled over complete years."""
    enrolled = filter_birth_years(infants, config.complete_years).where(
        is_enrolled(config)
    )
    reported = with_total(enrolled).where(col("ins").isin(*REPORTED_PAYERS))
    counts = sweep_thresholds(
        reported,
        ["ins"],
        n=Threshold("window_days", "days_to_first_any_claim", ANY_CLAIM_WINDOWS),
    )
    return counts.selectExpr(
        "ins", "window_days", "n_all AS n_enrolled_in_window", "n", "n / n_all AS pct"
    )


def evidence_overlap(
    infants: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cross-tabulate enrolled infants by their newborn-code claim and any-claim flags in the headline windows.

    Infants with only the any-claim flag reveal gaps in the newborn code list. Those with only the newborn
    flag have diagnoses whose claim lines are missing.
    """
    parameters = {
        "newborn_flag": f"nb_claim_{config.newborn_claim_days}d",
        "any_flag": f"any_claim_{config.any_claim_days}d",
        "enrollment_days": config.enrollment_days,
        "first_year": config.first_year,
        "last_year": config.last_year,
    }
    counts = infants.sparkSession.sql(
        EVIDENCE_OVERLAP, parameters, infants=with_total(infants)
    )
    return counts.withColumn("pct", share_of_group("n_infants", "year", "ins"))


def timing_quantiles(
    infants: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute approximate percentiles of days to enrollment and first claims by payer, using mergeable sketches."""
    timings = filter_birth_years(infants, config.complete_years).unpivot(
        "ins", list(TIMING_MEASURES), "measure", "days"
    )
    quantiles = (
        with_total(timings.where("days IS NOT NULL"))
        .groupBy("measure", "ins")
        .agg(
            count("*").alias("n"),
            percentile_approx("days", [p / 100 for p in PERCENTILES]).alias("days"),
        )
        .withColumn("percentile", lit(list(PERCENTILES)))
    )
    exploded = quantiles.select(
        "measure", "ins", "n", inline(arrays_zip("percentile", "days"))
    )
    return exploded.select("measure", "ins", "percentile", "n", "days")


def _rate(measure: str) -> str:
    return f"try_divide(n_{measure}, n_enrolled_in_window) AS pct_{measure}"
