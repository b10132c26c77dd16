"""Sensitivity of delivery counts to alternative rules: merge gaps, washout, exclusions, payers and methods."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, explode, expr, isnotnull, lit, year

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.functions.dates import to_yrmon
from claimcohorts.functions.payers import NOT_ENROLLED, aggregate_monthly_payer
from claimcohorts.operators.codes import (
    MULTIPLE_BIRTH_LIST,
    STILLBIRTH_LIST,
    match_claims,
    select_entries,
)
from claimcohorts.operators.joins import selective_join
from claimcohorts.operators.summaries import share_of_group, union_with_labels
from claimcohorts.operators.timelines import days_since_previous, number_washout_periods
from claimcohorts.plans.deliveries import (
    BABY_COUNT,
    CLAIM,
    DELIVERY_DATE,
    EPISODE,
    episode_rule,
)
from claimcohorts.plans.staged import STAGE_FILTERS
from claimcohorts.sources.scratch import materialize

GAPS_TRIED = (0, 1, 3, 7, 14, 30)
EXCLUSION_FLAGS = {"is_multiple": MULTIPLE_BIRTH_LIST, "is_stillbirth": STILLBIRTH_LIST}
PERSON_MONTH = ["pers_id", "yrmon"]


def gap_sensitivity(
    qualified_hits: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
    gaps: Sequence[int] = GAPS_TRIED,
) -> DataFrame:
    """Count episodes, mothers, babies and implausibly close deliveries per year for each merge gap.

    All gaps are evaluated together by adding the gap as a grouping key. Valid spans with the same
    start date share an episode under every gap, so they are pre-aggregated before the explode.
    """
    is_valid = expr("(dos_thru >= dos_from) <=> true")
    span_aggs = (
        "max(dos_thru) AS dos_thru",
        "min(line_dos_from) AS line_dos_from",
        BABY_COUNT,
    )
    valid_spans = (
        qualified_hits.where(is_valid)
        .groupBy("pers_id", "dos_from")
        .agg(*map(expr, span_aggs))
    )
    rule = replace(episode_rule(config), keys=["gap_days", "pers_id"], gap="gap_days")
    invalid_spans = qualified_hits.where(~is_valid).select(
        "pers_id", rule.start, rule.end, *rule.ties
    )
    spans = materialize(
        invalid_spans.unionByName(valid_spans, allowMissingColumns=True), "spans"
    )

    labelled = rule.label(spans.withColumn("gap_days", explode(lit(list(gaps)))))
    episodes = labelled.groupBy("gap_days", *EPISODE).agg(
        expr(DELIVERY_DATE), expr(BABY_COUNT)
    )
    delivery_days = days_since_previous(
        episodes.where(year("delivery_dt").between(*config.years)),
        rule.keys,
        "delivery_dt",
        expr("count(*) AS n_episodes"),
        expr("sum(baby_count) AS n_babies"),
    )
    return delivery_days.groupBy("gap_days", year("delivery_dt").alias("year")).agg(
        expr("sum(n_episodes) AS n_episodes"),
        expr("count(DISTINCT pers_id) AS n_mothers"),
        expr("sum(n_babies) AS n_babies"),
        expr(
            f"sum(n_episodes - 1) + count_if(days_since < {config.min_delivery_gap_days:d}) AS n_too_close"
        ),
    )


def washout_deliveries(
    summaries: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merge episodes that are too close to be separate pregnancies, returning one row per delivery."""
    measures = (expr("count(*) AS n_episodes"), expr("max(baby_count) AS baby_count"))
    delivery_days = number_washout_periods(
        summaries, "pers_id", "delivery_dt", config.min_delivery_gap_days, *measures
    )
    return delivery_days.groupBy("pers_id", expr("period_no AS delivery_no")).agg(
        expr("min(delivery_dt) AS delivery_dt"),
        expr("max(delivery_dt) AS last_episode_dt"),
        expr("sum(n_episodes) AS n_episodes"),
        expr("max(baby_count) AS baby_count"),
    )


def exclusion_flags(
    labelled_hits: DataFrame,
    diagnoses: DataFrame,
    claim_lines: DataFrame,
    codelists: DataFrame,
) -> DataFrame:
    """Return every episode, flagged if any code billed on its claims is on an exclusion list."""
    multiple_birth_codes, stillbirth_codes = (
        select_entries(codelists, tab) for tab in EXCLUSION_FLAGS.values()
    )
    flagged_claims = (
        match_claims(
            diagnoses,
            claim_lines,
            multiple_birth_codes.union(stillbirth_codes),
            trim=True,
        )
        .groupBy(*CLAIM)
        .agg(
            *(
                bool_or(col("tab") == tab).alias(flag)
                for flag, tab in EXCLUSION_FLAGS.items()
            )
        )
    )
    episode_claims = labelled_hits.groupBy(*CLAIM, "episode_id").agg(
        *map(
            expr,
            [
                "min(line_dos_from) AS line_dos_from",
                "min(dos_from) AS dos_from",
                BABY_COUNT,
            ],
        )
    )
    flag_aggs = (f"bool_or({flag} <=> true) AS {flag}" for flag in EXCLUSION_FLAGS)
    joined = episode_claims.join(flagged_claims, CLAIM, "left")
    return joined.groupBy(*EPISODE).agg(
        *map(expr, [DELIVERY_DATE, BABY_COUNT, *flag_aggs])
    )


def payer_in_delivery_month(
    episodes: DataFrame,
    monthly_enrollment: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Cross-tabulate episodes by delivery-year payer and delivery-month payer."""
    grouped = episodes.groupBy(
        *EPISODE, expr("delivery_year AS year"), to_yrmon("delivery_dt").alias("yrmon")
    )
    yearly_payers = materialize(grouped.agg(expr("max(ins) AS ins_year")), "episodes")
    in_period = col("yrmon").between(
        config.first_year * 100 + 1, config.last_year * 100 + 12
    )
    plans = monthly_enrollment.where(in_period & isnotnull("prim_med_plan")).select(
        *PERSON_MONTH, "prim_med_plan"
    )
    monthly_payers = (
        selective_join(
            plans,
            yearly_payers.select(*PERSON_MONTH).distinct(),
            PERSON_MONTH,
            "left_semi",
        )
        .groupBy(*PERSON_MONTH)
        .agg(aggregate_monthly_payer("prim_med_plan").alias("ins_month"))
    )
    joined = yearly_payers.join(monthly_payers, PERSON_MONTH, "left").fillna(
        {"ins_month": NOT_ENROLLED}
    )
    counts = joined.groupBy("year", "ins_year", "ins_month").agg(
        expr("count(*) AS n_episodes")
    )
    return counts.withColumn("pct", share_of_group("n_episodes", "year", "ins_year"))


def method_agreement(
    simple_person_years: DataFrame,
    staged_person_years: DataFrame,
    episodes: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Count the persons identified by each combination of the three delivery methods, per complete year."""
    persons_by_method = {
        "in_simple": simple_person_years.select("pers_id", "year"),
        "in_staged": staged_person_years.where(" AND ".join(STAGE_FILTERS)).select(
            "pers_id", "year"
        ),
        "in_episodes": episodes.selectExpr("pers_id", "delivery_year AS year"),
    }
    persons = (
        union_with_labels(persons_by_method, "method")
        .where(isnotnull("pers_id") & col("year").between(*config.complete_years))
        .groupBy("pers_id", "year")
        .agg(
            *(
                bool_or(col("method") == method).alias(method)
                for method in persons_by_method
            )
        )
    )
    counts = persons.groupBy("year", *persons_by_method).agg(
        expr("count(*) AS n_persons")
    )
    return counts.withColumn("pct_of_year", share_of_group("n_persons", "year"))
