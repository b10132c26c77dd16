"""Continuous enrollment around an index date: coverage duration, payer transitions and subsequent coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, last, lead, struct

from claimcohorts.functions.dates import is_valid_yrmon, month_index, yrmon_index
from claimcohorts.functions.payers import NOT_ENROLLED, aggregate_monthly_payer
from claimcohorts.operators.joins import lookup_join
from claimcohorts.operators.timelines import mark_month_runs
from claimcohorts.sources.person_tables import PersonTable
from claimcohorts.sources.scratch import materialize

PERSON_MONTH = ["pers_id", "month"]


def with_event_coverage(
    events: DataFrame, date_col: str, enrollment: PersonTable
) -> DataFrame:
    """Add the payer ``ins`` for each event's month and, if covered, its `compute_monthly_continuity` metrics.

    Only enrollment for persons with an event is shuffled, and it is aggregated to one row per person-month.
    """
    events = materialize(events, "events")
    (last_month,) = covered(enrollment.rows).agg(F.max("month")).first()
    plans = enrollment.pick(
        events.select("pers_id").distinct(), ["pers_id"], "left_semi", covered
    )
    event_months = events.withColumn("month", month_index(date_col))
    continuity = compute_monthly_continuity(plans, last_month).join(
        event_months.select(*PERSON_MONTH).distinct(), PERSON_MONTH, "left_semi"
    )
    enriched = lookup_join(
        event_months, materialize(continuity, "months"), PERSON_MONTH, "left"
    )
    return enriched.select(*events.columns, *continuity.columns[2:]).fillna(
        {"ins": NOT_ENROLLED}
    )


def covered(enrollment: DataFrame) -> DataFrame:
    """Return enrollment rows with a non-null plan and a valid ``month``, across all years."""
    valid_enrollment = enrollment.where(
        isnotnull("prim_med_plan") & is_valid_yrmon("yrmon")
    )
    return valid_enrollment.select(
        "pers_id", yrmon_index("yrmon").alias("month"), "prim_med_plan"
    )


def compute_monthly_continuity(plans: DataFrame, last_month: int | None) -> DataFrame:
    """Return the payer ``ins`` and continuity metrics for each covered person-month.

    A spell is a run of consecutive covered months. ``months_before`` and ``months_after`` count the spell's
    other months, and it is ``censored`` if it reaches the data's ``last_month``. ``months_same_payer``
    counts the following consecutive months with the same payer. ``next_ins`` is the payer of the first covered
    month after those, if any, and ``gap_months`` counts the uncovered months in between.
    """
    person_window = Window.partitionBy("pers_id").orderBy("month")
    month = col("month")
    months = mark_month_runs(
        plans,
        ["pers_id"],
        "month",
        aggregate_monthly_payer("prim_med_plan").alias("ins"),
    )
    next_coverage = lead(struct("month", "ins")).over(person_window)
    with_boundaries = months.withColumn("next", next_coverage).withColumn(
        "ending",
        expr(
            "if(next <=> named_struct('month', month + 1, 'ins', ins), NULL, struct(month, next))"
        ),
    )
    backfill_window = (
        Window.partitionBy("pers_id")
        .orderBy(month.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    payer_run_end = last("ending", ignorenulls=True).over(backfill_window)
    spell_window = Window.partitionBy("pers_id", "run")
    return with_boundaries.withColumns(
        {"ending": payer_run_end, "spell_end": F.max(month).over(spell_window)}
    ).select(
        *PERSON_MONTH,
        "ins",
        (month - F.min(month).over(spell_window)).alias("months_before"),
        expr("spell_end - month AS months_after"),
        (col("spell_end") == last_month).alias("censored"),
        expr("ending.month - month AS months_same_payer"),
        expr("ending.next.ins AS next_ins"),
        expr("ending.next.month - ending.month - 1 AS gap_months"),
    )
