"""Link infants to delivery episodes to explain the difference between the two birth counts.

No source table identifies an infant's mother. A shared claim number is direct evidence and is used first.
Remaining records are blocked on date of birth and payer, under progressively looser rules. A mother is assigned
only if she is the sole candidate under the strictest rule that yields any. Ties are never broken by sort order.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    year,
)

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.functions.payers import NOT_ENROLLED
from claimcohorts.operators.joins import lookup_join, selective_join
from claimcohorts.operators.sizes import broadcast_if_small
from claimcohorts.operators.timelines import days_since_previous
from claimcohorts.plans.deliveries import CLAIM, EPISODE, UNKNOWN, DeliveryJob
from claimcohorts.plans.infants import InfantJob
from claimcohorts.reports.infants import is_enrolled
from claimcohorts.session import run_concurrently
from claimcohorts.sources.scratch import materialize

LINKED = "linked"
AMBIGUOUS = "ambiguous"
CANDIDATE_MOTHER = "candidate mother"
INFANT_ONLY = "infant only"
DELIVERY_ONLY = "delivery only"

SHARED_CLAIM = "shared claim number"
NO_PARTNER = "no partner near that day"
SHARED_ID = "id stands for many persons"

INFANT = ("infant_id", "dob", "infant_ins", "infant_doubt", "infant_uncounted")
DELIVERY = ["mother_id", "episode_id"]


@dataclass(frozen=True)
class LinkageRule:
    label: str
    days_after_delivery: int
    same_payer: bool


# An episode without a procedure uses the admission date, which may be the day before the birth.
LINKAGE_RULES = (
    LinkageRule("same day and payer", 0, same_payer=True),
    LinkageRule("next day, same payer", 1, same_payer=True),
    LinkageRule("same day, other payer", 0, same_payer=False),
)


def prepare_infants(
    records: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select infants to link, flagging why the claims may lack their delivery and why the count excludes them."""
    lacks_claim = col(f"nb_claim_{config.newborn_claim_days}d") == 0
    caveat = (
        when(col("ins") == NOT_ENROLLED, "infant never enrolled")
        .when(col("days_to_enroll") > 0, "infant not covered at birth")
        .when(lacks_claim, "no early newborn claim")
    )
    exclusion = when(is_enrolled(config), when(lacks_claim, "no early newborn claim"))
    in_period = records.where(col("birth_year").between(*config.years))
    return in_period.select(
        "pers_id", "dob", "ins", caveat, exclusion.otherwise("not enrolled in time")
    ).toDF(*INFANT)


def prepare_deliveries(
    episodes: DataFrame, dob: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Deduplicate the episodes to link, flagging why one may not be a birth and why the count excludes it."""
    grouped = episodes.groupBy(
        *EPISODE,
        "delivery_dt",
        "delivery_dt_src",
        "baby_count",
        "n_claims",
        "age_status",
    )
    deliveries = materialize(grouped.agg(expr("max(ins) AS mother_ins")), "deliveries")
    daily_aggs = (
        "min(episode_id) AS first_of_day",
        "count(*) AS episodes_of_day",
        "sum(n_claims) AS claims_of_day",
        "min(struct(-baby_count, episode_id)) AS largest_of_day",
    )
    daily_stats = days_since_previous(
        deliveries, ["pers_id"], "delivery_dt", *map(expr, daily_aggs)
    )
    exceeds_dob_limit = array_size("dobs") > config.max_dobs_per_mother
    multi_dob_ids = dob.where(exceeds_dob_limit).select(
        "pers_id", expr("true AS many_dates")
    )
    by_person = Window.partitionBy("pers_id")
    by_person_year = Window.partitionBy("pers_id", year("delivery_dt"))
    daily_stats = daily_stats.join(
        multi_dob_ids.distinct(), "pers_id", "left"
    ).withColumns(
        {
            "largest_of_year": F.min("largest_of_day").over(by_person_year)[
                "episode_id"
            ],
            "many_episodes": F.sum("episodes_of_day").over(by_person)
            > config.max_episodes_per_mother,
            "many_claims": F.sum("claims_of_day").over(by_person)
            > config.max_claims_per_mother,
        }
    )
    is_fragment = (col("days_since") < config.min_delivery_gap_days) | expr(
        "episode_id > first_of_day"
    )
    caveat = (
        when(expr("many_episodes OR many_claims OR many_dates"), SHARED_ID)
        .when(is_fragment, "too soon after the previous episode")
        .when(col("age_status") == UNKNOWN, "mother's age unknown")
        .when(col("delivery_dt_src") == "diagnosis", "no delivery procedure")
    )
    exclusion = when(
        expr("episode_id != largest_of_year"), "one episode counts per mother and year"
    )
    return lookup_join(deliveries, daily_stats, ["pers_id", "delivery_dt"]).select(
        *(
            expr("pers_id AS mother_id"),
            "episode_id",
            "baby_count",
            "delivery_dt",
            "mother_ins",
        ),
        caveat.alias("delivery_doubt"),
        exclusion.alias("baby_uncounted"),
    )


def find_shared_claim_candidates(
    claims: DataFrame, labelled_hits: DataFrame
) -> DataFrame:
    """Find persons who share a claim number with another person's episode, as ``infant_id`` with that episode.

    Claim numbers used by multiple mothers, such as placeholder values, are ignored.
    """
    aggs = (
        "min(pers_id) AS mother_id",
        "min(episode_id) AS episode_id",
        "min(pers_id) = max(pers_id) AS is_sole",
    )
    mother_claims = (
        labelled_hits.groupBy("clm_id")
        .agg(*map(expr, aggs))
        .where("is_sole")
        .drop("is_sole")
    )
    claim_ids = claims.selectExpr("pers_id AS infant_id", "clm_id").dropna()
    pairs = selective_join(
        claim_ids, materialize(mother_claims, "claims"), ["clm_id"]
    ).where("infant_id != mother_id")
    return pairs.drop("clm_id").distinct()


def link_by_claim_number(
    infants: DataFrame, deliveries: DataFrame, candidates: DataFrame, max_days: int
) -> DataFrame:
    """Link infants to the nearest shared-claim episode within ``max_days`` of birth, if only one mother matches."""
    mothers = deliveries.where(~col("delivery_doubt").eqNullSafe(SHARED_ID))
    pairs = lookup_join(
        lookup_join(candidates, infants, ["infant_id"]), mothers, DELIVERY, costly=True
    )
    gap_days = expr("abs(datediff(dob, delivery_dt))")
    nearest = F.min(struct(gap_days, *DELIVERY)).alias("nearest")
    by_infant = pairs.where(gap_days <= max_days).groupBy("infant_id")
    unique_matches = by_infant.agg(
        nearest, expr("min(mother_id) = max(mother_id) AS is_sole")
    ).where("is_sole")
    link_exprs = (f"'{SHARED_CLAIM}' AS link_rule", "1L AS n_candidates")
    return unique_matches.selectExpr(
        "infant_id", "nearest.mother_id", "nearest.episode_id", *link_exprs
    )


def link_births(
    infants: DataFrame,
    deliveries: DataFrame,
    candidates: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return every infant and delivered baby exactly once, with a linkage ``status`` and its ``reason``.

    A 'linked' row contains both sides. An 'ambiguous' infant has no ``mother_id``, because its block
    has multiple mothers or more infants than babies; those babies are the 'candidate mother' rows.
    'infant only' and 'delivery only' rows are unmatched. ``infant_uncounted`` and ``baby_uncounted`` explain why
    a side is excluded from the headline counts. The inputs are read several times, so materialize them first.
    """
    claim_links = materialize(
        link_by_claim_number(infants, deliveries, candidates, config.shared_claim_days),
        "links",
    )
    link_counts = claim_links.groupBy(*DELIVERY).agg(expr("int(count(*)) AS n_taken"))
    state_exprs = (
        "greatest(baby_count - coalesce(n_taken, 0), 0) AS n_open",
        "string(NULL) AS candidate_by",
    )
    deliveries = materialize(
        deliveries.join(link_counts, DELIVERY, "left").selectExpr("*", *state_exprs),
        "deliveries",
    )
    infants = materialize(infants.join(claim_links, "infant_id", "left"), "infants")
    for rule in LINKAGE_RULES:
        infants, deliveries = _apply_rule(infants, deliveries, rule)

    mothers = deliveries.select(
        *DELIVERY, "baby_count", "delivery_dt", "mother_ins", "baby_uncounted"
    )
    is_surplus = row_number().over(
        Window.partitionBy(*DELIVERY).orderBy("infant_id")
    ) > col("baby_count")
    exclusion = when(is_surplus, "more infants than coded babies").otherwise(
        col("baby_uncounted")
    )
    linked = infants.join(mothers, DELIVERY).withColumn("baby_uncounted", exclusion)
    unlinked_babies = deliveries.withColumn(
        "place", explode(array_repeat(lit(0), col("n_open")))
    )
    parts = [linked, infants.where("mother_id IS NULL"), unlinked_babies]
    status = (
        when(
            isnull("infant_id"),
            when(isnull("candidate_by"), DELIVERY_ONLY).otherwise(CANDIDATE_MOTHER),
        )
        .when(
            isnull("mother_id"),
            when(isnull("link_rule"), INFANT_ONLY).otherwise(AMBIGUOUS),
        )
        .otherwise(LINKED)
    )
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), parts
    ).select(
        expr("year(coalesce(dob, delivery_dt)) AS year"),
        status.alias("status"),
        coalesce(
            "link_rule",
            "candidate_by",
            "infant_doubt",
            "delivery_doubt",
            lit(NO_PARTNER),
        ).alias("reason"),
        *(
            "infant_id",
            "dob",
            "infant_ins",
            *DELIVERY,
            "delivery_dt",
            "mother_ins",
            "n_candidates",
        ),
        *("infant_uncounted", "baby_uncounted"),
    )


def link_cohorts(infant_job: InfantJob, delivery_job: DeliveryJob) -> DataFrame:
    """Run `link_births` on the tables of the infant and delivery jobs."""
    sources = infant_job.sources
    config = infant_job.config
    claims = (
        sources["med_dx"].select(*CLAIM).union(sources["medical_adj"].select(*CLAIM))
    )
    input_tasks = [
        lambda: materialize(
            prepare_infants(infant_job.newborn_records, config), "infants"
        ),
        lambda: materialize(
            prepare_deliveries(delivery_job.counted_episodes, sources["dob"], config),
            "deliveries",
        ),
        lambda: materialize(
            find_shared_claim_candidates(claims, delivery_job.labelled_hits), "sharers"
        ),
    ]
    return link_births(*run_concurrently(sources.spark, input_tasks), config)


def reconcile_birth_counts(births: DataFrame) -> DataFrame:
    """Reconcile the linkage results with the two headline birth counts.

    Per year, ``n_infants`` sums to the infants found, ``n_babies`` to the babies delivered, and
    ``net_infants`` to their difference. Each side is counted in its own year. A matched record that
    is excluded from its headline count gets an offsetting entry under 'infant not counted' or 'baby
    not counted'. Records that are both unmatched and excluded are omitted.
    """
    crosses_years = year("dob") != year("delivery_dt")
    reason = when(crosses_years, "born and delivered in different years").otherwise(
        col("reason")
    )
    status = when(col("status") == CANDIDATE_MOTHER, AMBIGUOUS).otherwise(col("status"))

    def to_entries(
        side: str, date_col: str, n_infants: int, n_babies: int
    ) -> list[Column]:
        def to_entry(status: Column, reason: Column, sign: int) -> Column:
            counts = (
                lit(sign * n_infants).alias("infants"),
                lit(sign * n_babies).alias("babies"),
            )
            return struct(
                year(date_col).alias("year"),
                status.alias("status"),
                reason.alias("reason"),
                *counts,
            )

        exclusion = col(f"{side}_uncounted")
        has_match = status.isin(LINKED, AMBIGUOUS)
        return [
            when(has_match | exclusion.isNull(), to_entry(status, reason, 1)),
            when(
                has_match & exclusion.isNotNull(),
                to_entry(lit(f"{side} not counted"), exclusion, -1),
            ),
        ]

    entries = births.select(
        inline(
            array(
                *to_entries("infant", "dob", 1, 0),
                *to_entries("baby", "delivery_dt", 0, 1),
            )
        )
    )
    sums = (
        "sum(infants) AS n_infants",
        "sum(babies) AS n_babies",
        "sum(infants - babies) AS net_infants",
    )
    return (
        entries.where("year IS NOT NULL")
        .groupBy("year", "status", "reason")
        .agg(*map(expr, sums))
    )


def _apply_rule(
    infants: DataFrame, deliveries: DataFrame, rule: LinkageRule
) -> tuple[DataFrame, DataFrame]:
    """Apply one rule to the unmatched records, blocking on date and payer. Only per-block counts are compared."""

    def blocking_key(is_eligible: Column, day: Column, payer_col: str) -> Column:
        payer_key = col(payer_col) if rule.same_payer else lit("any")
        return when(is_eligible, struct(day.alias("day"), payer_key.alias("payer")))

    is_available = expr("n_open > 0 AND candidate_by IS NULL") & ~col(
        "delivery_doubt"
    ).eqNullSafe(SHARED_ID)
    expected_dob = date_add("delivery_dt", rule.days_after_delivery)
    keyed_infants = infants.withColumn(
        "block", blocking_key(isnull("link_rule"), col("dob"), "infant_ins")
    )
    keyed_deliveries = deliveries.withColumn(
        "block", blocking_key(is_available, expected_dob, "mother_ins")
    )
    block_aggs = (
        "count(*) AS n_episodes",
        "sum(n_open) AS n_places",
        "min(struct(mother_id, episode_id)) AS first",
    )
    block_counts = keyed_infants.groupBy("block").agg(expr("count(*) AS n_born"))
    block_counts = block_counts.join(
        keyed_deliveries.groupBy("block").agg(*map(expr, block_aggs)), "block"
    )
    unique_match = expr("if(n_episodes = 1 AND n_born <= n_places, first, NULL)")
    blocks = broadcast_if_small(
        materialize(block_counts.withColumn("sole", unique_match), "blocks")
    )

    label = when(isnotnull("n_born"), rule.label)
    infant_updates = {
        "link_rule": coalesce("link_rule", label),
        "n_candidates": expr(
            "coalesce(n_candidates, if(sole IS NULL, greatest(n_born, n_episodes), 1))"
        ),
        **{column: coalesce(column, f"sole.{column}") for column in DELIVERY},
    }
    delivery_updates = {
        "n_open": expr("n_open - int(if(sole IS NULL, 0, n_born))"),
        "candidate_by": coalesce("candidate_by", when(isnull("sole"), label)),
    }
    return (
        keyed_infants.join(blocks, "block", "left")
        .withColumns(infant_updates)
        .select(*infants.columns),
        keyed_deliveries.join(blocks, "block", "left")
        .withColumns(delivery_updates)
        .select(*deliveries.columns),
    )
