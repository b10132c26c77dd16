"""The episode method for deliveries: merge claims with a delivery code into episodes by date.

The claim tables are scanned only to find code hits and compute their claims' date spans. All
downstream steps run on that subset, a few per cent of the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, col, expr, isnull, when, year

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.functions.dates import age_years
from claimcohorts.functions.payers import map_plan_to_payer
from claimcohorts.operators.codes import (
    CPT,
    DELIVERY_LIST,
    ICD_10_CM,
    match_diagnoses,
    match_procedures,
    select_entries,
)
from claimcohorts.operators.episodes import SpanMergeRule
from claimcohorts.operators.joins import lookup_join, repeat_rows
from claimcohorts.plans.job import Job, reused_table, table
from claimcohorts.plans.persons import known_dob, yearly_plans
from claimcohorts.sources.person_tables import PersonTable
from claimcohorts.sources.tables import CODED_CLAIMS

CLAIM = ["pers_id", "clm_id"]
EPISODE = ["pers_id", "episode_id"]
HIT_COLUMNS = (
    *CLAIM,
    "code",
    "code_type",
    "baby_count",
    "line_dos_from",
    "line_dos_thru",
)
SPAN_COLUMNS = ("dos_from", "dos_thru", "admit_dt", "discharge_dt")

IN_RANGE = "in range"
UNKNOWN = "unknown"

# Aggregations that derive a claim's date span from its lines. They also merge partial spans of a claim.
CLAIM_SPAN = (
    "min(dos_from) AS dos_from",
    "max(dos_thru) AS dos_thru",
    "min(admit_dt) AS admit_dt",
    "max(discharge_dt) AS discharge_dt",
)

# Aggregations that derive an episode's delivery date and baby count. Only procedure hits have line dates.
DELIVERY_DATE = "coalesce(min(line_dos_from), min(dos_from)) AS delivery_dt"
BABY_COUNT = "max(coalesce(baby_count, 1)) AS baby_count"


def diagnosis_matches(diagnoses: DataFrame, codelists: DataFrame) -> DataFrame:
    """Return diagnoses on the delivery code list with their baby counts, including duplicates."""
    entries = select_entries(codelists, DELIVERY_LIST, [ICD_10_CM])
    return match_diagnoses(diagnoses, entries, trim=True).selectExpr(
        *CLAIM,
        "code",
        "code_type",
        "baby_count",
        "date(NULL) AS line_dos_from",
        "date(NULL) AS line_dos_thru",
    )


def procedure_matches(lines: DataFrame, codelists: DataFrame) -> DataFrame:
    """Return claim lines with a delivery CPT code and their line-level dates, including duplicates."""
    entries = select_entries(codelists, DELIVERY_LIST, [CPT])
    return match_procedures(lines, entries, trim=True).selectExpr(
        *CLAIM,
        "code",
        "code_type",
        "int(NULL) AS baby_count",
        "dos AS line_dos_from",
        "dos_thru AS line_dos_thru",
    )


def find_code_hits(
    diagnoses: DataFrame, lines: DataFrame, codelists: DataFrame
) -> DataFrame:
    """Return all delivery code hits. Diagnoses are deduplicated per claim; procedures count once per line."""
    return (
        diagnosis_matches(diagnoses, codelists)
        .dropDuplicates()
        .union(procedure_matches(lines, codelists))
    )


def find_claim_spans(lines: PersonTable, hits: DataFrame) -> DataFrame:
    """Compute the date span of each claim with a hit, using all its lines regardless of code.

    The lines are filtered to these claims first, so no other claims are sorted or aggregated.
    """
    claim_keys = hits.select(*CLAIM).distinct()
    matched = lines.pick(
        claim_keys,
        CLAIM,
        "left_semi",
        lambda df: df.select(*CLAIM, *SPAN_COLUMNS, "claim_type"),
    )
    measures = (
        *CLAIM_SPAN,
        "max(trim(claim_type)) AS claim_type",
        "count(*) AS n_lines",
    )
    return matched.groupBy(*CLAIM).agg(*map(expr, measures))


def attach_spans(hits: DataFrame, spans: DataFrame) -> DataFrame:
    """Join hits to their claim spans. The inner join drops diagnoses on claims that have no lines."""
    return lookup_join(hits, spans, CLAIM)


def episode_rule(config: StudyConfig = DEFAULT_CONFIG) -> SpanMergeRule:
    return SpanMergeRule(
        ["pers_id"],
        "dos_from",
        "dos_thru",
        config.episode_gap_days,
        ties=HIT_COLUMNS[1:],
    )


def find_service_days(
    spanned_hits: DataFrame, dob: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the episode calendar with the person's age on each service date and their age eligibility.

    Infants' claims also contain delivery codes. ``age_status`` is 'in range' for persons with any hit at
    childbearing age, 'unknown' for those without a date of birth, and null otherwise.
    """
    days = (
        episode_rule(config)
        .calendar(spanned_hits)
        .join(known_dob(dob), "pers_id", "left")
    )
    with_age = days.withColumn("age_at_dos", age_years("dos_from", "dob"))
    ever_in_range = bool_or(col("age_at_dos").between(*config.maternal_ages)).over(
        Window.partitionBy("pers_id")
    )
    return with_age.withColumn(
        "age_status", when(isnull("dob"), UNKNOWN).when(ever_in_range, IN_RANGE)
    )


def filter_by_age_rule(df: DataFrame) -> DataFrame:
    return df.where("age_status IS NOT NULL")


def label_episodes(
    spanned_hits: DataFrame,
    service_days: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the hits of persons who pass the age rule, each labelled with its ``episode_id``."""
    return episode_rule(config).label(spanned_hits, filter_by_age_rule(service_days))


def summarize_episodes(labelled_hits: DataFrame) -> DataFrame:
    """Aggregate hits by episode. The delivery date is the first procedure date, falling back to the episode start."""
    measures = (
        "min(dos_from) AS episode_start",
        "max(dos_thru) AS episode_end",
        "datediff(max(dos_thru), min(dos_from)) AS episode_len_days",
        "min(admit_dt) AS admit_dt",
        "max(discharge_dt) AS discharge_dt",
        "min(line_dos_from) AS cpt_dos_min",
        "max(line_dos_thru) AS cpt_dos_max",
        f"min(if(code_type = '{ICD_10_CM}', dos_from, NULL)) AS dx_dos_min",
        DELIVERY_DATE,
        "if(min(line_dos_from) IS NULL, 'diagnosis', 'cpt') AS delivery_dt_src",
        BABY_COUNT,
        "max(baby_count) AS baby_count_coded",
        "count(*) AS n_code_rows",
        "count(DISTINCT clm_id) AS n_claims",
        f"count_if(code_type = '{CPT}') AS n_cpt_rows",
        f"count_if(code_type = '{ICD_10_CM}') AS n_dx_rows",
        "min(dob) AS dob",
        "min(mult_dob) AS mult_dob",
        # Recompute age_status: aggregating a string column would force a sort aggregate instead of a hash aggregate.
        f"if(min(dob) IS NULL, '{UNKNOWN}', '{IN_RANGE}') AS age_status",
        "min(age_at_dos) AS age_at_delivery",
    )
    return labelled_hits.groupBy(*EPISODE).agg(*map(expr, measures))


def filter_analysis_years(
    summaries: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    return summaries.where(year("delivery_dt").between(*config.years))


def attach_payer(
    summaries: DataFrame, enrollment: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join episodes in the analysis years to each plan the person was enrolled in during the delivery year.

    An episode counts once per enrollment row. Duplicates are represented by the ``n_copies`` count.
    """
    episodes = filter_analysis_years(summaries, config).withColumn(
        "year", year("delivery_dt")
    )
    return episodes.join(
        yearly_plans(enrollment, config.years), ["pers_id", "year"], "left"
    ).select(
        *summaries.columns,
        expr("year AS delivery_year"),
        "prim_med_plan",
        map_plan_to_payer("prim_med_plan").alias("ins"),
        expr("coalesce(n_plan_rows, 1) AS n_copies"),
    )


def episode_weight(episodes: DataFrame) -> Column:
    """Return each episode row's weight: ``n_copies`` before duplicates are expanded, 1 afterwards."""
    return expr("n_copies" if "n_copies" in episodes.columns else "1L")


class DeliveryJob(Job):
    """Builds delivery episodes with delivery date, baby count and payer from raw claims."""

    name = "deliveries"
    reads = (*CODED_CLAIMS, "dob", "agg_yr_plan")
    stores = {
        "code_hits": "delivery_code_hits",
        "claim_spans": "delivery_claim_spans",
        "spanned_hits": "delivery_spanned_hits",
        "service_days": "delivery_service_days",
        "dated_hits": "delivery_dated_hits",
        "qualified_hits": "delivery_qualified_hits",
        "labelled_hits": "delivery_episode_labels",
        "summaries": "delivery_episode_summary",
        "episodes": "delivery_episodes",
    }

    @reused_table
    def code_hits(self) -> DataFrame:
        return find_code_hits(
            self.sources["med_dx"],
            self.sources["medical_adj"],
            self.sources["codelists"],
        )

    @table
    def claim_spans(self) -> DataFrame:
        return find_claim_spans(self.sources.large("medical_adj"), self.code_hits)

    @reused_table
    def spanned_hits(self) -> DataFrame:
        return attach_spans(self.code_hits, self.claim_spans.drop("n_lines"))

    @reused_table
    def service_days(self) -> DataFrame:
        return find_service_days(
            self.spanned_hits,
            self.sources.of_persons("dob", self.spanned_hits),
            self.config,
        )

    @table
    def dated_hits(self) -> DataFrame:
        return episode_rule(self.config).attach(self.spanned_hits, self.service_days)

    @table
    def qualified_hits(self) -> DataFrame:
        return filter_by_age_rule(self.dated_hits)

    @table
    def labelled_hits(self) -> DataFrame:
        return label_episodes(self.spanned_hits, self.service_days, self.config)

    @table
    def summaries(self) -> DataFrame:
        return summarize_episodes(self.labelled_hits)

    @table
    def counted_episodes(self) -> DataFrame:
        """`episodes` with duplicate rows collapsed into an ``n_copies`` count. Reports accept either form."""
        enrollment = self.sources.of_persons(
            "agg_yr_plan", filter_by_age_rule(self.service_days)
        )
        return attach_payer(self.summaries, enrollment, self.config)

    @table
    def episodes(self) -> DataFrame:
        return repeat_rows(self.counted_episodes, "n_copies")
