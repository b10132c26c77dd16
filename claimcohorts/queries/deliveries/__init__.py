"""Queries for the delivery job's steps, counts and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.models import age_rule
from claimcohorts.plans.deliveries import (
    EPISODE,
    DeliveryJob,
    find_code_hits,
    filter_analysis_years,
)
from claimcohorts.plans.staged import StagedDeliveryJob
from claimcohorts.reports import continuity, deliveries, episode_rules
from claimcohorts.session import run_concurrently
from claimcohorts.sources.scratch import materialize, tidy
from claimcohorts.sources.tables import CODED_CLAIMS, open_sources


def _job(
    spark: SparkSession, source_dir: str, config: StudyConfig, *tables: str
) -> DeliveryJob:
    return DeliveryJob(open_sources(spark, source_dir, *CODED_CLAIMS, *tables), config)


def _episodes(spark: SparkSession, source_dir: str, config: StudyConfig) -> DataFrame:
    return DeliveryJob.open(spark, source_dir, config).counted_episodes


def _age_rule_scores(
    spark: SparkSession, source_dir: str, config: StudyConfig
) -> DataFrame:
    job = _job(spark, source_dir, config, "dob")
    codes = age_rule.extract_code_tokens(
        job.sources["med_dx"], job.sources["medical_adj"]
    )
    return age_rule.score_persons(age_rule.label_persons(job.service_days), codes)


def delivery_code_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all diagnosis and procedure lines that match the delivery code list."""
    sources = open_sources(spark, source_dir, *CODED_CLAIMS)
    return find_code_hits(
        sources["med_dx"], sources["medical_adj"], sources["codelists"]
    )


@tidy
def delivery_claim_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date span of each claim with a delivery code, computed over all its lines."""
    return _job(spark, source_dir, DEFAULT_CONFIG).claim_spans


@tidy
def delivery_dated_hits(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return delivery hits with claim dates and age. ``age_status`` is null for hits that fail the age rule."""
    return _job(spark, source_dir, config, "dob").dated_hits


@tidy
def delivery_qualified_hits(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the dated hits for persons of childbearing or unknown age."""
    return _job(spark, source_dir, config, "dob").qualified_hits


@tidy
def delivery_episode_labels(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Label each qualified hit with its episode number."""
    return _job(spark, source_dir, config, "dob").labelled_hits


@tidy
def delivery_episode_summary(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per episode with its start and end dates, delivery date, baby count and evidence."""
    return _job(spark, source_dir, config, "dob").summaries


@tidy
def delivery_episodes(
    spark: SparkSession,
    source_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full delivery job, write its tables, and return the episodes in the analysis years with their payer."""
    return DeliveryJob.run_from(spark, source_dir, config, output_dir).episodes


@tidy
def delivery_counts(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count mothers, babies and episodes by year and payer, counting each person once per year."""
    return deliveries.person_year_counts(_episodes(spark, source_dir, config))


@tidy
def episode_counts(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count episodes and babies by year and payer, without deduplicating by person."""
    return deliveries.episode_counts(_episodes(spark, source_dir, config))


@tidy
def delivery_attrition(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the persons retained and dropped at each step of the delivery job."""
    return deliveries.persons_by_step(DeliveryJob.open(spark, source_dir, config))


@tidy
def episode_date_source(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count episodes per year by whether they are dated by a procedure or only by a diagnosis."""
    return deliveries.date_sources(_episodes(spark, source_dir, config))


@tidy
def duration_distributions(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return histograms of length of stay, procedure span and episode length."""
    return deliveries.duration_histograms(_episodes(spark, source_dir, config))


@tidy
def duration_summary(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the share of episodes lasting zero days, up to three days and a week or more, per duration measure."""
    return deliveries.duration_summary(
        duration_distributions(spark, source_dir, config)
    )


@tidy
def procedure_position(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report whether the first delivery procedure occurs before, during or after the hospital stay."""
    return deliveries.procedure_positions(_episodes(spark, source_dir, config))


@tidy
def episodes_per_person(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the persons and person-years with one, two or more episodes."""
    return deliveries.episodes_per_person(_episodes(spark, source_dir, config))


@tidy
def delivery_gaps(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a histogram of the days between a person's consecutive deliveries."""
    return deliveries.gap_histogram(_episodes(spark, source_dir, config))


@tidy
def delivery_gap_bands(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the share of delivery gaps that are too short for separate pregnancies, by gap band."""
    return deliveries.gap_bands(_episodes(spark, source_dir, config), config)


@tidy
def delivery_gaps_by_source(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report whether short delivery gaps remain when only procedure-dated episodes are included."""
    return deliveries.gaps_by_date_source(_episodes(spark, source_dir, config))


@tidy
def episode_gap_sensitivity(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure the sensitivity of episode counts to the maximum gap allowed when merging claims."""
    return episode_rules.gap_sensitivity(
        delivery_qualified_hits(spark, source_dir, config), config
    )


@tidy
def delivery_washout(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return deliveries after merging episodes that are too close together to be separate pregnancies."""
    return episode_rules.washout_deliveries(
        delivery_episode_summary(spark, source_dir, config), config
    )


@tidy
def episode_exclusion_flags(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all episodes, flagging those that the multiple-birth or stillbirth code list would exclude."""
    job = _job(spark, source_dir, config, "dob")
    return episode_rules.exclusion_flags(
        job.labelled_hits, *(job.sources[name] for name in CODED_CLAIMS)
    )


@tidy
def payer_at_delivery(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the annual payer assigned to each delivery with the plan held in the delivery month."""
    job = _job(spark, source_dir, config, "dob", "agg_yr_plan", "agg_yrmon_plan")
    return episode_rules.payer_in_delivery_month(
        job.counted_episodes, job.sources["agg_yrmon_plan"], config
    )


@tidy
def age_rule_classifier(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict from codes alone the probability that each person with a delivery claim passes the age rule."""
    return age_rule.log_model_quality(_age_rule_scores(spark, source_dir, config))


@tidy
def age_rule_evaluation(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Evaluate how well the age-rule scores rank held-out persons and how many of unknown age they would retain."""
    return age_rule.evaluate(_age_rule_scores(spark, source_dir, config))


@tidy
def maternal_coverage_continuity(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the mother's coverage duration before and after each delivery, and any subsequent payer transition."""
    job = _job(spark, source_dir, config, "dob", "agg_yrmon_plan")
    episodes = filter_analysis_years(job.summaries, config).select(
        *EPISODE, "delivery_dt"
    )
    return continuity.with_event_coverage(
        episodes, "delivery_dt", job.sources.large("agg_yrmon_plan")
    )
