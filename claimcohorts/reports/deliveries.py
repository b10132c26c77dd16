"""Delivery counts, and checks that each episode represents a single delivery.

The functions accept either stored episodes or pre-aggregated, weighted episodes; see `episode_weight`.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    datediff,
    element_at,
    expr,
    lit,
    row_number,
    when,
)

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.functions.numbers import band_number, bin_start, cap_value
from claimcohorts.operators.funnels import compute_attrition
from claimcohorts.operators.summaries import (
    share_of_group,
    sum_by,
    sum_by_published_payer,
    sum_where,
)
from claimcohorts.operators.timelines import event_gaps
from claimcohorts.plans.deliveries import (
    DeliveryJob,
    episode_weight,
    filter_by_age_rule,
)

DURATION_CAP = 21
GAP_CAP = 1825
FIRST_YEAR_DAYS = 365
GAP_BIN_DAYS = 7
GAP_BAND_EDGES = (30, 90, 180)
TOP_CODE = 6
# Maximum number of distinct episode counts reported per grain, lowest first.
COUNTS_LISTED = {"person": 15, "person_year": 6, "person_top_coded": TOP_CODE}


def collapse_person_years(episodes: DataFrame) -> DataFrame:
    """Aggregate to one row per mother and delivery year. Two singleton births in one year count as one baby."""
    return episodes.groupBy("pers_id", expr("delivery_year AS year")).agg(
        expr("max(ins) AS ins"),
        expr("1 AS n_mothers"),
        expr("max(baby_count) AS n_babies"),
        F.sum(episode_weight(episodes)).alias("n_episodes"),
    )


def person_year_counts(episodes: DataFrame) -> DataFrame:
    """Count mothers, babies and episodes by year and payer."""
    return sum_by_published_payer(
        collapse_person_years(episodes),
        ["year"],
        ["n_mothers", "n_babies", "n_episodes"],
    )


def episode_counts(episodes: DataFrame) -> DataFrame:
    """Count episodes and babies by year and payer, without collapsing to person-years."""
    weighted = _with_weight(episodes).selectExpr(
        "delivery_year AS year",
        "ins",
        "n AS n_episodes_ep",
        "n * baby_count AS n_babies_ep",
    )
    return sum_by_published_payer(weighted, ["year"], ["n_episodes_ep", "n_babies_ep"])


def persons_by_step(job: DeliveryJob) -> DataFrame:
    """Count the persons retained and dropped at each step of the delivery job."""
    min_age, max_age = job.config.maternal_ages
    steps = {
        "1. Delivery code hits (any age, incl. infant claims)": job.code_hits,
        "2. Joined to claim dates in medical_adj": job.spanned_hits,
        f"3. Age {min_age}-{max_age} at service, or no DOB on file": filter_by_age_rule(
            job.service_days
        ),
        "4. Collapsed into an episode": job.summaries,
        "5. Episode dated within the analysis years": job.counted_episodes,
    }
    return compute_attrition(steps, "pers_id", "n_persons")


def date_sources(episodes: DataFrame) -> DataFrame:
    """Count episodes per year by delivery date source: procedure or diagnosis only."""
    source_aggs = (
        sum_where("n", col("delivery_dt_src") == source).alias(source)
        for source in ("cpt", "diagnosis")
    )
    counts = (
        _with_weight(episodes).groupBy(expr("delivery_year AS year")).agg(*source_aggs)
    )
    return counts.withColumn("pct_cpt", expr("try_divide(cpt, cpt + diagnosis)"))


def duration_histograms(episodes: DataFrame, cap: int = DURATION_CAP) -> DataFrame:
    """Build histograms of length of stay, procedure span and episode length, in days.

    Long and open-ended episodes fall in the top bin. Negative durations are omitted but count in the denominator.
    """
    measures = {
        "LOS (discharge - admit)": datediff("discharge_dt", "admit_dt"),
        "CPT span (max - min)": datediff("cpt_dos_max", "cpt_dos_min"),
        "Episode length": coalesce("episode_len_days", lit(cap)),
    }
    wide_df = _with_weight(episodes).select(
        "n", *(cap_value(days, cap).alias(name) for name, days in measures.items())
    )
    counts = sum_by(
        wide_df.unpivot("n", None, "measure", "days").where("days IS NOT NULL"),
        ["measure", "days"],
        ["n"],
    )
    return counts.withColumn("pct", share_of_group("n", "measure")).where("days >= 0")


def duration_summary(histograms: DataFrame) -> DataFrame:
    """Summarize `duration_histograms` as the shares lasting 0 days, at most 3 days and at least 7 days."""
    predicates = {
        "pct_0_days": "days = 0",
        "pct_le_3": "days <= 3",
        "pct_ge_7": "days >= 7",
    }
    shares = (
        (sum_where("n", expr(predicate)) / F.sum("n")).alias(name)
        for name, predicate in predicates.items()
    )
    return histograms.groupBy("measure").agg(F.sum("n").alias("n_episodes"), *shares)


def procedure_positions(episodes: DataFrame) -> DataFrame:
    """Count episodes by whether the first delivery procedure falls before, during or after the hospital stay."""
    position = (
        when(expr("cpt_dos_min < admit_dt"), "CPT before admission")
        .when(expr("cpt_dos_min > discharge_dt"), "CPT after discharge")
        .otherwise("CPT within the stay")
    )
    dated_episodes = episodes.dropna(subset=["admit_dt", "discharge_dt", "cpt_dos_min"])
    counts = dated_episodes.groupBy(position.alias("position")).agg(
        F.sum(episode_weight(episodes)).alias("n_episodes")
    )
    return counts.withColumn("pct", share_of_group("n_episodes"))


def episodes_per_person(episodes: DataFrame) -> DataFrame:
    """Return the distribution of episodes per person and person-year. High counts indicate fragmented deliveries."""
    person_years = sum_by(_with_weight(episodes), ["pers_id", "delivery_year"], ["n"])
    person_window = Window.partitionBy("pers_id")
    # Set each person's total only on their first year's row, so all three grains are computed in one pass.
    total = when(
        col("delivery_year") == F.min("delivery_year").over(person_window),
        F.sum("n").over(person_window),
    )
    grain_totals = person_years.select(total.alias("person"), expr("n AS person_year"))
    counts = (
        grain_totals.withColumn("person_top_coded", cap_value(col("person"), TOP_CODE))
        .unpivot([], list(COUNTS_LISTED), "grain", "n_episodes")
        .where("n_episodes IS NOT NULL")
        .groupBy("grain", "n_episodes")
        .agg(expr("count(*) AS n"))
    )
    row_limit = create_map(
        *(lit(item) for pair in COUNTS_LISTED.items() for item in pair)
    )[col("grain")]
    is_top_code = (col("grain") == "person_top_coded") & (col("n_episodes") == TOP_CODE)
    ranked = counts.select(
        "grain",
        when(is_top_code, f"{TOP_CODE}+")
        .otherwise(col("n_episodes").cast("string"))
        .alias("n_ep"),
        "n",
        share_of_group("n", "grain").alias("pct"),
        (
            row_number().over(Window.partitionBy("grain").orderBy("n_episodes"))
            <= row_limit
        ).alias("is_listed"),
    )
    return ranked.where("is_listed").drop("is_listed")


def gap_histogram(episodes: DataFrame, cap: int = GAP_CAP) -> DataFrame:
    """Build a histogram of days between a person's consecutive deliveries, with long gaps in the top bin."""
    gaps = _gaps(episodes).withColumn("gap_days", cap_value(col("gap_days"), cap))
    return sum_by(gaps, ["gap_days"], ["n"]).withColumn(
        "in_first_year", col("gap_days") <= FIRST_YEAR_DAYS
    )


def gap_bands(episodes: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count gaps between deliveries by band. Only the last band is long enough for separate pregnancies."""
    min_gap_days = config.min_delivery_gap_days
    edges = [*(edge for edge in GAP_BAND_EDGES if edge < min_gap_days), min_gap_days]
    range_labels = (f"{low}-{high - 1} days" for low, high in pairwise(edges))
    labels = [f"Under {edges[0]} days", *range_labels, f"{min_gap_days}+ days"]
    counts = sum_by(
        _gaps(episodes).withColumn("band_no", band_number("gap_days", edges)),
        ["band_no"],
        ["n"],
    )
    return counts.select(
        "band_no",
        element_at(lit(labels), col("band_no")).alias("band"),
        expr("n AS n_intervals"),
        share_of_group("n").alias("pct"),
    )


def gaps_by_date_source(episodes: DataFrame) -> DataFrame:
    """Bin gaps of up to a year by week, for all and for procedure-dated episodes. Shares are relative to all gaps."""
    series = expr(
        "explode(array('All episodes', if(delivery_dt_src = 'cpt', 'CPT-dated only', NULL)))"
    )
    gaps = _gaps(
        episodes.withColumn("series", series).where("series IS NOT NULL"), "series"
    )
    binned = gaps.withColumn(
        "bin",
        when(col("gap_days") <= FIRST_YEAR_DAYS, bin_start("gap_days", GAP_BIN_DAYS)),
    )
    counts = sum_by(binned, ["series", "bin"], ["n"])
    return counts.withColumn("pct", share_of_group("n", "series")).where(
        "bin IS NOT NULL"
    )


def _with_weight(episodes: DataFrame) -> DataFrame:
    return episodes.withColumn("n", episode_weight(episodes))


def _gaps(episodes: DataFrame, *partition_cols: str) -> DataFrame:
    return event_gaps(
        episodes, [*partition_cols, "pers_id"], "delivery_dt", episode_weight(episodes)
    )
