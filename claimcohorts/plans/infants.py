"""The birth-cohort method for infants: everyone born in the study period, with coverage and early claims."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    isnotnull,
    last_day,
    least,
    lit,
    when,
)

from claimcohorts.config import (
    ANY_CLAIM_WINDOWS,
    CLAIM_WINDOWS,
    DEFAULT_CONFIG,
    StudyConfig,
)
from claimcohorts.functions.dates import (
    days_outside_interval,
    is_valid_yrmon,
    month_start,
    yrmon_index,
)
from claimcohorts.functions.numbers import flag_within_limit
from claimcohorts.functions.payers import COMMERCIAL, NOT_ENROLLED, map_plan_to_payer
from claimcohorts.operators.codes import (
    CPT,
    ICD_10_CM,
    NEWBORN_LIST,
    match_claims,
    select_entries,
)
from claimcohorts.operators.joins import HeavyKeys, lookup_join
from claimcohorts.operators.sizes import fits_broadcast
from claimcohorts.operators.timelines import (
    mark_merged_runs,
    mark_month_runs,
    pick_nearest,
)
from claimcohorts.plans.job import Job, reused_table, table
from claimcohorts.plans.persons import known_dob
from claimcohorts.sources.person_tables import PersonTable
from claimcohorts.sources.tables import CLAIM_TABLES, CODED_CLAIMS

SPINE_COLUMNS = ("pers_id", "dob", "birth_year")
PERSON_PLAN = ("pers_id", "plan")


def build_birth_spine(
    dob: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the denominator: one row per person with a single date of birth in the study period."""
    infants = (
        known_dob(dob).where("mult_dob = 0").where(col("dob") >= config.earliest_dob)
    )
    return infants.selectExpr("pers_id", "dob", "year(dob) AS birth_year")


def covered_months(
    enrollment: PersonTable, spine: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return infant enrollment rows with a non-null plan and a valid month."""
    is_valid = isnotnull("prim_med_plan") & is_valid_yrmon("yrmon")

    def select_valid_months(df: DataFrame) -> DataFrame:
        months = df.where(is_valid & (col("yrmon") >= config.earliest_enrollment_month))
        return months.selectExpr("pers_id", "prim_med_plan AS plan", "yrmon", "age")

    return enrollment.pick(
        spine.select("pers_id"), ["pers_id"], "left_semi", select_valid_months
    )


def find_coverage_segments(months: DataFrame, spread: bool = False) -> DataFrame:
    """Return one row per run of consecutive months in a plan. Duplicate months are counted but do not split a run.

    With ``spread``, a person's plans are distributed across tasks to mitigate skew.
    """
    month_aggs = ("count(*) AS n_rows", "min(age) AS age")
    run_aggs = (
        "min(month) AS first",
        "max(month) AS last",
        "sum(n_rows) AS n_months",
        "min(age) AS min_age_in_seg",
    )
    indexed = months.withColumn("month", yrmon_index("yrmon"))
    with_run_ids = mark_month_runs(
        indexed, PERSON_PLAN, "month", *map(expr, month_aggs), spread=spread
    )
    return runs_to_segments(
        with_run_ids.groupBy(*PERSON_PLAN, "run").agg(*map(expr, run_aggs))
    )


def months_as_runs(months: DataFrame) -> DataFrame:
    """Convert each `covered_months` row to a single-month run with equal ``first`` and ``last``."""
    month = yrmon_index("yrmon")
    n_months = expr("1L AS n_months")
    return months.select(
        *PERSON_PLAN,
        month.alias("first"),
        month.alias("last"),
        n_months,
        expr("age AS min_age_in_seg"),
    )


def join_coverage_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs per person and plan. Partially merged input gives the same result."""
    measures = [
        expr("sum(n_months) AS n_months"),
        expr("min(min_age_in_seg) AS min_age_in_seg"),
    ]
    grouped = mark_merged_runs(runs, PERSON_PLAN, "first", "last", *measures).groupBy(
        *PERSON_PLAN, "run"
    )
    return grouped.agg(
        expr("min(first) AS first"), expr("max(last) AS last"), *measures
    ).drop("run")


def runs_to_segments(runs: DataFrame) -> DataFrame:
    """Convert fully merged runs to segments with start and end dates, numbered per person and plan."""
    return runs.select(
        *PERSON_PLAN,
        count("*")
        .over(Window.partitionBy(*PERSON_PLAN).orderBy("first"))
        .alias("seg_id"),
        month_start("first").alias("seg_start"),
        last_day(month_start("last")).alias("seg_end"),
        "n_months",
        "min_age_in_seg",
    )


def with_distance_from_birth(
    segments: DataFrame, spine: DataFrame, heavy: HeavyKeys | None = None
) -> DataFrame:
    """Add the payer and days from birth to each segment, including segments that ended before birth."""
    joined = (
        lookup_join(segments, spine, ["pers_id"], heavy=heavy)
        if heavy
        else spine.join(segments, "pers_id")
    )
    return joined.select(*dict.fromkeys(spine.columns + segments.columns)).withColumns(
        {
            "ins": map_plan_to_payer("plan"),
            "days_from_dob": days_outside_interval("dob", "seg_start", "seg_end"),
            "starts_before_dob": expr("int(seg_start < dob)"),
        }
    )


def pick_coverage(distances: DataFrame, spread: bool = False) -> DataFrame:
    """Select each infant's segment nearest to birth. Ties prefer commercial plans, then earlier, then longer segments."""
    tiebreakers = [col("ins") != COMMERCIAL, "seg_start", desc("n_months"), "plan"]
    return pick_nearest(
        distances, "pers_id", "days_from_dob", tiebreakers, "plan" if spread else None
    ).selectExpr(
        *SPINE_COLUMNS,
        "plan",
        "ins",
        "seg_start",
        "seg_end",
        "n_months",
        "min_age_in_seg",
        "days_from_dob AS days_to_enroll",
        "starts_before_dob",
        "n_candidates AS n_segments",
        "n_tied AS n_tied_at_min",
    )


def find_newborn_matches(
    diagnoses: DataFrame,
    lines: DataFrame,
    codelists: DataFrame,
    spine: DataFrame,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Return the newborn codes billed for infants with signed days from birth, including duplicates."""
    entries = select_entries(codelists, NEWBORN_LIST, [ICD_10_CM, CPT])
    columns = ("clm_id", "dos", "code", "code_type", "is_diagnosis")
    matches = match_claims(diagnoses, lines, entries, trim=True).select(
        "pers_id", *columns
    )
    return lookup_join(
        matches, spine, ["pers_id"], heavy=heavy, costly=True
    ).selectExpr(*SPINE_COLUMNS, *columns, "datediff(dos, dob) AS days_from_dob")


def deduplicate_diagnoses(matches: DataFrame) -> DataFrame:
    """Deduplicate newborn diagnosis matches per claim and day. Procedure matches keep one row per line."""
    diagnoses = matches.where("is_diagnosis").dropDuplicates()
    return diagnoses.union(matches.where("NOT is_diagnosis")).drop("is_diagnosis")


def compute_newborn_claim_timing(hits: DataFrame) -> DataFrame:
    """Find each infant's first newborn-code claim on or after birth. Duplicate hits do not affect the result."""
    hits_since_birth = hits.where("days_from_dob >= 0")
    return hits_since_birth.groupBy("pers_id").agg(
        expr("min(dos) AS first_nb_claim_dt"),
        expr("min(days_from_dob) AS days_to_first_nb_claim"),
        expr(
            f"min(if(code_type = '{CPT}', days_from_dob, NULL)) AS days_to_first_nb_cpt"
        ),
        expr(
            f"min(if(code_type = '{ICD_10_CM}', days_from_dob, NULL)) AS days_to_first_nb_dx"
        ),
        expr("count(DISTINCT clm_id) AS n_nb_claims"),
    )


def find_early_lines(
    lines: PersonTable, spine: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return infant claim lines of any code from birth to the follow-up horizon, with days since birth as ``day``."""
    columns = ("pers_id", "clm_id", "dos_from")

    def prefilter_lines(df: DataFrame) -> DataFrame:
        # Implied by the range filter below, but only this predicate can be pushed down to the scan.
        return df.where(col("dos_from") >= config.earliest_dob).select(*columns)

    infant_lines = lines.pick(
        spine.select("pers_id", "dob"), ["pers_id"], "inner", prefilter_lines
    )
    lines_with_day = infant_lines.selectExpr(*columns, "datediff(dos_from, dob) AS day")
    return lines_with_day.where(col("day").between(0, config.horizon_days))


def first_line_of_claims(lines: DataFrame) -> DataFrame:
    """Reduce `find_early_lines` output to the earliest line per claim. Null claim IDs form one claim per person."""
    return lines.groupBy("pers_id", "clm_id").agg(
        expr("min(dos_from) AS dos_from"), expr("min(day) AS day")
    )


def compute_any_claim_timing(
    lines: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each infant's first claim date and claim count per window from `find_early_lines` output."""
    return (
        first_line_of_claims(lines)
        .groupBy("pers_id")
        .agg(
            expr("min(dos_from) AS first_any_claim_dt"),
            expr("min(day) AS days_to_first_any_claim"),
            *(
                expr(f"count_if(day <= {n}) AS n_any_claims_{n}d")
                for n in (*ANY_CLAIM_WINDOWS, config.horizon_days)
            ),
        )
    )


def _window_flags(days_col: str, prefix: str) -> dict[str, Column]:
    return {
        f"{prefix}_{window}d": flag_within_limit(days_col, window)
        for window in CLAIM_WINDOWS
    }


def with_coverage(infants: DataFrame, picks: DataFrame) -> DataFrame:
    coverage = picks.select(
        "pers_id",
        "plan",
        "ins",
        "seg_start",
        "seg_end",
        "days_to_enroll",
        "n_segments",
        "n_tied_at_min",
    )
    return infants.join(coverage, "pers_id", "left").fillna({"ins": NOT_ENROLLED})


def with_newborn_claims(infants: DataFrame, timing: DataFrame) -> DataFrame:
    joined = infants.join(timing.drop("days_to_first_nb_dx"), "pers_id", "left")
    return joined.withColumns(_window_flags("days_to_first_nb_claim", "nb_claim"))


def with_any_claims(
    infants: DataFrame, timing: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the first claim of any kind. Survival event and time are censored at the claims cutoff; window flags are not."""
    first_claim = timing.drop(
        *(f"n_any_claims_{window}d" for window in ANY_CLAIM_WINDOWS)
    )
    cutoff = lit(config.claims_cutoff)
    followup = least(datediff(cutoff, "dob"), lit(config.horizon_days))
    return infants.join(first_claim, "pers_id", "left").withColumns(
        {
            **_window_flags("days_to_first_any_claim", "any_claim"),
            "claims_thru": cutoff,
            "followup_days": followup,
            "any_claim_event": when(
                col("days_to_first_any_claim") <= followup, 1
            ).otherwise(0),
            "any_claim_time": least("days_to_first_any_claim", followup),
        }
    )


class InfantJob(Job):
    """Build one record per infant with coverage, time to first claims, window flags and censoring."""

    name = "infants"
    reads = ("dob", "agg_yrmon_plan", *CODED_CLAIMS)
    stores = {
        "spine": "infant_spine",
        "segments": "coverage_segments",
        "distances": "coverage_distances",
        "picks": "infant_coverage_pick",
        "newborn_hits": "newborn_code_hits",
        "newborn_timing": "newborn_claim_timing",
        "any_claim_timing": "any_claim_timing",
        "records": "infant_records",
    }

    @reused_table
    def spine(self) -> DataFrame:
        return build_birth_spine(self.sources["dob"], self.config)

    @cached_property
    def heavy_members(self) -> HeavyKeys | None:
        """Skewed person IDs in enrollment, if any. Plan names are free text, so segments per person are unbounded."""
        skewed_keys = self.sources.heavy_ids("agg_yrmon_plan")
        return (
            skewed_keys
            if not fits_broadcast(self.sources["agg_yrmon_plan"]) and skewed_keys()
            else None
        )

    @table
    def segments(self) -> DataFrame:
        months = covered_months(
            self.sources.large("agg_yrmon_plan"), self.spine, self.config
        )
        return find_coverage_segments(months, spread=bool(self.heavy_members))

    @table
    def distances(self) -> DataFrame:
        return with_distance_from_birth(self.segments, self.spine, self.heavy_members)

    @table
    def picks(self) -> DataFrame:
        return pick_coverage(self.distances, spread=bool(self.heavy_members))

    @cached_property
    def newborn_matches(self) -> DataFrame:
        claims = (self.sources[name] for name in CODED_CLAIMS)
        return find_newborn_matches(
            *claims, self.spine, self.sources.heavy_ids(*CLAIM_TABLES)
        )

    @table
    def newborn_hits(self) -> DataFrame:
        return deduplicate_diagnoses(self.newborn_matches)

    @table
    def newborn_timing(self) -> DataFrame:
        # Duplicates do not affect the timing, so only deduplicate when the hits are being stored anyway.
        return compute_newborn_claim_timing(
            self.newborn_hits if self.output_dir else self.newborn_matches
        )

    @table
    def any_claim_timing(self) -> DataFrame:
        return compute_any_claim_timing(
            find_early_lines(
                self.sources.large("medical_adj"), self.spine, self.config
            ),
            self.config,
        )

    @cached_property
    def coverage_records(self) -> DataFrame:
        """The columns of `records` that do not depend on claims."""
        return with_coverage(self.spine, self.picks)

    @cached_property
    def newborn_records(self) -> DataFrame:
        """The columns of `records` that cover enrollment and newborn-code claims."""
        return with_newborn_claims(self.coverage_records, self.newborn_timing)

    @cached_property
    def any_claim_records(self) -> DataFrame:
        """The columns of `records` that do not depend on diagnoses or code lists."""
        return with_any_claims(
            self.coverage_records, self.any_claim_timing, self.config
        )

    @table
    def records(self) -> DataFrame:
        return with_any_claims(self.newborn_records, self.any_claim_timing, self.config)
