"""Extract all claims around each delivery and birth, linked to their cohort member, for downstream studies."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
)
from pyspark.sql.types import StructType

from claimcohorts.plans.deliveries import DeliveryJob, filter_analysis_years
from claimcohorts.plans.infants import InfantJob
from claimcohorts.plans.job import Run
from claimcohorts.session import run_concurrently
from claimcohorts.sources.person_tables import PersonTable
from claimcohorts.sources.scratch import materialize, passing_scratch
from claimcohorts.sources.store import VersionedFolder
from claimcohorts.sources.tables import CODED_CLAIMS

MEMBER = ["cohort", "pers_id", "episode_id"]
# The date-of-service column of each claim table.
SERVICE_DAYS = {"medical_adj": "dos_from", "med_dx": "dos"}
# Claims join members on person and period, which caps the fan-out per row at this value even for placeholder IDs.
PERIOD_DAYS = 128


@dataclass(frozen=True)
class DayWindow:
    """Inclusive range of days around a member's index date for which claims are extracted."""

    before: int
    after: int

    def __post_init__(self) -> None:
        if min(self.before, self.after) < 0:
            raise ValueError("a window has to hold its index date")


WINDOWS = {"delivery": DayWindow(270, 400), "infant": DayWindow(0, 400)}


def cohort_members(run: Run) -> DataFrame:
    """Return deliveries in the analysis years and infants, each with an ``index_dt``. Infants get ``episode_id`` 0."""
    summaries, spine = run_concurrently(
        run.sources.spark,
        [lambda: run.job(DeliveryJob).summaries, lambda: run.job(InfantJob).spine],
    )
    deliveries = filter_analysis_years(summaries, run.config)
    members = deliveries.selectExpr(
        "'delivery' AS cohort", "pers_id", "episode_id", "delivery_dt AS index_dt"
    )
    return members.union(spine.selectExpr("'infant'", "pers_id", "0L", "dob"))


def assign_member_date_ranges(members: DataFrame, window: DayWindow) -> DataFrame:
    """Assign non-overlapping date ranges, ``first_day`` to ``last_day``, to the members of one cohort.

    Where a person's windows overlap, each day is assigned to the nearest index date, with ties broken by
    the lowest ``episode_id``. Only adjacent index dates matter, so overlaps are resolved once here
    instead of for every claim.
    """
    deduplicated = members.groupBy("cohort", "pers_id", "index_dt").agg(
        F.min("episode_id").alias("episode_id")
    )
    window_spec = Window.partitionBy("cohort", "pers_id").orderBy("index_dt")
    member = struct("index_dt", "episode_id")

    def compute_max_offset(
        neighbour: Column, window_days: int, neighbour_window_days: int
    ) -> Column:
        gap_days = F.abs(datediff(neighbour["index_dt"], "index_dt"))
        midpoint = floor(
            (gap_days - (neighbour["episode_id"] < col("episode_id")).cast("int")) / 2
        )
        return least(
            lit(window_days), greatest(midpoint, gap_days - neighbour_window_days - 1)
        ).cast("int")

    days_before = compute_max_offset(
        lag(member).over(window_spec), window.before, window.after
    )
    days_after = compute_max_offset(
        lead(member).over(window_spec), window.after, window.before
    )
    return deduplicated.withColumns(
        {
            "first_day": date_sub("index_dt", days_before),
            "last_day": date_add("index_dt", days_after),
        }
    )


def rows_of_members(
    table: PersonTable, date_col: str, member_ranges: DataFrame
) -> DataFrame:
    """Return rows with ``date_col`` in a member's range, once per cohort, adding the member and ``days_from_index``."""

    def to_period(column: str) -> Column:
        return floor(unix_date(column) / PERIOD_DAYS)

    periods = explode(sequence(to_period("first_day"), to_period("last_day"))).alias(
        "_period"
    )
    lookup = member_ranges.select(
        "pers_id",
        periods,
        struct(*member_ranges.drop("pers_id").columns).alias("_member"),
    )
    candidates = table.pick(
        lookup,
        ["pers_id", "_period"],
        "inner",
        lambda df: df.withColumn("_period", to_period(date_col)),
    )
    member = col("_member")
    return candidates.where(
        col(date_col).between(member["first_day"], member["last_day"])
    ).select(
        *(f"`{name.replace('`', '``')}`" for name in table.rows.columns),
        *(
            member[name].alias(f"member_{name}")
            for name in ("cohort", "episode_id", "index_dt")
        ),
        datediff(date_col, member["index_dt"]).alias("days_from_index"),
    )


class ClaimsExtract(VersionedFolder):
    """A stored extract of three tables, which are replaced together: ``members``, ``medical_adj`` and ``med_dx``.

    The claim tables retain all columns and duplicate rows. Rows with a null service date are excluded.
    """

    def cut(self, run: Run, windows: Mapping[str, DayWindow] = WINDOWS) -> None:
        """Replace the extract with a new version covering the cohorts in ``windows``."""
        if not windows or windows.keys() - WINDOWS.keys():
            raise ValueError(f"give windows for some of the cohorts {sorted(WINDOWS)}")
        run.sources.require(*CODED_CLAIMS, "dob")

        def write_version(folder: str) -> dict:
            def write_table(name: str, df: DataFrame) -> DataFrame:
                df.write.parquet(f"{folder}/{name}")
                return self.spark.read.schema(df.schema).parquet(f"{folder}/{name}")

            def write_claims(name: str) -> DataFrame:
                return write_table(
                    name,
                    rows_of_members(
                        run.sources.large(name), SERVICE_DAYS[name], member_ranges
                    ),
                )

            members = write_table(
                "members", cohort_members(run).where(col("cohort").isin(*windows))
            )
            ranges = (
                assign_member_date_ranges(members.where(col("cohort") == name), window)
                for name, window in windows.items()
            )
            member_ranges = materialize(reduce(DataFrame.union, ranges), "days")
            claims = run_concurrently(
                self.spark, [partial(write_claims, name) for name in SERVICE_DAYS]
            )
            written_tables = zip(
                ("members", *SERVICE_DAYS), (members, *claims), strict=True
            )
            return {
                "schemas": {name: df.schema.jsonValue() for name, df in written_tables}
            }

        with passing_scratch():
            self._add_version(
                write_version,
                windows={cohort: asdict(window) for cohort, window in windows.items()},
            )

    def tables(self) -> dict[str, DataFrame]:
        version = self.newest()
        return {
            name: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{version.path}/{name}"
            )
            for name, schema in version.details["schemas"].items()
        }

    def summary(self) -> DataFrame:
        """Return each member's line, diagnosis and claim counts, and first and last claim day relative to the index date."""
        tables = self.tables()
        common_cols = (
            "member_cohort AS cohort",
            "pers_id",
            "member_episode_id AS episode_id",
            "clm_id",
            "days_from_index",
        )
        lines = tables["medical_adj"].selectExpr(*common_cols, "true AS is_line")
        claim_rows = lines.union(tables["med_dx"].selectExpr(*common_cols, "false"))
        counts = claim_rows.groupBy(*MEMBER).agg(
            expr("count_if(is_line) AS n_lines"),
            expr("count_if(NOT is_line) AS n_dx"),
            expr("count(DISTINCT clm_id) AS n_claims"),
            expr("min(days_from_index) AS first_day"),
            expr("max(days_from_index) AS last_day"),
        )
        return (
            tables["members"]
            .join(counts, MEMBER, "left")
            .fillna(0, ["n_lines", "n_dx", "n_claims"])
        )
