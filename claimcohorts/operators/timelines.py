"""Consecutive runs, gaps and washout periods in each key's timeline.

Each operator first aggregates to one row per key and month or day. Window partition sizes are
therefore bounded by the date range, regardless of how many input rows a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count_if,
    datediff,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from claimcohorts.operators.joins import SALTS_PER_PARTITION
from claimcohorts.session import shuffle_partitions


def mark_month_runs(
    df: DataFrame,
    keys: Sequence[str],
    month_col: str,
    *measures: Column,
    spread: bool = False
) -> DataFrame:
    """Aggregate ``measures`` per key and month, and label runs of consecutive months (gaps and islands).

    ``month_col`` is an index that increases by 1 each month. Consecutive months share a ``run`` id, and a
    key's later runs have larger ids. The result is partitioned by the first key, so downstream operations
    on that key need no shuffle. If the first key may be skewed, set ``spread`` to partition by all keys.
    """
    months = (
        df.groupBy(*keys, month_col)
        .agg(*measures)
        .repartition(*(keys if spread else keys[:1]))
    )
    return months.withColumn(
        "run",
        col(month_col)
        - row_number().over(Window.partitionBy(*keys).orderBy(month_col)),
    )


def mark_merged_runs(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, *measures: Column
) -> DataFrame:
    """Label runs like `mark_month_runs` for possibly overlapping month ranges from ``start_col`` to ``end_col``.

    The result has one row per key and start month, with the latest end month and the ``measures``.
    """
    intervals = df.groupBy(*keys, start_col).agg(
        F.max(end_col).alias(end_col), *measures
    )
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = intervals.withColumn("run", col(start_col) > max_previous_end + 1)
    return with_gap_flag.withColumn("run", count_if("run").over(window))


def pick_nearest(
    candidates: DataFrame,
    key: str,
    distance_col: str,
    tiebreakers: Sequence[Column | str],
    salt_by: str | None = None,
) -> DataFrame:
    """Return each key's nearest candidate, with the total ``n_candidates`` and the ``n_tied`` at that distance.

    A key's candidates are ranked in one task, so they should be few, such as runs of months. If a column can cause
    skew, pass it as ``salt_by``: candidates are salted on it, and only the nearest per salt enters the final ranking.
    """

    def select_nearest(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols)
        ranked = df.withColumns(
            {
                "_rank": row_number().over(window.orderBy(distance_col, *tiebreakers)),
                "n_tied": F.sum("n_tied").over(window.orderBy(distance_col)),
                "n_candidates": F.sum("n_candidates").over(window),
            }
        )
        return ranked.where("_rank = 1").drop("_rank")

    with_counts = candidates.selectExpr("*", "1L AS n_tied", "1L AS n_candidates")
    if salt_by:
        n_salts = SALTS_PER_PARTITION * shuffle_partitions(candidates.sparkSession)
        with_counts = select_nearest(
            with_counts, key, pmod(xxhash64(salt_by), lit(n_salts))
        )
    return select_nearest(with_counts, key)


def days_since_previous(
    df: DataFrame, keys: Sequence[str], date_col: str, *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` per key and date, and add ``days_since`` the key's previous date."""
    previous_date = lag(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        df.groupBy(*keys, date_col)
        .agg(*measures)
        .withColumn("days_since", datediff(date_col, previous_date))
    )


def event_gaps(
    events: DataFrame, keys: Sequence[str], date_col: str, weight: Column
) -> DataFrame:
    """Return the intervals between each key's consecutive events, as ``n`` intervals of ``gap_days`` per row.

    Each input row represents ``weight`` events. Events on the same date are 0 days apart.
    """
    daily = days_since_previous(events, keys, date_col, F.sum(weight).alias("n_events"))
    intervals = daily.select(
        *keys, expr("stack(2, days_since, 1L, 0, n_events - 1) AS (gap_days, n)")
    )
    return intervals.where("gap_days IS NOT NULL AND n > 0")


def number_washout_periods(
    df: DataFrame, key: str, date_col: str, washout_days: int, *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` per key and non-null date, and assign a 1-based washout ``period_no``.

    A key's first date starts a period covering all dates fewer than ``washout_days`` days later; the first
    date after that starts the next. Each start depends on the previous one, which a window function cannot
    express, so the starts are computed by folding over an array of the key's distinct dates.
    """
    daily = df.where(isnotnull(date_col)).groupBy(key, date_col).agg(*measures)
    timelines = daily.groupBy(key).agg(
        sort_array(collect_list(struct(*daily.columns[1:]))).alias("_days")
    )

    def append_if_new_period(acc: Column, event_date: Column) -> Column:
        in_current_period = (
            datediff(event_date, try_element_at(acc, lit(-1))) < washout_days
        )
        return when(in_current_period, acc).otherwise(array_append(acc, event_date))

    period_starts = aggregate(
        col("_days")[date_col], array().cast("array<date>"), append_if_new_period
    )
    exploded = timelines.withColumn("_openings", period_starts).select(
        key, "_openings", inline("_days")
    )
    period_no = size(F.filter("_openings", lambda start: start <= col(date_col)))
    return exploded.withColumn("period_no", period_no.cast("bigint")).drop("_openings")
