"""Merge date spans into numbered episodes (gaps and islands) without sorting all of a key's rows in one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    isnull,
    row_number,
    struct,
    when,
)

from claimcohorts.operators.joins import lookup_join
from claimcohorts.operators.ranking import with_block_position
from claimcohorts.sources.scratch import materialize

MAX_WINDOW_ROWS = 10_000
_CALENDAR_COLUMNS = ("_latest_end", "_n_opened", "_last_episode")


@dataclass(frozen=True)
class SpanMergeRule:
    """Rule for merging each key's date spans into episodes.

    Rows are ordered by ``start``, ``end`` and ``ties``, nulls last. A row starts a new episode if no
    earlier row has an end date, or if it starts more than ``gap`` days after the latest earlier end.
    All other rows, including those with null dates, join the current episode. ``gap`` is a number of
    days or the name of one of the ``keys``, and keys must not be null.

    A window partitioned by key would send all rows of a skewed placeholder id to one task. Distinct
    start dates per key are bounded, so the sequential step runs on one row per key and date, and the
    result is joined back to the rows by date.
    """

    keys: Sequence[str]
    start: str
    end: str
    gap: int | str
    ties: Sequence[str] = ()

    def calendar(self, spans: DataFrame) -> DataFrame:
        """Return one row per key and start date, with the daily and cumulative counts of episodes started.

        No episode starts on a date within ``gap`` of an earlier span. On other dates, rows start episodes
        until one covers the date itself: first each reversed span, then the first valid one. Spans with a
        null end sort last, so they start episodes only on a date that has no valid span.
        """
        daily_stats = spans.groupBy(*self.keys, self.start).agg(
            F.max(self.end).alias("_latest_end"),
            (count(self.end) - count_if(self._reached_by(self.end))).alias(
                "_n_reversed"
            ),
            count("*").alias("_n_spans"),
        )
        by_start = Window.partitionBy(*self.keys).orderBy(asc_nulls_last(self.start))
        preceding_days = by_start.rowsBetween(Window.unboundedPreceding, -1)
        n_opened = (
            when(self._reached_by("_earlier_end"), 0)
            .when(self._reached_by("_latest_end"), expr("_n_reversed + 1"))
            .otherwise(col("_n_spans"))
        )
        return (
            daily_stats.withColumn(
                "_earlier_end", F.max("_latest_end").over(preceding_days)
            )
            .withColumn("_n_opened", n_opened)
            .withColumn("_last_episode", F.sum("_n_opened").over(by_start))
            .select(*self.keys, self.start, *_CALENDAR_COLUMNS)
        )

    def attach(self, spans: DataFrame, calendar: DataFrame) -> DataFrame:
        """Join any columns the caller added to ``calendar`` onto the spans, by key and start date."""
        return self._join_days(spans, calendar).drop(*_CALENDAR_COLUMNS)

    def label(self, spans: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
        """Add ``episode_id``, numbered from 1 per key. ``spans`` is read several times.

        Callers may pass a modified `calendar`: added columns are joined onto the rows, and
        removing a key entirely drops that key's rows.
        """
        if calendar is None:
            calendar = materialize(self.calendar(spans), "calendar")
        starts_multiple = expr("_n_opened > 1")
        is_invalid = ~self._reached_by(self.end)
        follows_valid_span = isnull(self.end) & self._reached_by("_latest_end")
        needs_rank = starts_multiple & is_invalid & ~follows_valid_span

        # Nearly all rows belong to their day's last episode. Only rows that start their own episode need ranking.
        merged = self._join_days(spans, calendar).where(~needs_rank)
        to_rank = self._join_days(
            spans.where(is_invalid), calendar.where(starts_multiple)
        ).where(needs_rank)
        ranked = merged.withColumn("position", expr("_n_opened")).union(
            self._number_within_days(to_rank, calendar)
        )
        episode_id = expr("_last_episode - _n_opened + position")
        return ranked.withColumn("episode_id", episode_id).drop(
            *_CALENDAR_COLUMNS, "position"
        )

    def _number_within_days(self, df: DataFrame, calendar: DataFrame) -> DataFrame:
        """Add ``position`` within each key and start date, using a plain window if all partitions are small enough."""
        day_keys = [*self.keys, self.start]
        order = [asc_nulls_last(column) for column in (self.end, *self.ties)]
        if calendar.where(f"_n_opened > {MAX_WINDOW_ROWS}").isEmpty():
            return df.withColumn(
                "position",
                row_number().over(Window.partitionBy(*day_keys).orderBy(*order)),
            )
        return with_block_position(df, day_keys, order).drop("block_size")

    def _reached_by(self, end_col: str) -> Column:
        """Check that ``end_col`` is set and the start date is null or at most ``gap`` days after it. Never null."""
        gap = f"`{self.gap}`" if isinstance(self.gap, str) else f"{self.gap:d}"
        return expr(
            f"`{end_col}` IS NOT NULL AND (`{self.start}` IS NULL OR datediff(`{self.start}`, `{end_col}`) <= {gap})"
        )

    def _join_days(self, spans: DataFrame, calendar: DataFrame) -> DataFrame:
        # Wrap the date in a struct to make the join key null-safe.
        day_key = struct(self.start)
        lookup = calendar.withColumn("_day", day_key).drop(self.start)
        return lookup_join(
            spans.withColumn("_day", day_key), lookup, [*self.keys, "_day"]
        ).drop("_day")
