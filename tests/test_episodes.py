import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count

from claimcohorts.operators import episodes
from claimcohorts.operators.episodes import SpanMergeRule
from claimcohorts.operators.timelines import event_gaps, number_washout_periods
from tests.support import assert_rows, create_df

SPANS_SCHEMA = "person bigint, first date, last date, claim bigint"


def january_date(day_of_month: int | None) -> date | None:
    return (
        None if day_of_month is None else date(2020, 12, 31) + timedelta(day_of_month)
    )


def reference_episode_labels(spans: list[tuple], max_gap_days: int) -> list[tuple]:
    labelled_spans = []
    sorted_spans = sorted(
        spans, key=lambda span: [(value is None, value) for value in span]
    )
    for _, person_spans in groupby(sorted_spans, key=lambda span: span[0]):
        episode_id, end_dates = 0, []
        for person_id, start, end, claim_id in person_spans:
            episode_id += not end_dates or (
                start is not None and (start - max(end_dates)).days > max_gap_days
            )
            end_dates += [end] if end else []
            labelled_spans.append((person_id, start, end, claim_id, episode_id))
    return labelled_spans


def test_assigns_episode_ids_to_edge_case_spans(spark):
    cases = [
        (1, 1, 10, 1, 1),
        (1, 2, 3, 2, 1),  # nested in the previous span
        (
            1,
            11,
            11,
            3,
            1,
        ),  # adjacent to the running max end date, not the previous row's
        (1, 13, 14, 4, 2),
        (1, None, None, 5, 2),  # null dates sort last and do not start a new episode
        (2, 1, None, 6, 1),
        (2, 1, None, 7, 2),  # no preceding row has an end date
        (2, 2, 2, 8, 3),
        (3, 9, 4, 9, 1),
        (3, 9, 4, 9, 2),  # a reversed span does not merge even with its duplicate
        (3, 9, 9, 10, 3),
        (3, 9, None, 11, 3),
    ]
    expected = [
        (person_id, january_date(start), january_date(end), *rest)
        for person_id, start, end, *rest in cases
    ]
    spans_df = create_df(spark, SPANS_SCHEMA, [row[:-1] for row in expected])
    assert_rows(
        SpanMergeRule(["person"], "first", "last", 1, ["claim"]).label(spans_df),
        expected,
    )


@pytest.mark.parametrize(
    "gap, max_window_rows", [(0, 10_000), (1, 10_000), (5, 10_000), (1, 1)]
)
def test_labels_match_reference_implementation(
    spark_at_scale, monkeypatch, gap, max_window_rows
):
    monkeypatch.setattr(episodes, "MAX_WINDOW_ROWS", max_window_rows)
    rng = random.Random(gap)
    spans = []
    for _ in range(6000):
        person_id = rng.choice([0, rng.randrange(700), rng.randrange(700)])
        start = rng.randrange(0, 40, 3)
        end_choices = [None, start - 7, start - 2, start - 1, start, start + 2]
        spans.append(
            (
                person_id,
                january_date(rng.choice([start] * 5 + [None])),
                january_date(rng.choice(end_choices)),
                rng.randrange(3),
            )
        )
    spans_df = create_df(spark_at_scale, SPANS_SCHEMA, spans).repartition(5)
    assert_rows(
        SpanMergeRule(["person"], "first", "last", gap, ["claim"]).label(spans_df),
        reference_episode_labels(spans, gap),
    )


def test_undated_spans_exceeding_window_limit_are_numbered_in_order(spark):
    spans_df = spark.range(3 * episodes.MAX_WINDOW_ROWS).selectExpr(
        "1 AS person", "date(NULL) AS first", "id AS claim"
    )
    labelled_df = SpanMergeRule(["person"], "first", "last", 1, ["claim"]).label(
        spans_df.withColumn("last", col("first"))
    )
    assert (
        labelled_df.where("episode_id = claim + 1").count()
        == labelled_df.count()
        == spans_df.count()
    )


def test_hot_key_calendar_has_one_row_per_distinct_date(spark):
    dates_df = spark.range(100_000).selectExpr(
        "date_add(DATE '2021-01-01', int(id % 50)) AS first"
    )
    spans_df = dates_df.selectExpr("1 AS person", "first", "first AS last")
    assert (
        SpanMergeRule(["person"], "first", "last", 1).calendar(spans_df).count() == 50
    )


def test_same_day_events_have_zero_day_gaps(spark):
    daily_counts = [
        (1, january_date(1), 3),
        (1, january_date(11), 1),
        (2, january_date(5), 1),
    ]
    events_df = create_df(spark, "person int, on date, n bigint", daily_counts)
    assert_rows(
        event_gaps(events_df, ["person"], "on", col("n")), [(1, 0, 2), (1, 10, 1)]
    )


def test_washout_is_measured_from_period_start(spark):
    period_by_day = {1: 1, 200: 1, 270: 1, 271: 2, 540: 2, 541: 3, 2000: 4}
    events_df = create_df(
        spark,
        "person int, on date",
        [(1, january_date(n)) for n in [*period_by_day, 200, None]],
    )
    periods_df = number_washout_periods(
        events_df, "person", "on", 270, count("*").alias("n")
    )
    assert_rows(
        periods_df,
        [
            (1, january_date(n), 2 if n == 200 else 1, period)
            for n, period in period_by_day.items()
        ],
    )
