"""Attrition funnels for sequential filters, and sensitivity analysis of their thresholds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    first,
    lag,
    lit,
    sequence,
    try_divide,
    when,
)

from claimcohorts.operators.summaries import sum_where


def explode_stages_reached(df: DataFrame, filters: Sequence[Column]) -> DataFrame:
    """Emit each row once per ``stage_num`` it reaches: 0 for all rows, n for those passing the first n filters."""
    pass_flags = (
        when(condition, 1).otherwise(0) for condition in accumulate(filters, and_)
    )
    return df.withColumn(
        "stage_num", explode(sequence(lit(0), sum(pass_flags, lit(0))))
    )


def with_stage_effects(
    counts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """After each measure column, add its change from the previous stage and its ratio to the first stage."""
    by_stage = Window.partitionBy(*keys).orderBy("stage_num")
    columns: list[Column | str] = []
    for column in counts.columns:
        columns.append(column)
        if column in measures:
            columns.append(
                (col(column) - lag(column).over(by_stage)).alias(f"{column}_drop")
            )
            columns.append(
                try_divide(column, first(column).over(by_stage)).alias(
                    f"{column}_pct_of_base"
                )
            )
    return counts.select(*columns)


def compute_attrition(
    steps: Mapping[str, DataFrame], key: str, count_col: str
) -> DataFrame:
    """Count distinct non-null keys per step, with the number ``dropped`` since the previous step and ``pct_kept``."""
    step_counts = (
        df.agg(
            lit(step_num).alias("step_num"),
            lit(label).alias("step"),
            count_distinct(key).alias(count_col),
        )
        for step_num, (label, df) in enumerate(steps.items(), start=1)
    )
    by_step = Window.orderBy("step_num")
    return reduce(DataFrame.union, step_counts).withColumns(
        {
            "dropped": lag(count_col).over(by_step) - col(count_col),
            "pct_kept": try_divide(count_col, first(count_col).over(by_step)),
        }
    )


@dataclass(frozen=True)
class Threshold:
    """An upper bound on the ``days`` column, evaluated at each of ``settings`` and reported as ``name``."""

    name: str
    days: str
    settings: Sequence[int]
    days_per_unit: int = 1

    def lowest_setting_met(self) -> Column:
        cases = (
            f"WHEN `{self.days}` <= {n * self.days_per_unit:d} THEN {n:d}"
            for n in sorted(self.settings)
        )
        return expr(f"CASE {' '.join(cases)} END")


def sweep_thresholds(
    df: DataFrame, keys: Sequence[str], **thresholds: Threshold
) -> DataFrame:
    """Count each group's rows at every combination of threshold settings, including zero counts.

    ``n_all`` is the group size. Each keyword names a count of the rows that meet its threshold and all
    preceding ones. Rows are pre-aggregated by the lowest settings they meet, so only that small
    aggregate, rather than every person, is exploded over the grid.
    """
    min_settings = (
        limit.lowest_setting_met().alias(f"_needs_{limit.name}")
        for limit in thresholds.values()
    )
    grid = df.groupBy(*keys, *min_settings).agg(count("*").alias("_n"))
    for limit in thresholds.values():
        grid = grid.withColumn(limit.name, explode(lit(list(limit.settings))))
    conditions = accumulate(
        (
            col(f"_needs_{limit.name}") <= col(limit.name)
            for limit in thresholds.values()
        ),
        and_,
    )
    return grid.groupBy(*keys, *(limit.name for limit in thresholds.values())).agg(
        F.sum("_n").alias("n_all"),
        *(
            sum_where("_n", condition).alias(name)
            for name, condition in zip(thresholds, conditions, strict=True)
        ),
    )
