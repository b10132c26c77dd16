"""Subtotals, proportions and frequency tables.

The window expressions in this module are intended for already aggregated tables.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    try_divide,
    when,
)

from claimcohorts.functions.payers import TOTAL, map_not_enrolled_to_other


def with_total(df: DataFrame, group_col: str = "ins") -> DataFrame:
    """Duplicate each row into a Total group, so that one aggregation yields both subtotals and the total."""
    return df.withColumn(group_col, explode(array(col(group_col), lit(TOTAL))))


def period_label(years: tuple[int, int]) -> str:
    return f"{years[0]}-{years[1]}"


def with_pooled_period(
    df: DataFrame, column: str, pooled_years: tuple[int, int]
) -> DataFrame:
    """Cast the year ``column`` to string and duplicate rows within ``pooled_years`` under that period's label."""
    pooled = when(col(column).between(*pooled_years), period_label(pooled_years))
    return df.withColumn(
        column, explode(array(col(column).cast("string"), pooled))
    ).where(isnotnull(column))


def with_empty_group(df: DataFrame, group_col: str, label: str) -> DataFrame:
    """Add an otherwise null placeholder row, so that the group is reported even if it is empty."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(label).alias(group_col)
    )
    return df.unionByName(placeholder, allowMissingColumns=True)


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def sum_by_published_payer(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum by the payer groups used in published birth counts, mapping the unenrolled to Other and adding Total.

    Total is the sum of the payer rows, so a person listed under two payers is counted twice.
    """
    return sum_by(
        with_total(df.withColumn("ins", map_not_enrolled_to_other("ins"))),
        [*keys, "ins"],
        measures,
    )


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, with each one's mapping key in a leading ``label_col`` column."""
    labelled = (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    return reduce(DataFrame.unionByName, labelled)


def share_of_group(value_col: str, *keys: str) -> Column:
    """Return each value's share of its group total, or of the grand total without keys. Null if the total is 0."""
    return try_divide(value_col, F.sum(value_col).over(Window.partitionBy(*keys)))


def ratio_to_row(value_col: str, is_baseline: Column, *keys: str) -> Column:
    """Divide each value by its group's baseline value. Null if the baseline is 0 or missing."""
    return try_divide(
        value_col,
        F.max(when(is_baseline, col(value_col))).over(Window.partitionBy(*keys)),
    )


def running_total(value_col: str, order_by: str, *keys: str) -> Column:
    return F.sum(value_col).over(Window.partitionBy(*keys).orderBy(order_by))


def sum_where(value_col: str, condition: Column) -> Column:
    """Sum over a group's rows that match ``condition``, returning 0 rather than null if none match."""
    return F.sum(when(condition, col(value_col)).otherwise(0))


def count_values(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows per ``value`` of each column in a single pass, including nulls. ``profile`` holds the column name."""
    string_df = df.select(*(col(column).cast("string") for column in columns))
    unpivoted = string_df.unpivot([], list(columns), "profile", "value")
    return unpivoted.groupBy("profile", "value").agg(count("*").alias("n"))
