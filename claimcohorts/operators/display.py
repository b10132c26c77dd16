"""Format result tables for display."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, format_number, lit

from claimcohorts.functions.numbers import format_count

COUNT_COLUMN = re.compile(r"n|n_.+|vital_n|diff(_.+)?")
# Column metadata that marks a ``pct_`` column as scaled 0-100 rather than 0-1.
PERCENT_METADATA = {"unit": "percent"}


def format_measures(df: DataFrame) -> DataFrame:
    """Format counts as ``1,234``, proportions as ``12.3%`` and other ratios to two decimals, based on column name."""
    formatted: dict[str, Column] = {}
    for column, dtype in df.dtypes:
        if dtype == "double" and "pct" in column.split("_"):
            percent = col(column) * (
                1 if df.schema[column].metadata == PERCENT_METADATA else 100
            )
            formatted[column] = concat(format_number(percent, 1), lit("%"))
        elif dtype == "double":
            formatted[column] = format_number(col(f"`{column}`"), 2)
        elif dtype in ("int", "bigint") and COUNT_COLUMN.fullmatch(column):
            formatted[column] = format_count(column)
    return df.withColumns(formatted)
