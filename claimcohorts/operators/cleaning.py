"""Cleaning and validation of tables before they are written."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from claimcohorts.functions.numbers import parse_integer
from claimcohorts.functions.text import clean_text
from claimcohorts.sources.schemas import SourceError

MAX_ERROR_EXAMPLES = 5


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Normalize every string column to ASCII letters and punctuation, and collapse whitespace."""
    return df.withColumns(
        {
            column: clean_text(col(column))
            for column, dtype in df.dtypes
            if dtype == "string"
        }
    )


def to_integer_or_fail(df: DataFrame, column: str) -> DataFrame:
    """Parse a string column as integers. Empty strings become null; malformed values raise `SourceError` eagerly."""
    is_invalid = (col(column) != "") & parse_integer(column).isNull()
    if invalid_rows := df.where(is_invalid).select(column).take(MAX_ERROR_EXAMPLES):
        raise SourceError(
            f"{column} is not numeric: {', '.join(repr(row[0]) for row in invalid_rows)}"
        )
    return df.withColumn(column, parse_integer(column))


def require_unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise `SourceError` if any key is null or duplicated."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("n_rows"))
    is_invalid = " OR ".join(
        ["n_rows > 1", *(f"`{column}` IS NULL" for column in keys)]
    )
    if invalid_keys := key_counts.where(is_invalid).take(MAX_ERROR_EXAMPLES):
        raise SourceError(
            f"null or repeated key: {[row.asDict() for row in invalid_keys]}"
        )
    return df
