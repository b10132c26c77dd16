"""Column expressions for parsing, binning and formatting numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    col,
    concat,
    expr,
    format_number,
    lit,
    pmod,
    try_divide,
    when,
)

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_integer(text_col: str) -> Column:
    """Parse a decimal string as an integer, truncating any fraction. Return null for invalid input."""
    number = col(text_col).try_cast("decimal(38, 20)").try_cast("int")
    return when(col(text_col).rlike(DECIMAL_PATTERN), number)


def bin_start(value_col: str, width: int) -> Column:
    """Return the lower edge of a value's fixed-width bin. Negative values round down."""
    return col(value_col) - pmod(value_col, lit(width))


def band_number(value_col: str, edges: Sequence[int]) -> Column:
    """Return a value's 1-based band number. Each edge is the inclusive lower bound of the next band."""
    return sum(((col(value_col) >= edge).cast("int") for edge in edges), lit(1))


def cap_value(value: Column, cap: int) -> Column:
    """Clip values to a maximum of ``cap``. Unlike ``least``, this preserves nulls."""
    return when(value > cap, cap).otherwise(value)


def flag_within_limit(days_col: str, limit: int) -> Column:
    """Return 1 if ``days_col`` is at most ``limit``, or 0 if it is greater or null."""
    return expr(f"if(`{days_col}` <= {limit:d}, 1, 0)")


def exact_percent(count_col: str, total_col: str) -> Column:
    """Return 100 * count / total as a decimal, so rounding ties are exact. Return null if the total is 0."""
    return try_divide(
        col(count_col).cast("decimal(19, 0)") * 100,
        col(total_col).cast("decimal(19, 0)"),
    )


def format_count(count_col: str) -> Column:
    """Format a count as ``1,234``, regardless of locale."""
    return format_number(count_col, 0)


def format_percent(count_col: str, total_col: str) -> Column:
    """Format a ratio of counts as ``12.3%``, using half-even rounding."""
    return concat(
        bround(exact_percent(count_col, total_col), 1).cast("string"), lit("%")
    )
