"""Column expressions for ages, YYYYMM months and date differences."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, greatest, lit


def _as_yyyymmdd(date_col: str) -> str:
    return (
        f"(year(`{date_col}`) * 10000L + month(`{date_col}`) * 100 + day(`{date_col}`))"
    )


def age_years(as_of_col: str, dob_col: str) -> Column:
    """Return the age in completed years at ``as_of_col``. Before birth, return the negated full years remaining.

    A 29 February birthday has not passed on 28 February. Unlike ``months_between``, comparing dates
    as YYYYMMDD integers handles this correctly. It is also independent of the session time zone.
    """
    return expr(f"int(({_as_yyyymmdd(as_of_col)} - {_as_yyyymmdd(dob_col)}) div 10000)")


def is_valid_yrmon(yrmon_col: str) -> Column:
    """Check whether a number is a six-digit YYYYMM with a month from 01 to 12."""
    return expr(
        f"`{yrmon_col}` BETWEEN 100001 AND 999912 AND `{yrmon_col}` % 100 BETWEEN 1 AND 12"
    )


def to_yrmon(date_col: str) -> Column:
    """Convert a date to a YYYYMM integer."""
    return expr(f"year(`{date_col}`) * 100L + month(`{date_col}`)")


def month_index(date_col: str) -> Column:
    """Convert a date to a month index that is consecutive across year boundaries."""
    return expr(f"year(`{date_col}`) * 12 + month(`{date_col}`) - 1")


def yrmon_index(yrmon_col: str) -> Column:
    """Convert a valid YYYYMM integer to its `month_index`."""
    return expr(f"int(`{yrmon_col}` div 100 * 12 + `{yrmon_col}` % 100 - 1)")


def month_start(index_col: str) -> Column:
    """Return the first day of the month for a `month_index`."""
    return expr(f"make_date(int(`{index_col}` div 12), `{index_col}` % 12 + 1, 1)")


def days_outside_interval(date_col: str, start_col: str, end_col: str) -> Column:
    """Return the days from ``date_col`` to the nearest bound of a closed interval, or 0 if inside it."""
    return greatest(datediff(start_col, date_col), datediff(date_col, end_col), lit(0))
