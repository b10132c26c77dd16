"""Helpers for building column expressions over arrays. All of them run inside the JVM."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise evaluate it per reference in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, so that downstream filters on them do not recompute it."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, explode(array(struct)))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def index_range(n: Column) -> Column:
    """Return the array of integers from 0 to ``n - 1``, or an empty array if ``n`` is not positive."""
    return when(n > 0, sequence(lit(0), n - 1)).otherwise(array().cast("array<int>"))


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def cumulative_sum(values: Column) -> Column:
    """Return inclusive prefix sums. Uses stride doubling because appending one element at a time is quadratic."""

    def add_stride(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def accumulate(initial: Column) -> Column:
        return aggregate(
            index_range(ceil(log2(size(initial))).cast("int")), initial, add_stride
        )

    return let(values, accumulate)
