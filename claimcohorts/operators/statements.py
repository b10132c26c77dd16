"""Run user-supplied SQL against named DataFrames. The SQL is passed to Spark's parser unmodified."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import count

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)


def run_query(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object],
) -> DataFrame:
    """Run a query against the named ``tables``, binding ``parameters`` to its ``:name`` markers.

    A parameter can also name a column or table, as in ``IDENTIFIER(:flag)``. The tables are registered as
    temp views in a cloned session, so the query sees the caller's views, functions and settings, but
    neither it nor a concurrent query can modify them. Commands such as DROP or INSERT are rejected.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    create_dataset = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset").ofRows
    for name, df in tables.items():
        create_dataset(
            cloned_session._jsparkSession, df._jdf.logicalPlan()
        ).createOrReplaceTempView(name)
    try:
        # Spark executes commands eagerly, so validate with DESCRIBE QUERY, which accepts only queries.
        cloned_session.sql(f"DESCRIBE QUERY {statement}", dict(parameters))
    except ParseException as error:
        raise ValueError(f"not a single, well-formed query: {error}") from error
    return cloned_session.sql(statement, dict(parameters))


def to_storable(df: DataFrame, reserved: Iterable[str] = ()) -> DataFrame:
    """Make a query result writable to files by applying `deduplicate_names` and `to_storable_type`."""
    renamed = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    cast_cols = (
        col(field.name).cast(to_storable_type(field.dataType))
        for field in renamed.schema
    )
    return renamed.select(*cast_cols).toDF(*deduplicate_names(df.columns, reserved))


def to_storable_type(data_type: DataType) -> DataType:
    """Recursively deduplicate field names and map null, calendar interval and empty struct types to string."""
    match data_type:
        case NullType() | CalendarIntervalType() | StructType(fields=[]):
            return StringType()
        case ArrayType():
            return ArrayType(to_storable_type(data_type.elementType))
        case MapType():
            return MapType(
                to_storable_type(data_type.keyType),
                to_storable_type(data_type.valueType),
            )
        case StructType():
            named_fields = zip(
                deduplicate_names(data_type.names), data_type.fields, strict=True
            )
            return StructType(
                [
                    StructField(name, to_storable_type(field.dataType))
                    for name, field in named_fields
                ]
            )
    return data_type


def deduplicate_names(names: Sequence[str], reserved: Iterable[str] = ()) -> list[str]:
    """Append the first available suffix (``_2``, ``_3``, ...) to each reserved or duplicate name.

    Comparison is case-insensitive. Names without a conflict are left unchanged.
    """
    used = {name.lower() for name in reserved}
    original = {name.lower() for name in names}
    unique_names = []
    for name in names:
        candidates = (f"{name}_{suffix}" for suffix in count(2))
        available = (
            alias
            for alias in candidates
            if alias.lower() not in used and alias.lower() not in original
        )
        unique_names.append(next(available) if name.lower() in used else name)
        used.add(unique_names[-1].lower())
    return unique_names
