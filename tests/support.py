"""Helpers for building small inputs and for comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimcohorts.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "array<date>": pa.list_(pa.date32()),
    "array<string>": pa.list_(pa.string()),
}
DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def get_data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """A frame from tuples, with a schema such as ``"pers_id bigint, dob date"``."""
    columns = dict(field.split() for field in schema.split(", "))
    return spark.createDataFrame(
        _create_arrow_table(
            columns, [dict(zip(columns, row, strict=True)) for row in rows]
        )
    )


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all source tables into a folder. Tables and values that are not given are empty or null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_table(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_create_arrow_table(SCHEMAS[table_name], rows), path)


def _create_arrow_table(
    columns: Mapping[str, str], rows: Sequence[Mapping]
) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def run_sql(folder: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query against the tables in a folder and return its (column, type) pairs and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(query)
        dtypes = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes, strict=True)), result.fetchall()


def assert_matches_sql(actual: DataFrame, folder: str, query: str) -> None:
    expected_dtypes, expected_rows = run_sql(folder, query)
    assert actual.dtypes == expected_dtypes
    assert_rows(actual, expected_rows)


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = _collect_sorted_rows(actual)
    expected_rows = _collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every action run in the block. The yielded list is populated on exit."""

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .toIndexedSeq()
        )
        return [executions.apply(i) for i in range(executions.size())]

    last_execution_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    plans = []
    yield plans
    plans.extend(
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_execution_id
    )


def get_input_table_paths(df: DataFrame) -> set[Path]:
    return {Path(file.removeprefix("file://")).parent for file in df.inputFiles()}


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the DataFrame and count the rows written by shuffles that include the given column."""
    return _sum_plan_metric(df, "Exchange", column, "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Execute the DataFrame and count the rows read by Parquet scans that include the given column."""
    return _sum_plan_metric(df, "Scan parquet", column, "numOutputRows")


def _sum_plan_metric(df: DataFrame, node_prefix: str, column: str, metric: str) -> int:
    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        is_match = (
            node.nodeName().startswith(node_prefix)
            and column in node.schema().fieldNames()
        )
        node_value = node.metrics().apply(metric).value() if is_match else 0
        children = node.children()
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def _collect_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 9) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
