"""Schema definitions and validation for the input tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, isnotnull, raise_error, when

ID_COLUMNS = ("pers_id", "clm_id")

_CLAIM_HEADER = {
    "pers_id": "bigint",
    "clm_id": "bigint",
    "yr": "int",
    "payor_code": "int",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "medical_adj": {
        **_CLAIM_HEADER,
        "proc_cd": "string",
        "dos_from": "date",
        "dos_thru": "date",
        "admit_dt": "date",
        "discharge_dt": "date",
        "claim_type": "string",
        "load_dt": "date",
    },
    "med_dx": {**_CLAIM_HEADER, "dos": "date", "dx": "string", "load_dt": "date"},
    "dob": {
        "pers_id": "bigint",
        "dob_derv": "date",
        "mult_dob": "int",
        "dobs": "array<date>",
    },
    "agg_yr_plan": {
        "pers_id": "bigint",
        "yr": "int",
        "prim_med_plan": "string",
        "age": "int",
    },
    "agg_yrmon_plan": {
        "pers_id": "bigint",
        "yrmon": "bigint",
        "prim_med_plan": "string",
        "age": "int",
    },
    "codelists": {
        "tab": "string",
        "code_type": "string",
        "code": "string",
        "baby_count": "int",
        "source_sheet": "string",
    },
    "code_sheets": {"sheet": "string", "row_no": "bigint", "cells": "array<string>"},
    "submitter_info": {
        "payor_code": "string",
        "medicaid_plan": "string",
        "commercial_plan": "string",
    },
    "vital_stats": {
        "year": "int",
        "medicaid": "int",
        "private_insurance": "int",
        "self_pay": "int",
        "other": "int",
        "unknown_or_not_stated": "int",
        "total": "int",
    },
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
}

# The load date is needed only for the claims run-out profile and for merging late-arriving data.
OPTIONAL_COLUMNS = frozenset({"load_dt"})


class SourceError(ValueError):
    """Raised when an input is invalid."""


def declared_columns(
    table: str, id_types: Mapping[str, str] | None = None
) -> dict[str, str]:
    return {
        column: (id_types or {}).get(column, dtype)
        for column, dtype in SCHEMAS[table].items()
    }


def schema_of(table: str, id_types: Mapping[str, str] | None = None) -> str:
    """Return a table's declared schema as a DDL string, for readers that cannot infer one."""
    return ", ".join(
        f"`{column}` {dtype}"
        for column, dtype in declared_columns(table, id_types).items()
    )


def conform_to_schema(
    df: DataFrame, table: str, id_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Validate ``df`` against a table's declared schema and cast mismatched types, such as timestamps to dates.

    Column names are case-insensitive. Arrays may be JSON strings, as stored by databases with no array type.
    Undeclared columns pass through. A missing required column raises an error, because simply reading with
    an explicit schema would fill it with nulls and the study would silently produce an empty cohort.
    """
    expected = declared_columns(table, id_types)
    actual = {column.lower(): dtype for column, dtype in df.dtypes}
    if missing := [
        column
        for column in expected
        if column not in actual and column not in OPTIONAL_COLUMNS
    ]:
        raise SourceError(f"{table} lacks required columns: {', '.join(missing)}")
    column_exprs = {
        name: col(name)
        for name in expected
        if name in actual and name not in df.columns
    }
    for name, dtype in expected.items():
        if actual.get(name, dtype) != dtype:
            column_exprs[name] = _cast_or_fail(table, name, actual[name], dtype)
    return df.withColumns(column_exprs) if column_exprs else df


def _cast_or_fail(
    table: str, column: str, source_type: str, target_type: str
) -> Column:
    """Cast a column, failing the job on invalid values instead of returning null, even with ANSI mode off."""
    is_json = source_type == "string" and target_type.startswith("array")
    value = (
        from_json(column, target_type) if is_json else col(column).try_cast(target_type)
    )
    cast_error = raise_error(
        f"{table}.{column} holds a value that is not of type {target_type}"
    )
    return when(value.isNull() & isnotnull(column), cast_error).otherwise(value)
