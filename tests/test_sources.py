import csv

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr, lit
from claimcohorts.plans.deliveries import DeliveryJob
from claimcohorts.plans.infants import InfantJob
from claimcohorts.sources.schemas import ID_COLUMNS, SourceError, conform_to_schema
from claimcohorts.sources.store import Table
from claimcohorts.sources.tables import Sources
from tests.support import assert_rows, create_df

ENROLLMENT_SCHEMA = "pers_id bigint, yr int, prim_med_plan string, age int"


def sheet(name: str, *rows: list) -> list[dict]:
    return [
        {"sheet": name, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows, start=1)
    ]


def test_conform_casts_timestamps_to_dates_and_preserves_extra_columns(
    spark, dirty_folder
):
    expected = Sources.from_folder(spark, dirty_folder)["med_dx"].withColumn(
        "note", lit("kept")
    )
    raw_df = expected.withColumns(
        {"dos": expr("timestamp(dos) + INTERVAL 13 HOURS"), "yr": expr("string(yr)")}
    )
    assert conform_to_schema(raw_df, "med_dx").dtypes == expected.dtypes
    assert_rows(conform_to_schema(raw_df, "med_dx"), expected)


def test_invalid_cast_fails_even_with_ansi_mode_disabled(spark):
    non_ansi_spark = spark.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", "false")
    df = create_df(
        non_ansi_spark,
        "pers_id string, yr int, prim_med_plan string, age int",
        [("A17", 2020, None, 3)],
    )
    with pytest.raises(SparkRuntimeException, match="agg_yr_plan.pers_id"):
        conform_to_schema(df, "agg_yr_plan").collect()


def test_string_ids_produce_same_cohorts_as_numeric_ids(spark, dirty_folder):
    def with_string_ids(df):
        id_columns = (column for column in ID_COLUMNS if column in df.columns)
        return df.withColumns(
            {column: expr(f"'id' || lpad({column}, 6, '0')") for column in id_columns}
        )

    numeric_id_sources = Sources.from_folder(spark, dirty_folder)
    string_id_sources = Sources(
        spark, lambda table: with_string_ids(numeric_id_sources[table])
    ).with_text_ids()
    assert_rows(
        DeliveryJob(string_id_sources).episodes,
        with_string_ids(DeliveryJob(numeric_id_sources).episodes),
    )
    assert_rows(
        InfantJob(string_id_sources).records,
        with_string_ids(InfantJob(numeric_id_sources).records),
    )


def test_error_names_missing_required_column(spark, dirty_folder):
    diagnoses = Sources.from_folder(spark, dirty_folder)["med_dx"]
    assert (
        "load_dt" not in conform_to_schema(diagnoses.drop("load_dt"), "med_dx").columns
    )
    with pytest.raises(SourceError, match="med_dx lacks required columns: dx"):
        conform_to_schema(diagnoses.drop("dx"), "med_dx")


def test_loads_sources_from_catalog(spark):
    df = create_df(spark, ENROLLMENT_SCHEMA, [(1, 2020, "Medicaid", 30)])
    df.createOrReplaceGlobalTempView("agg_yr_plan")
    assert_rows(Sources.from_catalog(spark, "global_temp")["agg_yr_plan"], df)
