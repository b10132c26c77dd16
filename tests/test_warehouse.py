from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import concat, expr, lit, lpad

from claimcohorts import cli
from claimcohorts.plans.warehouse import (
    RESULT_TABLES,
    qualify_table_names,
    run_in_warehouse,
)
from claimcohorts.queries.specifications import specification
from claimcohorts.sources import catalog
from claimcohorts.sources.catalog import Catalog
from claimcohorts.sources.schemas import ID_COLUMNS, SourceError
from claimcohorts.sources.tables import STUDY_TABLES, Sources
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def new_schema(spark):
    created_schemas = []

    def create_schema() -> str:
        created_schemas.append(f"site_{uuid4().hex}")
        spark.sql(f"CREATE SCHEMA {created_schemas[-1]}")
        return created_schemas[-1]

    yield create_schema
    for schema in created_schemas:
        spark.sql(f"DROP SCHEMA {schema} CASCADE")


@pytest.fixture(scope="module")
def claims(spark, dirty_folder, new_schema) -> str:
    """Save the dirty tables to a new schema, with order-preserving string IDs and ``dob`` renamed to ``birthdays``."""
    schema = new_schema()
    sources = Sources.from_folder(spark, dirty_folder)
    for table in STUDY_TABLES:
        df = sources[table]
        string_ids = {
            key: concat(lit("P"), lpad(key, 6, "0"))
            for key in ID_COLUMNS
            if key in df.columns
        }
        df.withColumns(string_ids).write.saveAsTable(
            f"{schema}.{table.replace('dob', 'birthdays')}"
        )
    return schema


def with_numeric_ids(df):
    assert dict(df.dtypes).get("pers_id", "string") == "string"
    return df.withColumns(
        {
            key: expr(f"bigint(substr({key}, 2))")
            for key in ID_COLUMNS
            if key in df.columns
        }
    )


def test_warehouse_command_creates_or_replaces_result_tables(
    spark, dirty_folder, claims, new_schema
):
    output_schema = new_schema()
    Catalog().replace_table(spark.range(3), f"{output_schema}.infant_records")
    cli.main(
        [
            "warehouse",
            "--schema",
            claims,
            "--table",
            f"dob={claims}.birthdays",
            "--output-schema",
            output_schema,
        ]
    )
    for name in RESULT_TABLES:
        assert_matches_sql(
            with_numeric_ids(spark.table(f"{output_schema}.{name}")),
            dirty_folder,
            specification(name),
        )


@pytest.mark.parametrize(
    ("dob", "error"), [("missing", AnalysisException), ("codelists", SourceError)]
)
def test_job_fails_before_writing_when_table_or_column_is_missing(
    spark, claims, new_schema, dob, error
):
    output_schema = new_schema()
    with pytest.raises(error):
        run_in_warehouse(
            spark,
            Catalog(),
            qualify_table_names(claims) | {"dob": f"{claims}.{dob}"},
            output_schema,
        )
    assert not spark.catalog.listTables(output_schema)


def test_unowned_and_source_tables_are_never_overwritten(spark, claims):
    with pytest.raises(ValueError, match="not published by this library"):
        Catalog().replace_table(spark.range(1), f"{claims}.codelists")
    with pytest.raises(ValueError, match="source tables"):
        run_in_warehouse(spark, Catalog(), {"dob": f"{claims}.Infant_Records"}, claims)


@pytest.mark.parametrize("column", ["id", "renamed"])
def test_replace_tables_rolls_back_on_failure_and_succeeds_on_retry(
    spark, new_schema, monkeypatch, column
):
    schema = new_schema()
    existing_table = f"{schema}.old"
    new_table = f"{schema}.new"
    Catalog().replace_table(spark.range(3), existing_table)

    def fail_on_second_table(session, name, *args, original_point=catalog._point):
        if name == new_table:
            assert spark.table(existing_table).count() == 5
            raise ConnectionError
        original_point(session, name, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(catalog, "_point", fail_on_second_table)
        Catalog().replace_tables(
            {existing_table: spark.range(5).toDF(column), new_table: spark.range(1)}
        )
    assert_rows(spark.table(existing_table).select("id"), spark.range(3))

    Catalog().replace_tables(
        {existing_table: spark.range(6).toDF(column), new_table: spark.range(1)}
    )
    assert_rows(spark.table(existing_table).select(column), spark.range(6))
    assert sorted(table.name for table in spark.catalog.listTables(schema)) == [
        "new",
        "old",
    ]
