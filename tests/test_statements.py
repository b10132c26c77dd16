"""Tests that user-supplied SQL runs as written and that any query result can be exported."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimcohorts import cli
from claimcohorts.operators.statements import deduplicate_names, run_query
from claimcohorts.plans.study import export_results
from claimcohorts.session import run_concurrently
from claimcohorts.sources.store import Table
from tests.support import assert_rows, create_df

INFANTS = [(7, date(2020, 1, 1)), (8, date(2021, 1, 1))]


@pytest.fixture(scope="module")
def study_folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("study")
    Table(spark, f"{folder}/infants/infant_records").write(
        create_df(spark, "pers_id bigint, dob date", INFANTS)
    )
    return str(folder)


@pytest.mark.parametrize(
    ("statement", "columns", "rows"),
    [
        (
            "SELECT '{infant_records}' AS a, ':n {{' AS `{b}`",
            ["a", "{b}"],
            [("{infant_records}", ":n {{")],
        ),
        (
            "SELECT pers_id AS Row_No FROM infant_records ORDER BY 1 DESC",
            ["Row_No_2"],
            [(8,), (7,)],
        ),
        (
            "SELECT a.pers_id, b.pers_id, 0 AS pers_id_2 FROM infant_records a JOIN infant_records b ON a.dob < b.dob",
            ["pers_id", "pers_id_3", "pers_id_2"],
            [(7, 8, 0)],
        ),
        (
            "-- first\nSELECT count(*) AS n FROM infant_records; -- that's all;\n/* done */",
            ["n"],
            [(2,)],
        ),
        (
            "WITH infant_records AS (FROM infant_records |> WHERE pers_id > 7) TABLE infant_records",
            None,
            INFANTS[1:],
        ),
        (
            "FROM infant_records |> ORDER BY dob |> SELECT pers_id |> LIMIT :n",
            ["pers_id"],
            [(7,)],
        ),
        (
            "VALUES (NULL, make_interval(0, 1, 0, 2))",
            ["col1", "col2"],
            [(None, "1 months 2 days")],
        ),
        (
            "SELECT array() AS a, map(1, NULL) AS b, struct() AS c",
            ["a", "b", "c"],
            [([], {1: None}, "{}")],
        ),
        (
            "SELECT array(struct(make_interval(0, 1), NULL)) AS a",
            ["a"],
            [([("1 months", None)],)],
        ),
        (
            "SELECT struct(a.pers_id, b.pers_id) AS pair FROM infant_records a JOIN infant_records b ON a.dob < b.dob",
            ["pair"],
            [((7, 8),)],
        ),
        (
            "SELECT pers_id AS `a.b`, 1 AS _id FROM infant_records WHERE false",
            ["a.b", "_id"],
            [],
        ),
    ],
)
def test_exports_arbitrary_query_results(
    spark, study_folder, tmp_path, statement, columns, rows
):
    exported = export_results(spark, study_folder, statement, {"n": 1}, str(tmp_path))
    assert exported.columns == ["row_no", *(columns or ["pers_id", "dob"])]
    assert_rows(exported, [(row_no, *row) for row_no, row in enumerate(rows, start=1)])


@given(st.lists(st.sampled_from(["a", "A", "a_2", "a_3", "b", "row_no", "row_no_2"])))
def test_deduplicate_names_renames_only_collisions(names):
    unique_names = deduplicate_names(names, ["row_no"])
    lowercase_names = [name.lower() for name in names]
    assert len({"row_no", *map(str.lower, unique_names)}) == len(names) + 1
    collisions = [
        name in ["row_no", *lowercase_names[:i]]
        for i, name in enumerate(lowercase_names)
    ]
    assert [
        new != old for new, old in zip(unique_names, names, strict=True)
    ] == collisions


def test_parameter_values_are_not_parsed_as_sql(spark):
    # Sample SQL injection payload.
    payload = "x' OR 1 = 1; -- {t} :other"
    assert_rows(
        run_query(
            spark, "SELECT :text FROM t", {"t": spark.range(1)}, {"text": payload}
        ),
        [(payload,)],
    )


@pytest.mark.parametrize(
    "command",
    [
        "SET spark.sql.ansi.enabled = false",
        "SELECT 1; DROP VIEW t",
        "WITH u AS (SELECT * FROM t) INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT * FROM u",
        "FROM t INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT *",
    ],
)
def test_rejects_commands_without_executing_them(spark, tmp_path, command):
    with pytest.raises(ValueError, match="not a single, well-formed query"):
        run_query(spark, command.format(tmp_path / "out"), {"t": spark.range(1)}, {})
    assert not (tmp_path / "out").exists()


def test_concurrent_queries_are_isolated_and_read_session_views_without_changing_them(
    spark,
):
    session = spark.newSession()
    session.range(100).createOrReplaceTempView("t")
    session.range(5).createOrReplaceTempView("mine")
    statement = "SELECT count(*) FROM t JOIN mine USING (id)"
    query_fns = [
        lambda n=n: run_query(session, statement, {"t": session.range(n)}, {})
        for n in range(5)
    ]
    assert [result.first()[0] for result in run_concurrently(session, query_fns)] == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert session.table("t").count() == 100


def test_sql_command_accepts_query_file_and_typed_parameters(
    spark, study_folder, tmp_path, capsys
):
    (tmp_path / "mine.sql").write_text(
        "SELECT IDENTIFIER(:column) FROM infant_records WHERE array_contains(:ids, pers_id) AND dob >= :day LIMIT :n;\n"
    )
    parameters = ("column=pers_id", "ids:json=[7, 8]", "day:date=2020-06-01", "n:int=5")
    cli.main(
        [
            "sql",
            "--output",
            study_folder,
            "--file",
            f"{tmp_path}/mine.sql",
            *(f"--param={p}" for p in parameters),
        ]
    )
    assert capsys.readouterr().out.split() == ["pers_id", "8"]
