import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit

from claimcohorts.operators.changes import compare_versions
from claimcohorts.sources.buckets import Buckets
from claimcohorts.sources.incremental import ROWS_PER_PAGE, BatchLog, KeyedTable
from claimcohorts.sources.scratch import (
    briefly_materialized,
    materialize,
    create_scratch_folder,
)
from claimcohorts.sources.store import LAST_STARTED_MARKER, Table
from tests.support import assert_rows, create_df, plans_run, count_scanned_rows

KEY_VALUE_SCHEMA = "key int, value string"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.write(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.write(spark.range(100).where("assert_true(id < 90) IS NULL"))
    assert table.read().count() == 3
    assert table.write(spark.range(5)).count() == table.read().count() == 5
    assert table.obsolete_folders() == [f"{tmp_path}/v000001", f"{tmp_path}/v000002"]


def test_version_without_commit_marker_is_ignored(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/v000001")
    assert not Table(spark, str(tmp_path)).exists()
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_write_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    first_version_df = Table(spark, str(tmp_path)).write(spark.range(3))
    Table(spark, str(tmp_path)).write(spark.range(0))
    assert (tmp_path / "notes.txt").exists() and first_version_df.count() == 3


def test_bucketed_tables_colocate_keys_and_join_without_shuffle(
    spark_at_scale, tmp_path
):
    df = spark_at_scale.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 200) AS person", "id AS claim"
    )
    left, right = (
        Table(spark_at_scale, f"{tmp_path}/it's {side}") for side in ("left", "right")
    )
    stored_df = left.write(df, buckets=Buckets("person", 4, spread_by="claim"))
    right.write(df.select("person").distinct(), buckets=Buckets("person", 4))
    assert_rows(stored_df, df)

    person_files = stored_df.select("person", input_file_name()).distinct().collect()
    assert (
        len(
            {
                (person, re.search(r"_(\d{5})\.", path)[1])
                for person, path in person_files
            }
        )
        == 200
    )
    joined_df = left.read_bucketed().join(right.read_bucketed(), "person")
    assert_rows(joined_df, df)
    assert "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert not spark_at_scale.catalog.listTables()


@pytest.mark.parametrize("max_parts", [1, 16])
def test_replace_overwrites_all_rows_for_given_keys(spark, tmp_path, max_parts):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts)
    table.write(
        create_df(
            spark, KEY_VALUE_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (5, "e")]
        )
    )
    table.replace(
        create_df(spark, "key int", [(1,), (2,), (4,)]),
        create_df(spark, KEY_VALUE_SCHEMA, [(1, "f"), (4, "g"), (4, "g")]),
    )
    assert_rows(table.read(), [(1, "f"), (3, "d"), (4, "g"), (4, "g"), (5, "e")])
    table.replace(
        create_df(spark, "key int", [(1,), (2,)]),
        create_df(spark, KEY_VALUE_SCHEMA, [(2, None)]),
    )
    table.replace(
        create_df(spark, "key int", [(3,)]), create_df(spark, KEY_VALUE_SCHEMA, [])
    )
    assert_rows(table.read(), [(2, None), (4, "g"), (4, "g"), (5, "e")])
    with pytest.raises(ValueError, match="kept in parts"):
        Table(spark, str(tmp_path)).read()


@pytest.mark.parametrize("max_parts", [1, 16])
def test_log_append_is_idempotent_on_batch_replay(spark, tmp_path, max_parts):
    log = BatchLog(spark, str(tmp_path), ["key"], max_parts, n_shards=1)
    for batch_id in (0, 1, 1, 2, 2, 3):
        assert_rows(
            log.append(
                create_df(spark, KEY_VALUE_SCHEMA, [(batch_id, "row")]), batch_id
            ),
            [(batch_id, "row")],
        )
        assert_rows(
            log.read(), [(logged_id, "row") for logged_id in range(batch_id + 1)]
        )
    assert len(log.parts()) <= max_parts + 1


@pytest.mark.parametrize("sizes", [{"max_parts": 1}, {"shard_bytes": 256}])
def test_log_is_aggregated_when_shards_are_rewritten(spark, tmp_path, sizes):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    log = BatchLog(spark, str(tmp_path), ["id"], condense=sum_by_id, **sizes)
    for batch_id in (0, 1, 2, 2, 3):
        assert (
            log.append(
                spark.range(300).selectExpr("id % 100 AS id", "1L AS n"), batch_id
            ).count()
            == 100
        )
    assert log.read().count() == 200
    assert_rows(sum_by_id(log.read()), [(key, 12) for key in range(100)])


def test_log_rejects_schema_mismatch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), ["id"])
    log.append(spark.range(3), 0)
    with pytest.raises(ValueError, match="start again in a new folder"):
        log.append(spark.range(3).withColumn("n", lit(1)), 1)
    assert_rows(log.read(), spark.range(3))


def test_single_key_lookup_and_compaction_touch_only_one_shard(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), ["id"], max_parts=1, n_shards=20)
    log.append(spark.range(2000), 0)
    for batch_id in (1, 2):
        log.append(spark.range(1), batch_id)
    matched_df = log.rows_of(spark.range(1))
    assert (
        matched_df.count() == 3
        and spark.read.parquet(*matched_df.inputFiles()).count() < 200
    )
    assert sum(part.folder.startswith("v000001/") for part in log.parts()) == 19

    obsolete = log.obsolete_folders()
    assert [re.sub(r"=\d+", "", path) for path in obsolete] == [
        f"{tmp_path}/v000001/shard",
        f"{tmp_path}/v000002",
    ]
    assert not [
        file
        for file in log.read().inputFiles()
        for path in obsolete
        if f"{path}/" in file
    ]
    assert log.read().count() == 2002 and log.rows_of(spark.range(0)).isEmpty()


def test_log_reshards_by_size_and_key_lookup_skips_pages(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), ["person"], shard_bytes=5 * 1024**2)
    log.append(
        spark.range(2_000_000).selectExpr("id DIV 4 AS person", "id AS claim"), 0
    )
    assert log.n_shards == 1
    batch_df = log.append(
        spark.range(0, 500_000, 5000).selectExpr("id AS person", "-1L AS claim"), 1
    )
    assert (
        log.n_shards == 2
        and max(part.n_bytes for part in log.parts()) < 2 * log.shard_bytes
    )
    matched_df = log.rows_of(batch_df.select("person"))
    # The lookup scans at most one page per key in each shard.
    assert (
        count_scanned_rows(matched_df, "claim")
        <= log.n_shards * 100 * ROWS_PER_PAGE + 100
    )
    assert matched_df.count() == 500 and log.read().count() == 2_000_100


def test_resharding_keyed_table_preserves_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], shard_bytes=4096)
    table.write(spark.range(10))
    table.replace(spark.range(5, 5000), spark.range(7, 5000).toDF("id"))
    table.replace(spark.range(2), spark.range(1).toDF("id"))
    assert table.n_shards > 1
    assert_rows(table.read(), spark.range(5000).where("id NOT IN (1, 5, 6)"))
    assert (
        table.rows_of(spark.range(8)).count() == 5
        and table.rows_of(spark.range(2000)).count() == 1997
    )


def test_single_shard_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = KeyedTable(session, str(tmp_path), ["id"])
    table.write(session.range(2000))
    table.replace(session.range(1000, 3000), session.range(1000, 3000).toDF("id"))
    assert table.n_shards == 1
    assert all(
        len(list((tmp_path / part.folder).glob("*.parquet"))) > 1
        for part in table.parts()
    )
    assert_rows(table.read(), session.range(3000))


def test_lookup_skips_prefilter_when_keys_outnumber_rows(spark_at_scale, tmp_path):
    log = BatchLog(spark_at_scale, str(tmp_path), ["id"], n_shards=2)
    log.append(spark_at_scale.range(500), 0)
    keys_df = spark_at_scale.range(0, 50_000, 2)
    with plans_run(spark_at_scale) as plans:
        assert_rows(
            log.rows_of(keys_df.union(keys_df)), [(key,) for key in range(0, 500, 2)]
        )
    assert plans and not [plan for plan in plans if "bit_or" in plan]


def test_latest_version_is_resolved_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    for n_rows in range(3):
        table.write(spark.range(n_rows))
    with monkeypatch.context() as patch:
        patch.setattr(
            table.files, "names_in", lambda _: pytest.fail("the folder was listed")
        )
        assert table.write(spark.range(7)).count() == table.read().count() == 7
    # Truncate the marker to simulate a crash while it was being written.
    (tmp_path / LAST_STARTED_MARKER).write_text('{"vers')
    assert table.newest().number == 4


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    Table(spark, str(tmp_path)).write(spark.range(1))
    table = Table(spark, str(tmp_path))
    for n_rows in (2, 3):
        table.write(spark.range(n_rows))
    table.free_replaced()
    assert sorted(path.name for path in tmp_path.glob("v*")) == ["v000001", "v000003"]


def test_compare_versions_is_null_safe(spark):
    old_df = create_df(spark, KEY_VALUE_SCHEMA, [(1, None), (2, None), (3, "gone")])
    new_df = create_df(spark, KEY_VALUE_SCHEMA, [(1, None), (2, "set"), (4, None)])
    expected = [
        (1, "keep", None),
        (2, "update", "set"),
        (3, "delete", None),
        (4, "insert", None),
    ]
    assert_rows(compare_versions(old_df, new_df, ["key"]), expected)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_temporary_materialization_is_deleted_on_context_exit(spark):
    with briefly_materialized(spark.range(3), "test") as df:
        data_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert df.count() == 3 and data_file.exists()
    assert not data_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")
