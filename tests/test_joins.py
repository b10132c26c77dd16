import pytest
from pyspark.sql.functions import col, desc, explode, lit, spark_partition_id

from claimcohorts.operators import joins
from claimcohorts.operators.ranking import with_row_number, with_block_position
from claimcohorts.operators.sizes import broadcast_if_small
from claimcohorts.queries import deliveries, infants
from claimcohorts.queries.specifications import specification
from claimcohorts.sources.scratch import materialize
from tests.support import assert_matches_sql, assert_rows, get_data_folder, create_df

N_FACTS = 30_000


@pytest.fixture(scope="module")
def spark_with_sieves(spark):
    """Return a session where 10,000 keys exceed the broadcast threshold but still fit in a Bloom filter."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    return session


def skewed_facts(spark):
    """Build a fact table where a third of the rows are exact duplicates on one hot key and some keys are null."""
    return spark.range(N_FACTS, numPartitions=16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0L WHEN id % 20 != 1 THEN id % 1000 END AS key",
        "if(id % 3 = 0, 0L, id) AS payload",
    )


def even_keys(spark):
    return spark.range(0, 20_000, 2).selectExpr("id AS key", "id * 10 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark_at_scale, how):
    facts = skewed_facts(spark_at_scale)
    lookup = even_keys(spark_at_scale)
    assert_rows(
        joins.lookup_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_bloom_filtered_join_matches_plain_join(spark_with_sieves, how):
    facts = skewed_facts(spark_with_sieves)
    lookup = even_keys(spark_with_sieves)
    assert_rows(
        joins.selective_join(facts, lookup, ["key"], how),
        facts.join(lookup, "key", how),
    )


def test_hot_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined = joins.lookup_join(
        skewed_facts(session), even_keys(session), ["key"], "left"
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_FACTS
    assert max(partition_sizes) < N_FACTS / 4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark_with_sieves):
    df = spark_with_sieves.range(200_000)
    keys_df = spark_with_sieves.range(0, 200_000, 20)
    filtered_df = joins.narrow_to_keys(df, keys_df)
    assert filtered_df.where("id % 20 = 0").count() == 10_000
    assert 10_000 < filtered_df.count() < 15_000


def test_bloom_filter_at_size_limit_still_filters_without_false_negatives(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SIEVE_BYTES", 8192)
    filtered_df = joins.narrow_to_keys(
        spark_at_scale.range(200_000), spark_at_scale.range(0, 200_000, 20)
    )
    assert filtered_df.where("id % 20 = 0").count() == 10_000
    assert filtered_df.count() < 100_000


def test_finds_all_heavy_keys_regardless_of_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    df = session.range(20_000, numPartitions=2).selectExpr(
        "if(id < 15000, id % 150, id) AS key"
    )
    heavy_keys = joins.find_heavy_keys(df, ["key"]).values()
    assert sorted(key.value for key in heavy_keys) == list(range(150))
    assert (
        sum(key.n_salts for key in heavy_keys) <= 16 * joins.SALTS_PER_PARTITION * 100
    )


@pytest.mark.parametrize(
    "query",
    [
        deliveries.delivery_claim_spans,
        infants.any_claim_timing,
        infants.coverage_segments,
    ],
)
def test_bloom_filter_false_positives_do_not_affect_results(spark_with_sieves, query):
    folder = get_data_folder("sf0.1")
    assert_matches_sql(
        query(spark_with_sieves, folder), folder, specification(query.__name__)
    )


def test_only_small_dataframes_get_broadcast_hint(spark):
    small_df = spark.range(100)
    large_df = spark.range(10**9)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df
    wide_rows_df = (
        spark.range(10**7).where("id < 100").selectExpr("repeat(string(id), 100000)")
    )
    assert broadcast_if_small(wide_rows_df) is wide_rows_df


@pytest.mark.parametrize("join", [joins.lookup_join, joins.selective_join])
def test_high_row_count_prevents_broadcast_despite_small_files(spark, join):
    materialized_df = materialize(spark.range(400_000), "test")
    exploded_df = materialized_df.withColumn("gap", explode(lit([0, 1, 3])))
    joined = join(exploded_df, materialize(exploded_df, "test"), ["id", "gap"])
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 1_200_000


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        joins.lookup_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"]
        )


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    counts = [(1, 1), (2, joins.COPIES_PER_CHUNK), (3, 2 * joins.COPIES_PER_CHUNK + 1)]
    assert_rows(
        joins.repeat_rows(create_df(spark, "id int, n bigint", counts), "n")
        .groupBy("id")
        .count(),
        counts,
    )


@pytest.fixture(scope="module")
def spark_with_many_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_positions_range_from_one_to_block_size(spark_with_many_tasks):
    df = spark_with_many_tasks.range(3000).selectExpr(
        "id", "if(id < 2990, NULL, 1) AS block"
    )
    expected = [
        (i, i + 1, 2990) if i < 2990 else (i, i - 2989, 10) for i in range(3000)
    ]
    assert_rows(
        with_block_position(df, ["block"], [col("id")]).select(
            "id", "position", "block_size"
        ),
        expected,
    )


def test_weighted_positions_are_a_running_sum(spark_with_many_tasks):
    running_sums = with_block_position(
        spark_with_many_tasks.range(500), [], [col("id")], weight="id"
    )
    assert_rows(
        running_sums.select("id", "position"),
        [(i, i * (i + 1) // 2) for i in range(500)],
    )


def test_row_numbers_follow_input_sort_order(spark_with_many_tasks):
    numbered = with_row_number(
        spark_with_many_tasks.range(3000).orderBy(desc("id")), "row_no"
    )
    assert_rows(numbered, [(3000 - i, i) for i in range(3000)])
