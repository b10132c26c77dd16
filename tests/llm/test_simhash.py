from itertools import combinations
from random import Random

import pytest
import xxhash

from claimcohorts.llm import queries
from claimcohorts.llm.components import connected_components
from claimcohorts.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_near_duplicate_edges,
)
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows, get_data_folder, create_df


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, 1))
        if words
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return set(component_by_node.values())


def find_pairs_within_distance(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_simhash_dedup(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    group_by_fingerprint = {
        member: group
        for group in find_connected_components(
            fingerprints, find_pairs_within_distance(set(fingerprints))
        )
        for member in group
    }
    for (doc_id, _), doc_fingerprint in zip(rows, fingerprints, strict=True):
        member_ids = [
            i
            for (i, _), other in zip(rows, fingerprints, strict=True)
            if other in group_by_fingerprint[doc_fingerprint] and i is not None
        ]
        yield doc_id, doc_fingerprint, min(member_ids, default=None)


@pytest.fixture(scope="module")
def corpus():
    rng = Random(10)
    texts = [generate_text(rng, n) for n in (2, 3, 4, 5, 70_000, *[300] * 8)]
    near_duplicates = [
        f"{text} {generate_text(rng, rng.randint(0, 6))}"
        for text in texts[-4:]
        for _ in range(8)
    ]
    return with_edge_case_rows(
        [*texts, *near_duplicates, texts[5].replace(" ", "\n\t").replace("a", "A")]
    )


def test_duplicate_groups_match_all_pairs_comparison(spark_at_scale, corpus):
    docs_df = with_conflicting_columns(
        create_documents_df(spark_at_scale, corpus),
        "fingerprint",
        "component_id",
        "cell",
    )
    expected = [
        (doc_id, to_signed_int64(doc_fingerprint), component_id)
        for doc_id, doc_fingerprint, component_id in reference_simhash_dedup(corpus)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows(find_near_duplicates(docs_df), expected)


@pytest.mark.parametrize("max_distance", [2, 4])
def test_splitting_oversized_buckets_preserves_components(spark, max_distance):
    rng = Random(max_distance)

    def flip_random_bits(base):
        return to_signed_int64(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )

    fingerprints = {
        flip_random_bits(base)
        for base in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(400)
    }
    edges = build_near_duplicate_edges(
        create_df(spark, "fingerprint bigint", zip(fingerprints)),
        max_distance,
        max_cell=40,
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, max_distance)
    )


def test_connected_components_across_partitions(spark):
    path = Random(3).sample(range(-300, 300), 300)
    edges = [*zip(path, path[1:]), *((1000, leaf) for leaf in range(1001, 1300))]
    edges += [(5000, 5001), (5001, 5000), (7000, 7000)]
    result_rows = connected_components(
        create_df(spark, "a bigint, b bigint", edges), links_per_task=100
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(row.node for row in result_rows) == sorted(nodes)
    assert find_connected_components(nodes, result_rows) == find_connected_components(
        nodes, edges
    )
    assert len({row.component for row in result_rows}) == 4


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c, text_d, text_e = (
        generate_text(Random(seed), 50) for seed in range(5)
    )
    rows = [
        (3, text_a),
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (2, text_b),
        (None, text_c),
        (None, text_c),
        (None, text_a),
    ]
    rows += [(4, text_d), (4, text_a), (6, None), (7, ""), (8, text_e)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "key", "row", "fingerprint", "leads"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (4, text_d),
        (6, None),
        (8, text_e),
    ]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark):
    folder = get_data_folder("sf0.001")
    rows = (
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{doc_fingerprint:016x}", component_id)
        for doc_id, doc_fingerprint, component_id in reference_simhash_dedup(rows)
    ]
    assert_rows(queries.near_duplicate_groups(spark, folder), expected)
