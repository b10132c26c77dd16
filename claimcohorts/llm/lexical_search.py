"""Rank the documents in a `SearchIndex` by BM25 for a batch of queries.

Query terms are joined to the postings, so only their posting lists are kept from the scan. Each task receives
one shard's posting lists for one block of queries, both of bounded size, and finds each query's top documents
using MaxScore with term-pair bounds. Only these candidates are merged. The result is exact.

A few pilot shards are searched first. Each query's k-th best score there becomes the threshold for all other
shards, which can prune from their first posting list and usually return nothing. The number of merged candidates
therefore grows with the square root of the shard count, not linearly, unless many duplicates tie at the threshold.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from claimcohorts.llm.maxscore import find_top_k_documents
from claimcohorts.llm.search_index import (
    SHARD_SENTINEL_TERM,
    BM25Scorer,
    SearchIndex,
    count_terms,
    load_posting_lists,
)
from claimcohorts.llm.tasks import map_text_slices
from claimcohorts.operators.ranking import top_n_per_group
from claimcohorts.operators.sizes import broadcast_if_small
from claimcohorts.sources.scratch import materialize, tidy

TERMS_PER_BLOCK = 100_000


@tidy
def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 50,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` documents for each query's ``text`` as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Query terms are deduplicated, and only positive scores are returned. Ties are broken by
    ``doc_id``, nulls first. Rows with the same ``item_id``, including null, are combined into one query.
    Null or empty texts match nothing, long texts are not truncated, and other columns are ignored.
    Empty ``queries`` returns no rows.
    """
    if k < 1 or terms_per_block < 1:
        raise ValueError("k and terms_per_block must be at least 1")
    tokenized = map_text_slices(
        queries.select("item_id", "text"), _extract_term_lists, "terms array<binary>"
    )
    query_terms = materialize(
        tokenized.select("item_id", explode("terms").alias("term")).distinct(),
        "query-terms",
    )
    n_blocks = query_terms.count() // terms_per_block + 1

    def select_top_k(df: DataFrame) -> DataFrame:
        return top_n_per_group(df, ["item_id"], [desc("score"), asc("doc_id")], k)

    pilot_candidates = find_candidates(
        index, index.is_pilot(), query_terms.withColumn("floor", lit(1)), n_blocks, k
    )
    pilot_results = materialize(select_top_k(pilot_candidates), "pilot-results")
    thresholds = broadcast_if_small(
        pilot_results.where(col("rank") == k).selectExpr("item_id AS filled", "score")
    )
    with_thresholds = query_terms.join(
        thresholds, expr("item_id <=> filled"), "left"
    ).withColumn("floor", expr("nvl(score, 1)"))
    candidates = pilot_results.drop("rank").union(
        find_candidates(index, ~index.is_pilot(), with_thresholds, n_blocks, k)
    )
    return select_top_k(candidates).select("item_id", "rank", "doc_id", "score")


def find_candidates(
    index: SearchIndex, shards: Column, asked: DataFrame, n_blocks: int, k: int
) -> DataFrame:
    """Return the top ``k`` documents per ``item_id`` scoring at least its ``floor``, from each of the given ``shards``.

    ``asked`` holds the query terms, with one row per ``item_id`` and ``term``.
    """
    by_term = asked.groupBy(
        pmod(xxhash64("item_id"), lit(n_blocks)).alias("block"), "term"
    )
    items = collect_list(struct("item_id", "floor")).alias("items")
    weighted_terms = by_term.agg(items).join(index.table("terms"), "term")
    sentinel_terms = index.spark.range(n_blocks).select(
        col("id").alias("block"), lit(SHARD_SENTINEL_TERM).alias("term")
    )
    scoring_terms = weighted_terms.where("weight > 0").drop("n_docs")
    lookup_terms = materialize(
        scoring_terms.unionByName(sentinel_terms, allowMissingColumns=True),
        "wanted-terms",
    )

    postings = (
        index.table("postings")
        .where(shards)
        .drop("n_docs", "n_uses")
        .join(broadcast_if_small(lookup_terms), "term")
    )
    pairs = index.table("pairs").where(shards)
    pairs = pairs.join(
        broadcast_if_small(lookup_terms.select("term", col("block").alias("of"))),
        "term",
    )
    scoring = index.scoring()
    return (
        postings.groupBy("shard", "block")
        .cogroup(pairs.groupBy("shard", "of"))
        .applyInArrow(
            lambda left, right: _search_shard(scoring, k, left, right),
            f"item_id {asked.dtypes[0][1]}, doc_id bigint, score bigint",
        )
    )


def _extract_term_lists(texts: list[bytes]) -> list[pa.Array]:
    vocabulary, text_indices, term_ids, _ = count_terms(texts)
    offsets = text_indices.searchsorted(np.arange(len(texts) + 1))
    return [
        pa.ListArray.from_arrays(offsets, vocabulary.take(term_ids).cast(pa.binary()))
    ]


def _search_shard(
    scoring: BM25Scorer, k: int, postings: pa.Table, pairs: pa.Table
) -> pa.Table:
    doc_ids, term_rows, posting_lists = load_posting_lists(postings, scoring)
    by_term = dict(zip(term_rows["term"].to_pylist(), posting_lists, strict=True))
    for term, pair_no, maxima in zip(
        pairs["term"].to_pylist(), pairs["pair_no"], pairs["joint_maxima"], strict=True
    ):
        by_term[term] = by_term[term]._replace(
            pair_no=pair_no.as_py(), joint_maxima=maxima.values.to_numpy()
        )

    postings_by_item = defaultdict(list)
    thresholds = {}
    for term, items in zip(
        by_term.values(), term_rows["items"].to_pylist(), strict=True
    ):
        for item in items:
            postings_by_item[item["item_id"]].append(term)
            thresholds[item["item_id"]] = item["floor"]
    results = [
        find_top_k_documents(terms, len(doc_ids), k, thresholds[item_id])
        for item_id, terms in postings_by_item.items()
    ]

    item_ids = pa.array(
        list(postings_by_item), term_rows["items"].type.value_type[0].type
    )
    empty = np.zeros(0, np.int64)
    columns = {
        "item_id": item_ids.take(
            np.repeat(np.arange(len(results)), [len(top_k.docs) for top_k in results])
        ),
        "doc_id": doc_ids.take(
            np.concatenate([empty, *(top_k.docs for top_k in results)])
        ),
        "score": np.concatenate([empty, *(top_k.scores for top_k in results)]),
    }
    return pa.table(columns)
