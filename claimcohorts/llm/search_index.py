"""Document-sharded inverted index with joint maximum impact scores for frequent term pairs.

Each task indexes its own documents into size-bounded shards, so no text is shuffled and even the most
common term's posting list is bounded by the shard size. The index consists of three tables:

- ``postings``: one row per shard and term, with shard-local document numbers (``docs``) and term
  frequencies (``counts``). The empty term is a sentinel for shard metadata: its row stores the document
  lengths in ``counts``, alongside their ``doc_ids``.
- ``terms``: each term's corpus-wide document frequency and IDF ``weight``.
- ``pairs``: one row per shard and frequent term, with its ``pair_no`` and, for each term with a lower
  ``pair_no``, the maximum combined impact over the intersection of their posting lists.

Shard IDs are assigned so that the lowest IDs are spread across the corpus. Sampling shards is therefore
a range filter, which lets a scan skip all other row groups.
"""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    lit,
    log,
    percentile_approx,
)

from claimcohorts.llm.arrays import counts_to_offsets
from claimcohorts.llm.maxscore import BOUND_UNIT, PostingList
from claimcohorts.llm.tasks import ship_package, iter_text_slices
from claimcohorts.llm.words import DROP_PUNCTUATION, TokenizedTexts
from claimcohorts.sources.store import VersionedFolder

SHARD_BYTES = 16 * 1024**2
# Per-document overhead added to the text size, so that short documents also fill a shard.
DOCUMENT_BYTES = 512
N_PAIRED_TERMS, MAX_PAIRED_TERMS = 512, 2048
# Posting lists of rarer terms are too short to be worth skipping.
MIN_PAIRED_SHARE = 0.001

# A shard ID packs the bit-reversed partition ID and the shard number within that partition. It is exact as a double.
SHARD_NUMBER_BITS = 22

SHARD_SENTINEL_TERM = b""
SCHEMAS = {
    "postings": "shard bigint, term binary, n_docs bigint, n_uses bigint, docs array<int>, counts array<int>, "
    "doc_ids array<bigint>",
    "terms": "term binary, n_docs bigint, weight bigint",
    "pairs": "shard bigint, term binary, pair_no int, joint_maxima array<smallint>",
}


@dataclass(frozen=True)
class BM25Scorer:
    """Integer BM25 scorer for a corpus of ``n_docs`` documents and ``n_uses`` tokens. k1 and b are percentages."""

    k1_percent: int
    b_percent: int
    n_docs: int
    n_uses: int

    def impacts(
        self,
        weights: np.ndarray,
        counts: np.ndarray,
        docs: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return each posting's score contribution from its term weight, term frequency and document length."""
        # Use Python integers because document length times document count can overflow 64 bits.
        relative_lengths = (
            lengths.astype(object) * self.b_percent * self.n_docs // self.n_uses
        ).astype(np.int64)
        length_norms = self.k1_percent * (100 - self.b_percent + relative_lengths)
        # Compute 10^10 * counts / (10^4 * counts + length_norms) in two steps, also to avoid overflow.
        quotient, remainder = np.divmod(
            10**5 * counts, divisor := 10**4 * counts + length_norms[docs]
        )
        return weights * (10**5 * quotient + 10**5 * remainder // divisor)


class SearchIndex(VersionedFolder):
    """A search index persisted in a folder and reusable across searches. Rebuilding replaces it atomically."""

    def build(
        self,
        docs: DataFrame,
        k1_percent: int = 200,
        b_percent: int = 50,
        n_paired_terms: int = N_PAIRED_TERMS,
        shard_bytes: int = SHARD_BYTES,
    ) -> Self:
        """Index the ``text`` column and precompute joint maxima for the ``n_paired_terms`` most frequent terms.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
        Neither ``n_paired_terms`` nor ``shard_bytes`` affects search results.

        Null texts and texts without terms are neither indexed nor counted. A shard can exceed its target
        size to fit a very long text. Each row is a separate document, even if its ``doc_id`` is null or
        duplicated. Other columns are ignored. Empty input produces an empty index.
        """
        if not (
            k1_percent >= 0
            and 0 <= b_percent <= 100
            and 0 <= n_paired_terms <= MAX_PAIRED_TERMS
        ):
            raise ValueError(
                f"expected k1 from 0, b from 0 to 100, and up to {MAX_PAIRED_TERMS} paired terms"
            )
        ship_package(self.spark)

        def write_index(folder: str) -> dict:
            def save(name: str, df: DataFrame) -> DataFrame:
                df.write.parquet(f"{folder}/{name}")
                return self.spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}")

            texts = docs.select(
                col("doc_id").cast("bigint"), col("text").cast("string")
            )
            postings = save(
                "postings",
                texts.mapInArrow(
                    partial(_index_partition, shard_bytes), SCHEMAS["postings"]
                ),
            )
            shards = postings.where(col("term") == SHARD_SENTINEL_TERM)
            n_shards, *totals = shards.agg(
                count("*"), F.sum("n_docs"), F.sum("n_uses")
            ).first()
            scorer = BM25Scorer(
                k1_percent, b_percent, *(total or 0 for total in totals)
            )
            (max_pilot_shard,) = shards.agg(
                percentile_approx("shard", max(n_shards, 1) ** -0.5)
            ).first()

            doc_freqs = postings.groupBy("term").agg(F.sum("n_docs").alias("n_docs"))
            idf = floor(
                1000 * log(lit(2.0 * scorer.n_docs + 2) / (2 * col("n_docs") + 1))
            )
            terms = save("terms", doc_freqs.withColumn("weight", idf))

            # The sentinel term covers every document, so it sorts first and needs an extra slot.
            frequent_terms = terms.where(
                col("n_docs") >= MIN_PAIRED_SHARE * scorer.n_docs
            )
            paired_terms = (
                frequent_terms.orderBy(desc("n_docs"), "term")
                .limit(n_paired_terms + 1)
                .drop("n_docs")
            )
            by_shard = postings.join(broadcast(paired_terms), "term").groupBy("shard")
            save(
                "pairs",
                by_shard.applyInArrow(
                    lambda group: _compute_joint_maxima(scorer, group), SCHEMAS["pairs"]
                ),
            )
            return {"scoring": asdict(scorer), "last_pilot": max_pilot_shard}

        self._add_version(write_index)
        return self

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.newest().path}/{name}"
        )

    def scoring(self) -> BM25Scorer:
        return BM25Scorer(**self.newest().details["scoring"])

    def is_pilot(self) -> Column:
        """Return a predicate on ``shard`` that selects the pilot sample of about sqrt(n_shards) shards."""
        return col("shard") <= (self.newest().details.get("last_pilot") or 0)


def count_terms(
    texts: list[bytes],
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and parallel arrays of text index, term ID and term frequency, ordered by text."""
    tokens = TokenizedTexts(texts, DROP_PUNCTUATION, lower=True)
    vocabulary, term_ids = tokens.encode()
    packed_keys, counts = np.unique_counts(tokens.owners << 32 | term_ids)
    return vocabulary, *(
        array.astype(np.int32)
        for array in (packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts)
    )


def load_posting_lists(
    rows: pa.Table, scorer: BM25Scorer
) -> tuple[pa.Array, pa.Table, list[PostingList]]:
    """Return the document IDs, non-sentinel rows and posting lists from one shard's weighted postings."""
    is_sentinel = pc.equal(pc.binary_length(rows["term"]), 0)
    sentinel, rows = rows.filter(is_sentinel), rows.filter(pc.invert(is_sentinel))
    docs, counts = (
        rows[name].combine_chunks().flatten().to_numpy().astype(np.int64)
        for name in ("docs", "counts")
    )
    sizes = pc.list_value_length(rows["docs"]).to_numpy()
    weights = np.repeat(rows["weight"].to_numpy(), sizes)
    impacts = scorer.impacts(
        weights, counts, docs, sentinel["counts"][0].values.to_numpy()
    )
    offsets = counts_to_offsets(sizes)
    postings = [
        PostingList(docs[s], impacts[s], int(impacts[s].max()))
        for s in map(slice, offsets[:-1], offsets[1:])
    ]
    return sentinel["doc_ids"][0].values, rows, postings


class _TokenizedSlice(NamedTuple):
    """Document IDs and `count_terms` output for one slice of a batch."""

    doc_ids: pa.Array
    vocabulary: pa.Array
    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _index_partition(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    reversed_partition_id = int(f"{TaskContext.get().partitionId():031b}"[::-1], 2)
    for shard_number, slices in enumerate(_split_into_shards(batches, shard_bytes)):
        yield _build_postings(
            reversed_partition_id << SHARD_NUMBER_BITS | shard_number, slices
        )


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[_TokenizedSlice]]:
    slices, n_bytes = [], 0
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], shard_bytes // 8):
            vocabulary, text_indices, terms, counts = count_terms(texts)
            non_empty, docs = np.unique_inverse(text_indices)
            if len(non_empty):
                slices.append(
                    _TokenizedSlice(
                        batch["doc_id"][rows].take(non_empty),
                        vocabulary,
                        docs,
                        terms,
                        counts,
                    )
                )
                n_bytes += sum(map(len, texts)) + DOCUMENT_BYTES * len(texts)
            if slices and n_bytes >= shard_bytes:
                yield slices
                slices, n_bytes = [], 0
    if slices:
        yield slices


def _build_postings(shard_id: int, slices: list[_TokenizedSlice]) -> pa.RecordBatch:
    """Build one shard's postings. Documents are numbered in ``doc_id`` order, which is the tie-breaking order."""
    doc_ids = pa.concat_arrays([part.doc_ids for part in slices])
    id_order = pc.array_sort_indices(doc_ids, null_placement="at_start").to_numpy()
    doc_offsets = counts_to_offsets([len(part.doc_ids) for part in slices])
    docs = np.argsort(id_order)[
        np.concatenate([part.docs + doc_offsets[i] for i, part in enumerate(slices)])
    ]

    vocabularies = [part.vocabulary for part in slices]
    merged = pa.concat_arrays(
        [pa.array([SHARD_SENTINEL_TERM], pa.large_binary()), *vocabularies]
    ).dictionary_encode()
    term_offsets = 1 + counts_to_offsets(
        [len(vocabulary) for vocabulary in vocabularies]
    )
    terms = merged.indices.to_numpy()[
        np.concatenate([part.terms + term_offsets[i] for i, part in enumerate(slices)])
    ]

    counts = np.concatenate([part.counts for part in slices])
    order = np.argsort(terms.astype(np.int64) << 32 | docs)
    sizes = np.append(len(doc_ids), np.bincount(terms)[1:])
    doc_lengths = np.bincount(docs, counts).astype(np.int32)
    docs = np.append(np.arange(len(doc_ids)), docs[order])
    counts = np.append(doc_lengths, counts[order])
    offsets = counts_to_offsets(sizes)
    columns = {
        "shard": np.full(len(sizes), shard_id),
        "term": merged.dictionary.cast(pa.binary()),
        "n_docs": sizes,
        "n_uses": np.add.reduceat(counts, offsets[:-1], dtype=np.int64),
        "docs": pa.ListArray.from_arrays(offsets, docs.astype(np.int32)),
        "counts": pa.ListArray.from_arrays(offsets, counts),
        "doc_ids": pa.ListArray.from_arrays(
            offsets.clip(max=len(doc_ids)), doc_ids.take(id_order)
        ),
    }
    return pa.record_batch(columns)


def _compute_joint_maxima(scorer: BM25Scorer, postings: pa.Table) -> pa.Table:
    """Compute the maximum combined impact for each pair of frequent terms in a shard.

    Impacts are rounded up to units of `BOUND_UNIT`. Pairs that never co-occur get 0.
    """
    doc_ids, rows, posting_lists = load_posting_lists(postings, scorer)
    # Fill with the int16 minimum so that the sum stays negative when a document lacks a term.
    impacts = np.full(
        (len(doc_ids), len(posting_lists)), np.iinfo(np.int16).min, np.int16
    )
    maxima = []
    for pair_no, posting_list in enumerate(posting_lists):
        impacts[posting_list.docs, pair_no] = -(-posting_list.impacts // BOUND_UNIT)
        doc_impacts = impacts[posting_list.docs, : pair_no + 1]
        maxima.append((doc_impacts[:, :-1] + doc_impacts[:, -1:]).max(axis=0).clip(0))
    pair_numbers = pa.array(range(len(posting_lists)), pa.int32())
    maxima = pa.array(maxima, pa.list_(pa.int16()))
    return pa.table(
        {
            "shard": rows["shard"],
            "term": rows["term"],
            "pair_no": pair_numbers,
            "joint_maxima": maxima,
        }
    )
