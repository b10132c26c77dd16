"""Sample a bounded number of labelled rows for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from claimcohorts.sources.scratch import materialize

MAX_SAMPLE_SIZE = 1_000_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for the documents of up to ``max_examples`` labelled ids, sampled by hash.

    Null labels and ids are ignored, and an id with several labels gets the maximum. Only the sampled
    ids are broadcast, so the documents are scanned but not shuffled.
    """
    doc_labels = (
        labels.where(col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    sampled = sample_by_hash(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id"),
        max_examples,
        "doc_id",
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select("text", "label")
    )


def sample_by_hash(df: DataFrame, n: int, *key: str) -> DataFrame:
    """Return the ``n`` rows whose unique ``key`` hashes lowest. A prefilter limits any task to about ``2 * n`` rows."""
    if not 0 < n <= MAX_SAMPLE_SIZE:
        raise ValueError(f"the size of a sample must be from 1 to {MAX_SAMPLE_SIZE}")
    materialized = materialize(df, "labelled")
    key_hash = xxhash64(*key)
    fraction = (2 * n + 100) / max(materialized.count(), 1)
    return (
        materialized.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *key)
        .limit(n)
    )
