"""Entry points that run each operator on a directory of tables, with settings for a production corpus.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) for a subset of them, and ``benchmark`` (item_id, text), each as ``<table>.parquet``. It may also
contain reviewed secret ``findings`` (value, before, after, path, is_secret). If a query has a ``.sql``
file of the same name next to this module, that file is its DuckDB equivalent. A few queries take a
DataFrame instead of a directory.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from claimcohorts.llm import packing, resampling
from claimcohorts.llm.chat_audit import compute_chat_checksums
from claimcohorts.llm.chat_layouts import normalize_turns
from claimcohorts.llm.chat_template import format_chats
from claimcohorts.llm.decontamination import find_contamination
from claimcohorts.llm.hard_negatives import build_vector_index, mine_hard_negatives
from claimcohorts.llm.labels import sample_labelled_docs
from claimcohorts.llm.lexical_search import search
from claimcohorts.llm.quality_rules import apply_quality_rules
from claimcohorts.llm.search_index import SearchIndex
from claimcohorts.llm.secret_scan import fit_secret_filter, scan_for_secrets
from claimcohorts.llm.simhash import find_near_duplicates
from claimcohorts.llm.spans import total_span_length
from claimcohorts.llm.starter_findings import generate_starter_findings
from claimcohorts.llm.substring_dedup import remove_repeated_passages
from claimcohorts.llm.token_counts import count_tokens
from claimcohorts.llm.tokenizing import resolve_tokenizer_path
from claimcohorts.llm.toxicity import fit_severity_model, score_toxicity
from claimcohorts.llm.weighted_sampling import fingerprint_texts, fingerprint_similarity
from claimcohorts.sources.filesystem import FileSystem
from claimcohorts.sources.scratch import tidy, create_working_folder

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
# The toxicity labels are binary, so the toxic documents are split into a mild and a severe grade.
N_TOXIC_GRADES = 2
MAX_TARGET_DOCUMENTS = 50_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def load_labelled_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the secret filter's training data: labelled ``findings``, or the starter findings if there are none."""
    if FileSystem(spark, source_dir).exists(f"{source_dir}/findings.parquet"):
        labelled = read_table(spark, source_dir, "findings").dropna(
            subset=["value", "is_secret"]
        )
        if not labelled.isEmpty():
            return labelled
    return generate_starter_findings(spark)


def read_query_sql(query_name: str) -> str:
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark by matching words and items."""
    overlap = find_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's expected severity (0 harmless, 2 severe), worst passage severity and toxicity flag."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels")
    scored = score_toxicity(
        docs, fit_severity_model(docs, labels, "toxic", split_highest=N_TOXIC_GRADES)
    )
    metric_cols = (
        "toxicity_score",
        "grade_probabilities",
        "expected_severity",
        "passage_severity",
    )
    return scored.select("doc_id", *metric_cols, "toxic")


@tidy
def quality_resampling(
    spark: SparkSession, source_dir: str, max_examples: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Return each document's importance weight for the high-quality target, and whether it is sampled.

    The sampling fraction is the fraction of labels marked high quality, or 1 if there are no labels.
    The target model is fitted on up to ``max_examples`` high-quality documents, the raw model on all documents.
    """
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels")
    target = sample_labelled_docs(
        docs, labels.where("quality = 1"), "quality", max_examples
    )
    sample_fraction = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    return resampling.resample(
        docs,
        resampling.fit_log_ratios(docs, target),
        k=round(sample_fraction * docs.count()),
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Normalize and format each ``record`` from its source layout, then compute round-trip checksums per chat."""
    return compute_chat_checksums(format_chats(normalize_turns(records)))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a digest of the deduplicated text."""
    return remove_repeated_passages(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        total_span_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its ids."""
    docs = read_table(spark, source_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's candidate secrets with the forest model's predictions, and its redacted text."""
    forest = fit_secret_filter(load_labelled_findings(spark, source_dir))
    scanned = scan_for_secrets(
        read_table(spark, source_dir, "documents"), forest, path="source"
    )
    return scanned.select("doc_id", "n_candidates", "n_secrets", "findings", "redacted")


def token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2,048 tokens."""
    counts = count_tokens(
        read_table(spark, source_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the quality rules, and which rules it fails."""
    evaluated = apply_quality_rules(read_table(spark, source_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def fingerprint_likeness(revisions: DataFrame) -> DataFrame:
    """Return the fingerprint similarity of each ``text`` to ``edited_text`` and, as a baseline, to ``next_text``."""
    fingerprint_cols = {
        "text": "fingerprint",
        "edited_text": "edited_fingerprint",
        "next_text": "next_fingerprint",
    }
    with_metadata = revisions.select(
        "doc_id",
        expr("bigint(coalesce(length(text), 0)) AS n_chars"),
        expr("sha2(coalesce(edited_text, ''), 256) AS edited_sha256"),
        *fingerprint_cols,
    )
    fingerprint, edited_fingerprint, next_fingerprint = map(
        col, fingerprint_cols.values()
    )
    return fingerprint_texts(with_metadata, fingerprint_cols).select(
        *with_metadata.columns[:3],
        *(
            lower(F.hex(name)).alias(name)
            for name in ("fingerprint", "edited_fingerprint")
        ),
        fingerprint_similarity(fingerprint, edited_fingerprint).alias("near_edited"),
        fingerprint_similarity(fingerprint, next_fingerprint).alias("near_next"),
    )


@tidy
def ranked_documents(
    spark: SparkSession, source_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the top 50 documents for each benchmark item. The index is retained if ``index_dir`` is given."""
    index = SearchIndex(spark, index_dir or create_working_folder(spark, "index"))
    return search(
        index.build(read_table(spark, source_dir, "documents")),
        read_table(spark, source_dir, "benchmark"),
    )


@tidy
def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine the top 5 positives per anchor and 10 hard negatives per positive, using every 100th id as an anchor."""
    return mine_hard_negatives(
        build_vector_index(embeddings), is_anchor=col("vec_id") % 100 == 0
    )
