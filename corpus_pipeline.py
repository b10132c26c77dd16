"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory. All
stages except the last preserve the input schema. Null and empty texts pass the filters and are deduplicated
to a single row, as are duplicate rows. Nulls in other columns never cause a row to be dropped.
Texts are never truncated. Extra columns pass through the first four stages unchanged, regardless of
their names, and are dropped during packing. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from claimcohorts.llm.decontamination import find_contamination
from claimcohorts.llm.packing import (
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from claimcohorts.llm.queries import (
    END_OF_DOCUMENT_ID,
    N_TOXIC_GRADES,
    TOKENIZER,
    load_labelled_findings,
    read_table,
)
from claimcohorts.llm.secret_scan import fit_secret_filter, scan_for_secrets
from claimcohorts.llm.simhash import drop_near_duplicates
from claimcohorts.llm.tokenizing import resolve_tokenizer_path
from claimcohorts.llm.toxicity import fit_severity_model, score_toxicity
from claimcohorts.session import session_builder
from claimcohorts.sources.filesystem import FileSystem
from claimcohorts.sources.scratch import materialize_result, passing_scratch
from claimcohorts.sources.store import Table

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_PASSTHROUGH_PREFIX = "own_"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the severity model classifies as toxic.

    The model is trained on the labelled documents in ``sf_dir``, so predictions are consistent across batches of ``docs``.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    model = fit_severity_model(
        training_docs, labels, "toxic", split_highest=N_TOXIC_GRADES
    )
    return _restore_column_names(
        score_toxicity(_prefix_input_columns(docs), model).where("NOT toxic")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ``doc_id`` in each group and breaking ties by text order."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that overlap the benchmark, since the text around a question often contains its answer."""
    flagged_docs = find_contamination(
        _prefix_input_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged_docs.where("NOT contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping documents. If present, ``source`` is used as a hint and ``n_chars`` is updated."""
    classifier = fit_secret_filter(load_labelled_findings(spark, sf_dir))
    scanned_docs = scan_for_secrets(
        _prefix_input_columns(docs),
        classifier,
        path=f"{_PASSTHROUGH_PREFIX}source" if "source" in docs.columns else None,
    )
    column_updates = {f"{_PASSTHROUGH_PREFIX}text": col("redacted")}
    if "n_chars" in docs.columns:
        column_updates[f"{_PASSTHROUGH_PREFIX}n_chars"] = expr(
            f"if(n_secrets > 0, length(redacted), {_PASSTHROUGH_PREFIX}n_chars)"
        )
    return _restore_column_names(scanned_docs.withColumns(column_updates))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a 4,096-token sequence."""
    return pack_pieces(
        tokenize_into_pieces(
            docs, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT_ID
        )
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage.

    Once a stage is materialized, its intermediate input and scratch tables are deleted.
    """

    def run_stages(stages: Sequence[tuple[str, Stage]]) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (name, stage) = stages
        return materialize_result(
            lambda: stage(spark, run_stages(upstream_stages), sf_dir), name
        )

    return run_stages(STAGES)


def store_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write each stage's output to ``<output_dir>/<stage name>``, followed by the padded ``sequences``.

    Completed stages are skipped on a rerun if the input files are unchanged.
    """
    fs = FileSystem(spark, sf_dir)
    input_paths = (
        f"{sf_dir}/{table}.parquet"
        for table in ("documents", "labels", "benchmark", "findings")
    )
    input_signature = "; ".join(map(fs.signature, filter(fs.exists, input_paths)))
    df = read_table(spark, sf_dir, "documents")
    for name, stage in [
        *STAGES,
        ("sequences", lambda _, pieces, __: assemble_sequences(pieces)),
    ]:
        stage_table = Table(spark, f"{output_dir}/{name}")
        with passing_scratch():
            df = (
                stage_table.read()
                if stage_table.is_tagged(input_signature)
                else stage_table.write(stage(spark, df, sf_dir), input_signature)
            )
    return df


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--source",
        required=True,
        help="folder of documents, labels and benchmark as <table>.parquet",
    )
    parser.add_argument("--output", required=True, help="folder of stored results")
    args = parser.parse_args(argv)
    sequences = store_sequences(
        session_builder("corpus-pipeline").getOrCreate(), args.source, args.output
    )
    print(f"{sequences.count()} sequences")


def _prefix_input_columns(docs: DataFrame) -> DataFrame:
    """Prefix all columns to avoid name collisions with operator output, and add an unprefixed copy of ``text``."""
    return docs.toDF(*(_PASSTHROUGH_PREFIX + name for name in docs.columns)).withColumn(
        "text", col(f"{_PASSTHROUGH_PREFIX}text")
    )


def _restore_column_names(df: DataFrame) -> DataFrame:
    passthrough_df = df.drop(
        *(name for name in df.columns if not name.startswith(_PASSTHROUGH_PREFIX))
    )
    return passthrough_df.toDF(
        *(name.removeprefix(_PASSTHROUGH_PREFIX) for name in passthrough_df.columns)
    )


if __name__ == "__main__":
    main()
