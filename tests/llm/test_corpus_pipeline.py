"""Tests for the corpus pipeline. The toxic term and the password are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import inline, length
from tokenizers import Tokenizer

import corpus_pipeline
from claimcohorts.llm.packing import ID_TYPE
from claimcohorts.llm.queries import TOKENIZER, read_table
from claimcohorts.llm.tokenizing import resolve_tokenizer_path
from claimcohorts.sources.scratch import materialize, passing_scratch
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    write_parquet_tables,
)
from tests.support import assert_rows, create_df

RANDOM = Random(11)
QUESTION = generate_text(RANDOM, 20)
CLEAN_DOCS = [
    *((i, generate_text(RANDOM, 60)) for i in range(100)),
    (100, generate_text(RANDOM, 30_000)),
    (101, None),
    (None, "no id"),
]
TOXIC_DOCS = [
    (200 + i, f"{generate_text(RANDOM, 30)} blorp {generate_text(RANDOM, 30)} blorp")
    for i in range(30)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (300, CLEAN_DOCS[1][1]),
    (301, CLEAN_DOCS[100][1] + " more"),
    (302, ""),
    (None, CLEAN_DOCS[2][1]),
]
CONTAMINATED_DOCS = [(400, f"{generate_text(RANDOM, 40)} {QUESTION}")]
SECRET = (500, "log in with password=c41d07be3a6580c1d9 now")
MASKED = (500, "log in with password=[SECRET] now")


def tables(spark, folder, rows):
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source"
    )
    docs = docs.withColumn("n_chars", length("text").cast("bigint"))
    label_rows = [
        (doc_id, int(doc_id >= 200))
        for doc_id, _ in rows
        if doc_id is not None and doc_id < 300 and doc_id % 4
    ]
    return write_parquet_tables(
        folder,
        documents=with_conflicting_columns(
            docs,
            "toxic",
            "document",
            "contaminated",
            "n_secrets",
            "fingerprint",
            "length",
        ),
        labels=create_df(spark, "doc_id bigint, toxic int", label_rows),
        benchmark=create_df(
            spark, "item_id bigint, text string", [(1, QUESTION)] if rows else []
        ),
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, SECRET],
    )


def test_each_stage_returns_expected_rows_and_preserves_schema(spark_at_scale, folder):
    docs = original_docs = read_table(spark_at_scale, folder, "documents")
    expected_by_stage = [
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, SECRET],
        [*CLEAN_DOCS, *CONTAMINATED_DOCS, SECRET],
        [*CLEAN_DOCS, SECRET],
        [*CLEAN_DOCS, MASKED],
    ]
    for (_, stage), expected_docs in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs = materialize(stage(spark_at_scale, docs, folder), "stage")
        assert docs.dtypes == original_docs.dtypes
        expected_rows = [
            (doc_id, text, None, None, None if text is None else len(text))
            for doc_id, text in expected_docs
        ]
        assert_rows(docs, [(*row, *["theirs"] * 8) for row in expected_rows])


def test_drops_toxic_documents_from_unlabelled_batch(spark, folder):
    clean_doc = (901, CLEAN_DOCS[0][1])
    assert_rows(
        corpus_pipeline.drop_toxic(
            spark,
            create_documents_df(spark, [(900, TOXIC_DOCS[0][1]), clean_doc]),
            folder,
        ),
        [clean_doc],
    )


def test_stored_sequences_contain_expected_tokens_and_are_reused_on_rerun(
    spark, folder, tmp_path
):
    corpus_pipeline.main(["--source", folder, "--output", str(tmp_path)])
    sequences = corpus_pipeline.store_sequences(spark, folder, str(tmp_path))
    assert not list(tmp_path.glob("*/v000002"))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    token_ids_by_doc = {}
    for piece in sequences.select("ids", inline("pieces")).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, ID_TYPE)[piece.offset :][: piece.length]
        )
    expected_docs = [*CLEAN_DOCS, MASKED]
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in expected_docs
    }


def test_redacts_secrets_without_optional_columns(spark, folder):
    assert_rows(
        corpus_pipeline.redact_secrets(
            spark, create_documents_df(spark, [SECRET]), folder
        ),
        [MASKED],
    )


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_tables(spark, tmp_path):
    with passing_scratch() as scope:
        assert corpus_pipeline.run(spark, tables(spark, tmp_path, [])).collect() == []
        assert ["-packing-" in folder.path for folder in scope.folders] == [True]
