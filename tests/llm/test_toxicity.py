import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, left, lit, xxhash64

from claimcohorts.llm import queries
from claimcohorts.llm.labels import sample_labelled_docs
from claimcohorts.llm.ordinal import (
    SparseMatrix,
    fit_ordinal,
    loss_gradient,
    decode_thresholds,
)
from claimcohorts.llm.toxicity import fit_severity_model, score_toxicity
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows, get_data_folder, create_df

# Synthetic insults, keyed by severity grade.
INSULTS = {0: [""], 1: ["blorp", "snerk"], 2: ["grawlix", "zounder"], 3: ["vexmire"]}


def to_sparse_rows(dense):
    return SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape)


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, grade int", rows)


def generate_graded_texts(seed, n):
    rng = Random(seed)
    for grade in rng.choices(range(4), [5, 1, 1, 1], k=n):
        yield f"{generate_text(rng, 30)} {rng.choice(INSULTS[grade]).title()}! {generate_text(rng, 30)}", grade


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = zip(*generate_graded_texts(1, 800), strict=True)
    labels = [*enumerate(grades), (0, None), (None, 3), (10**6, 3), (1, grades[1])]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, with_edge_case_rows(texts)),
        "label",
        "terms",
        "grade",
    )
    return fit_severity_model(
        docs_df,
        with_conflicting_columns(create_labels_df(spark, labels), "text", "label"),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.random((40, 3))
    levels = rng.integers(0, 4, 40)
    params = rng.normal(size=6)

    def loss(params):
        thresholds = np.concatenate(
            [[-np.inf], decode_thresholds(params[3:]), [np.inf]]
        )
        cumulative_probs = 1 / (
            1 + np.exp((features @ params[:3])[:, None] - thresholds)
        )
        return -np.log(np.diff(cumulative_probs)[np.arange(40), levels]).sum()

    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(6)
    ]
    assert loss_gradient(to_sparse_rows(features), levels, params) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = (rng.random((10_000, 3)) < 0.3).astype(float)
    levels = np.searchsorted(
        [1.0, 2.0, 4.0], features @ [3.0, 1.0, 0.0] + rng.logistic(size=10_000)
    )
    weights, thresholds = fit_ordinal(to_sparse_rows(features), levels, penalty=0.0)
    assert [*weights, *thresholds] == pytest.approx([3, 1, 0, 1, 2, 4], abs=0.15)


def test_expected_severity_predicts_grades_of_unseen_texts(spark, model):
    unseen_df = create_df(
        spark, "text string, grade int", generate_graded_texts(2, 300)
    )
    scored_rows = score_toxicity(unseen_df, model).collect()
    assert list(model.thresholds) == sorted(model.thresholds) and model.grades == (
        0,
        1,
        2,
        3,
    )
    assert (
        np.mean([round(row.expected_severity) == row.grade for row in scored_rows])
        > 0.95
    )
    assert all(
        sum(row.grade_probabilities) == pytest.approx(1)
        and min(row.grade_probabilities) >= 0
        for row in scored_rows
    )


def test_handles_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_text(Random(3), 60_000)
    rows = with_edge_case_rows(
        ["fine", "fine", "fine", long_text, long_text + " vexmire" * 1000]
    )
    scored_df = score_toxicity(
        with_conflicting_columns(
            create_documents_df(spark, rows), "toxic", "toxicity_score"
        ),
        model,
    )
    assert_rows(
        scored_df.select("doc_id", "toxic"),
        [(doc_id, doc_id == 4) for doc_id, _ in rows],
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
    # Deliberately malformed: the text ends with a truncated UTF-8 sequence.
    assert (
        score_toxicity(
            spark.sql("SELECT 'vexmire ' || string(unhex('C3')) AS text"), model
        )
        .first()
        .toxic
    )


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, known):
    docs_df = create_documents_df(spark, [(1, "blorp"), (2, None)])
    scored_df = score_toxicity(
        docs_df,
        fit_severity_model(docs_df, create_labels_df(spark, known), split_highest=2),
    )
    assert_rows(scored_df.select("expected_severity", "toxic"), [(0.0, False)] * 2)


def test_scores_match_reference_implementation(spark, model):
    weights = dict(zip(model.terms, model.weights, strict=True))

    def score_words(words, n_words):
        counts = Counter([*words, *(f"{word[:5]}-" for word in words if len(word) > 5)])
        return math.fsum(
            weights.get(term, 0) * math.sqrt(100 * n / (n_words + 20))
            for term, n in counts.items()
        )

    def reference_scores(text):
        words = [
            word.lower()
            for word in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")
        ]
        passages = (
            words[max(start, 0) : start + 128] for start in range(-64, len(words), 64)
        )
        scores = score_words(words, len(words)), max(
            score_words(passage, min(len(words), 128)) for passage in passages
        )
        return *scores, *(
            sum(1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds)
            for score in scores
        )

    texts = [text for text, _ in generate_graded_texts(4, 60)]
    rows = with_edge_case_rows([*texts, " ".join(texts), "ZOUNDERS, blorp blorp"])
    scored_df = score_toxicity(create_documents_df(spark, rows), model)
    actual_df = scored_df.select(
        "doc_id",
        "toxicity_score",
        "passage_score",
        "expected_severity",
        "passage_severity",
    )
    assert_rows(actual_df, [(doc_id, *reference_scores(text)) for doc_id, text in rows])


def test_large_vocabulary_retains_all_predictive_terms(spark):
    # Synthetic insults in groups of 50.
    groups = [
        " ".join(f"x{n}" for n in range(start, start + 50))
        for start in range(0, 5000, 50)
    ]
    texts = [
        *(group + "!" * variant for group in groups for variant in range(4)),
        *(f"fine {n}" for n in range(3000)),
    ]
    labels_df = create_labels_df(spark, [(n, int(n < 400)) for n in range(len(texts))])
    fitted_model = fit_severity_model(
        create_documents_df(spark, enumerate(texts)), labels_df
    )
    assert {f"x{n}" for n in range(5000)} <= set(fitted_model.terms)
    assert all(
        row.toxic
        for row in score_toxicity(
            create_documents_df(spark, enumerate(groups)), fitted_model
        ).collect()
    )


def test_sample_respects_size_limit_and_uses_max_label(spark):
    docs_df = create_documents_df(spark, [(i, str(i)) for i in range(50)])
    labels_df = create_labels_df(
        spark, [(i, grade) for i in range(500) for grade in (0, 2, None)]
    )
    assert [
        row.label
        for row in sample_labelled_docs(docs_df, labels_df, "grade", 10).collect()
    ] == [2] * 10


def test_held_out_accuracy_on_sample_data(spark):
    docs_df, labels_df = (
        queries.read_table(spark, get_data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = xxhash64(left("text", lit(20))) % 4 == 0
    model = fit_severity_model(
        docs_df.where(~is_held_out), labels_df, "toxic", split_highest=2
    )
    scored_df = score_toxicity(
        docs_df.where(is_held_out).join(
            labels_df.selectExpr("doc_id", "toxic AS label"), "doc_id"
        ),
        model,
    )
    toxic_rate_by_label = dict(
        scored_df.groupBy("label").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert (
        model.grades == (0, 1, 2)
        and toxic_rate_by_label[1] > 0.85
        and toxic_rate_by_label[0] < 0.01
    )

    rows = scored_df.collect()
    assert not [
        row.doc_id
        for row in rows
        if row.toxic and row.expected_severity <= 0.5 and not row.label
    ]
    padding = " ".join(
        " ".join(
            sorted(row.text for row in rows if not row.label and not row.toxic)
        ).split()[:20_000]
    )
    padded_df = create_documents_df(
        spark,
        [
            (0, padding),
            *((1, f"{row.text} {padding}") for row in rows if row.label and row.toxic),
        ],
    )
    padded_toxic_rates = dict(
        score_toxicity(padded_df, model)
        .groupBy("doc_id")
        .agg(expr("avg(int(toxic))"))
        .collect()
    )
    assert padded_toxic_rates[0] == 0 and padded_toxic_rates[1] > 0.9


def test_query_scores_every_document(spark):
    scored_rows = queries.toxicity_severity(spark, get_data_folder("sf0.001")).collect()
    assert sorted(row.doc_id for row in scored_rows) == list(range(200))
    assert 0 < sum(row.toxic for row in scored_rows) < 50
