"""Document toxicity scoring using ordinal regression on bag-of-words features.

Terms are lowercased words and their stems, and each feature is the square root of the normalized term
frequency. Weights are non-negative, so benign words cannot offset toxic ones.
The model is fitted on a bounded sample and then applied to every document in one scan. It scores both
the full text and overlapping passages, so that toxic content is not diluted in long documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, lit, sqrt, try_divide, xxhash64

from claimcohorts.llm.arrays import counts_to_offsets
from claimcohorts.llm.labels import sample_labelled_docs
from claimcohorts.llm.ordinal import SparseMatrix, fit_ordinal
from claimcohorts.llm.tasks import ship_package, iter_text_slices, map_text_slices
from claimcohorts.llm.words import DROP_PUNCTUATION, TokenizedTexts
from claimcohorts.sources.scratch import materialize, passing_scratch

MAX_TRAINING_EXAMPLES = 20_000
STEM_LENGTH = 5
# Term frequencies are per 100 words, smoothed by adding a constant to each text's word count.
SHARE_UNIT = 100
SMOOTHING_WORDS = 20
# Feature selection threshold: minimum z-score for a term's over-representation in toxic examples.
MIN_ASSOCIATION = 3.0
PASSAGE_WORDS = 128
# Minimum probability to flag a passage. Long texts have many passages, which raises the risk of false positives.
PASSAGE_CONFIDENCE = 0.9


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model with one weight per term and ascending ``thresholds`` between ascending ``grades``."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    thresholds: tuple[float, ...]
    grades: tuple[int, ...]


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "grade",
    *,
    split_highest: int = 1,
    max_examples: int = MAX_TRAINING_EXAMPLES,
    penalty: float = 0.1,
) -> SeverityModel:
    """Fit a model to the integer ``grade_col`` of up to ``max_examples`` labelled documents. Grade 0 is non-toxic.

    For binary labels, ``split_highest`` splits the highest grade into that many quantile bins using the
    scores from an initial fit. These derived grades reflect toxic term density, not annotator judgement.

    All terms significantly associated with toxicity are used as features, with no cap on vocabulary size.
    Examples are deduplicated by text, keeping the highest grade. Examples with a null grade or ID are
    dropped. With no examples, or only non-toxic ones, the model always predicts non-toxic.
    """
    with passing_scratch():
        sample = sample_labelled_docs(docs, labels, grade_col, max_examples)
        examples = materialize(
            sample.groupBy("text").agg(F.max("label").alias("label")), "examples"
        )
        terms = _select_predictive_terms(examples)
        features, grades = _collect_examples(examples, terms, max_examples)
    classes, levels = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_ordinal(features, levels, penalty)
    if split_highest > 1 and len(thresholds):
        is_highest = grades == classes[-1]
        scores = features.dot(weights)[is_highest]
        grades[is_highest] += np.quantile(
            scores, np.arange(1, split_highest) / split_highest
        ).searchsorted(scores)
        classes, levels = np.unique(grades, return_inverse=True)
        weights, thresholds = fit_ordinal(features.only(weights > 0), levels, penalty)
    coefs = {
        term: weight
        for term, weight in zip(terms, weights.tolist(), strict=True)
        if weight > 0
    }
    return SeverityModel(
        tuple(coefs),
        tuple(coefs.values()),
        tuple(thresholds.tolist()),
        tuple(classes.tolist()) or (0,),
    )


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    max_severity: float = 0.5,
    passage_confidence: float = PASSAGE_CONFIDENCE,
) -> DataFrame:
    """Add ``toxicity_score``, ``grade_probabilities``, ``expected_severity`` and ``toxic`` for each ``text``.

    Also adds ``passage_score`` and ``passage_severity`` for the highest-scoring passage, using a sliding window of
    `PASSAGE_WORDS` words with 50% overlap. ``toxic`` is true if the expected severity exceeds ``max_severity`` for
    the full text, or for a passage whose probability of a grade above the lowest is at least ``passage_confidence``.

    Null and empty texts get the minimum score of 0. Texts are not truncated, rows are scored
    independently, and empty input yields empty output.
    """

    def build_grade_probs(score_col: str) -> list[Column]:
        tail_probs = [
            lit(1.0),
            *(1 / (1 + exp(t - col(score_col))) for t in model.thresholds),
            lit(0.0),
        ]
        return [
            tail_probs[level] - tail_probs[level + 1]
            for level in range(len(model.grades))
        ]

    text_probs = build_grade_probs("toxicity_score")
    passage_probs = build_grade_probs("passage_score")
    severity, passage_severity = (
        sum(map(mul, model.grades, probs)) for probs in (text_probs, passage_probs)
    )
    scored_df = map_text_slices(
        docs,
        partial(_score_texts, model),
        "toxicity_score double, passage_score double",
    )
    return scored_df.withColumns(
        {
            "grade_probabilities": array(*text_probs),
            "expected_severity": severity,
            "passage_severity": passage_severity,
            "toxic": (severity > max_severity)
            | (
                (passage_severity > max_severity)
                & (1 - passage_probs[0] >= passage_confidence)
            ),
        }
    )


def _select_predictive_terms(examples: DataFrame) -> list[str]:
    ship_package(examples.sparkSession)
    base_rate = examples.agg(expr("avg(int(label > 0))")).first()[0] or 0.0
    counts = examples.mapInArrow(
        _count_examples_by_term, "term binary, n bigint, n_toxic bigint"
    ).groupBy("term")
    residual = F.sum("n_toxic") - base_rate * F.sum("n")
    variance = base_rate * (1 - base_rate) * F.sum("n")
    z_scores = counts.agg(
        try_divide(residual - 0.5, sqrt(variance)).alias("association")
    )
    selected_terms = z_scores.where(col("association") >= MIN_ASSOCIATION).select(
        "term"
    )
    return sorted(
        term.decode() for term in selected_terms.toArrow()["term"].to_pylist()
    )


def _count_examples_by_term(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            occurrences = _TermOccurrences(texts)
            features, terms = occurrences.by_text(), occurrences.terms
            toxic_columns = features.columns[
                batch["label"][rows].to_numpy()[features.rows] > 0
            ]
            counts = (
                np.bincount(columns, minlength=len(terms))
                for columns in (features.columns, toxic_columns)
            )
            yield pa.record_batch(
                [terms.cast(pa.binary()), *counts], ["term", "n", "n_toxic"]
            )


def _collect_examples(
    examples: DataFrame, terms: list[str], max_examples: int
) -> tuple[SparseMatrix, np.ndarray]:
    features_df = map_text_slices(
        examples,
        partial(_extract_sparse_features, terms),
        "columns array<bigint>, values array<double>",
    )
    table = (
        features_df.withColumn("text", xxhash64("text"))
        .orderBy("text")
        .limit(max_examples)
        .toArrow()
    )
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    return (
        SparseMatrix(*(arr.to_numpy() for arr in coo_arrays), (len(table), len(terms))),
        table["label"].to_numpy().copy(),
    )


def _score_texts(model: SeverityModel, texts: list[bytes]) -> list:
    occurrences = _TermOccurrences(texts, pa.array(model.terms, pa.large_string()))
    weights = np.array(model.weights)
    passage_features, passage_offsets = occurrences.by_passage()
    return [
        occurrences.by_text().dot(weights),
        np.maximum.reduceat(passage_features.dot(weights), passage_offsets),
    ]


def _extract_sparse_features(terms: list[str], texts: list[bytes]) -> list:
    features = _TermOccurrences(texts, pa.array(terms, pa.large_string())).by_text()
    row_offsets = features.rows.searchsorted(np.arange(len(texts) + 1))
    return [
        pa.ListArray.from_arrays(row_offsets, entries)
        for entries in (features.columns, features.values)
    ]


class _TermOccurrences:
    """Positions of ``terms`` (by default, all terms) in a batch of texts. Each term is a feature matrix column."""

    def __init__(self, texts: list[bytes], terms: pa.Array | None = None):
        words = TokenizedTexts(
            [text.decode(errors="replace").encode() for text in texts],
            DROP_PUNCTUATION,
            lower=True,
        )
        unique_words, codes = words.encode()
        lowered = pc.utf8_lower(unique_words.view(pa.large_string()))
        stems = pc.utf8_replace_slice(lowered, STEM_LENGTH, len(words.data), "-")
        stems = pc.if_else(
            pc.greater(pc.utf8_length(lowered), STEM_LENGTH), stems, None
        )
        self.terms = (
            pa.concat_arrays([lowered, stems]).drop_null().unique()
            if terms is None
            else terms
        )
        columns = np.stack(
            [
                pc.index_in(form, self.terms).fill_null(-1).to_numpy()[codes]
                for form in (lowered, stems)
            ]
        )
        form_idx, word_idx = np.nonzero(columns >= 0)
        self._n_words = words.counts
        self._texts = words.owners[word_idx]
        self._columns = columns[form_idx, word_idx]
        self._positions = word_idx - words.first[self._texts]

    def by_text(self) -> SparseMatrix:
        return self._features(self._texts, self._columns, self._n_words)

    def by_passage(self) -> tuple[SparseMatrix, np.ndarray]:
        """Return a feature matrix with one row per passage, and the index of each text's first row.

        Every word falls in two overlapping passages, which may extend past the text boundaries.
        """
        stride = PASSAGE_WORDS // 2
        n_passages = self._n_words // stride + 2
        offsets = counts_to_offsets(n_passages)[:-1]
        rows = offsets[self._texts] + self._positions // stride
        sizes = self._n_words.clip(max=PASSAGE_WORDS)
        return (
            self._features(
                np.append(rows, rows + 1),
                np.tile(self._columns, 2),
                sizes.repeat(n_passages),
            ),
            offsets,
        )

    def _features(
        self, rows: np.ndarray, columns: np.ndarray, n_words: np.ndarray
    ) -> SparseMatrix:
        packed_coords, counts = np.unique_counts(rows << 32 | columns)
        values = np.sqrt(
            SHARE_UNIT * counts / (n_words[packed_coords >> 32] + SMOOTHING_WORDS)
        )
        return SparseMatrix(
            packed_coords >> 32,
            packed_coords & 0xFFFFFFFF,
            values,
            (len(n_words), len(self.terms)),
        )
