"""Predict whether a person with delivery codes but no date of birth would pass the age rule.

The episode method keeps such persons, although infants can have delivery codes too. Their other codes
distinguish mothers from infants, so a naive Bayes model is trained on persons of known age. It needs
only per-code counts, so all folds are trained in a single aggregation, without iterating.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, inline, lit, pmod, xxhash64

from claimcohorts.operators.joins import lookup_join, selective_join
from claimcohorts.operators.ranking import with_block_position
from claimcohorts.plans.deliveries import IN_RANGE, UNKNOWN
from claimcohorts.sources.scratch import materialize

N_FOLDS = 5
# Smoothing pseudo-count: adds this many persons at the base rate to each code, shrinking the weights of rare codes.
PRIOR_PERSONS = 10

log = logging.getLogger(__name__)


def label_persons(service_days: DataFrame) -> DataFrame:
    """Return one ``label`` per person: 1 if in range, 0 if excluded by the age rule, null if age is unknown."""
    label = f"CASE age_status WHEN '{IN_RANGE}' THEN 1 WHEN '{UNKNOWN}' THEN NULL ELSE 0 END"
    return service_days.groupBy("pers_id").agg(expr(f"max({label}) AS label"))


def extract_code_tokens(diagnoses: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Hash each person's billed codes to a fixed-size ``token``, namespacing diagnoses and procedures separately."""

    def hash_codes(df: DataFrame, column: str) -> DataFrame:
        return df.where(f"trim({column}) != ''").selectExpr(
            "pers_id", f"xxhash64('{column}', trim({column})) AS token"
        )

    return hash_codes(diagnoses, "dx").union(hash_codes(claim_lines, "proc_cd"))


def score_persons(
    labels: DataFrame, codes: DataFrame, folds: int = N_FOLDS
) -> DataFrame:
    """Add ``score``, the estimated probability of label 1, from each person's distinct `extract_code_tokens`.

    Persons are assigned to folds by hash and scored out of fold, using only the other folds' labels.
    Codes are correlated rather than independent, so their summed weight of evidence is divided by
    the square root of the code count.
    """
    persons = materialize(
        labels.withColumn("fold", pmod(xxhash64("pers_id"), lit(folds)).cast("int")),
        "labels",
    )
    tokens = materialize(
        selective_join(codes, persons, ["pers_id"]).distinct(), "tokens"
    )

    base_rate = lit(_base_rates(persons, folds))[col("fold")]
    smoothed_rate = (col("n_positive") + PRIOR_PERSONS * base_rate) / (
        col("n_labelled") + PRIOR_PERSONS
    )
    weights = _out_of_fold_counts(tokens, ["token"], folds).select(
        "token",
        "fold",
        (_log_odds(smoothed_rate) - _log_odds(base_rate)).alias("weight"),
    )
    evidence = (
        lookup_join(tokens.drop("label"), weights, ["token", "fold"])
        .groupBy("pers_id")
        .agg(expr("sum(weight) / sqrt(count(*)) AS evidence"))
    )
    log_odds = _log_odds(base_rate) + expr("coalesce(evidence, 0)")
    score = 1 / (1 + exp(-log_odds))
    return persons.join(evidence, "pers_id", "left").select(
        "pers_id", "label", score.alias("score")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the number of persons of unknown age expected to pass.

    Scores are ranked exactly, using as many range partitions as needed. Ties count as one half.
    """
    score_counts = scored.groupBy("score").agg(
        expr("count_if(label = 1) AS n_pass"),
        expr("count_if(label = 0) AS n_fail"),
        expr("count_if(label IS NULL) AS n_unknown"),
        expr("sum(if(label IS NULL, score, 0)) AS n_expected"),
    )
    cumulative_negatives = with_block_position(
        score_counts, [], [col("score")], weight="n_fail"
    )
    ranked = cumulative_negatives.withColumn("n_beaten", expr("position - n_fail / 2"))
    return ranked.selectExpr(
        "coalesce(sum(n_pass), 0) AS n_pass",
        "coalesce(sum(n_fail), 0) AS n_fail",
        "try_divide(sum(n_pass * n_beaten), double(sum(n_pass)) * sum(n_fail)) AS auc",
        "coalesce(sum(n_unknown), 0) AS n_unknown",
        "coalesce(sum(n_expected), 0) AS n_unknown_expected_to_pass",
    )


def log_model_quality(scored: DataFrame) -> DataFrame:
    """Log the out-of-fold evaluation metrics and return the materialized scores."""
    scored = materialize(scored, "scores")
    log.info("age rule model on unseen persons: %s", evaluate(scored).first().asDict())
    return scored


def _out_of_fold_counts(df: DataFrame, keys: list[str], folds: int) -> DataFrame:
    """For each key and ``fold``, count the labelled and positive rows in all other folds."""
    count_exprs = (
        f"named_struct('fold', {fold}, 'n_labelled', count_if(fold != {fold} AND label IS NOT NULL), "
        f"'n_positive', count_if(fold != {fold} AND label = 1))"
        for fold in range(folds)
    )
    return (
        df.groupBy(*keys)
        .agg(array(*map(expr, count_exprs)).alias("counts"))
        .select(*keys, inline("counts"))
    )


def _base_rates(persons: DataFrame, folds: int) -> list[float]:
    counts = sorted(_out_of_fold_counts(persons, [], folds).collect())
    return [(fold.n_positive + 1) / (fold.n_labelled + 2) for fold in counts]


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
