"""Cox proportional hazards model for durations in whole days and a few discrete covariates.

Subjects with the same covariates and day are interchangeable, so they are pre-aggregated into one materialized cell.
Each Newton step is one aggregation over the cells, and only a single row of sums is collected to the driver.
"""

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, map_from_arrays

from claimcohorts.sources.scratch import briefly_materialized

MAX_NEWTON_STEPS = 200
MAX_STEP = 2.0
TOLERANCE = 1e-10


def fit_cox(
    subjects: DataFrame,
    terms: Mapping[str, Column],
    time: str,
    event: str,
    ridge: float = 1.0,
) -> DataFrame:
    """Fit a Cox model and return one row per term with its ``hazard_ratio`` and the subject and event counts.

    Ties use Breslow's method. An L2 penalty of ``ridge`` times half the sum of squared coefficients is
    subtracted from the log partial likelihood, which gives a unique, finite fit even for a constant term.
    """
    covariates = (
        term.cast("double").alias(f"x{i}") for i, term in enumerate(terms.values())
    )
    counts = (count("*").alias("n_subjects"), F.sum(event).alias("n_events"))
    with briefly_materialized(
        subjects.groupBy(col(time).alias("day"), *covariates).agg(*counts), "cells"
    ) as cells:
        n_subjects, n_events = (
            total or 0
            for total in cells.selectExpr("sum(n_subjects)", "sum(n_events)").first()
        )
        coefficients = (
            _maximize_likelihood(cells, len(terms), ridge)
            if n_events
            else np.zeros(len(terms))
        )

    hazard_ratios = map_from_arrays(
        lit(list(terms)), lit(np.exp(coefficients).tolist())
    )
    return subjects.sparkSession.range(1, numPartitions=1).select(
        explode(hazard_ratios).alias("term", "hazard_ratio"),
        lit(n_subjects).cast("bigint").alias("n_subjects"),
        lit(n_events).cast("bigint").alias("n_events"),
    )


def _maximize_likelihood(cells: DataFrame, n_terms: int, ridge: float) -> np.ndarray:
    """Maximize the penalized log partial likelihood using Newton's method with step halving."""

    def evaluate_objective(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        value, gradient, information = _partial_likelihood(cells, beta)
        return (
            value - ridge * (beta @ beta) / 2,
            gradient - ridge * beta,
            information + ridge * np.eye(n_terms),
        )

    beta = np.zeros(n_terms)
    value, gradient, information = evaluate_objective(beta)
    for _ in range(MAX_NEWTON_STEPS):
        step = np.linalg.solve(information, gradient)
        if (step_size := np.abs(step).max()) < TOLERANCE:
            return beta
        step *= min(1.0, MAX_STEP / step_size)
        while (candidate := evaluate_objective(beta + step))[0] < value - TOLERANCE * (
            1 + abs(value)
        ):
            step /= 2
        beta, (value, gradient, information) = beta + step, candidate
    raise ArithmeticError("the hazard model did not converge")


def _partial_likelihood(
    cells: DataFrame, beta: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partial likelihood, its gradient and the information matrix at ``beta``."""
    terms = [f"x{i}" for i in range(len(beta))]
    pairs = list(combinations_with_replacement(terms, 2))
    predictor = sum(
        coefficient * col(term)
        for coefficient, term in zip(beta.tolist(), terms, strict=True)
    )
    factors = {
        "risk": "1",
        **{f"risk_{x}": x for x in terms},
        **{f"risk_{x}_{y}": f"{x} * {y}" for x, y in pairs},
    }
    observed = [
        "sum(n_events) AS n",
        *(f"sum(n_events * {x}) AS observed_{x}" for x in ("predictor", *terms)),
    ]
    # A day's risk set is all subjects whose time is that day or later. The window processes only one row per day.
    at_risk = [
        f"sum(sum(n_subjects * exp(predictor) * {factor})) OVER (ORDER BY day DESC) AS {name}"
        for name, factor in factors.items()
    ]
    daily_sums = (
        cells.withColumn("predictor", predictor)
        .groupBy("day")
        .agg(*map(expr, [*observed, *at_risk]))
    )
    log_likelihood, *sums = daily_sums.selectExpr(
        "sum(observed_predictor - n * ln(risk))",
        *(f"sum(observed_{x} - n * risk_{x} / risk)" for x in terms),
        *(
            f"sum(n * (risk_{x}_{y} - risk_{x} * risk_{y} / risk) / risk)"
            for x, y in pairs
        ),
    ).first()
    information = np.zeros((len(terms), len(terms)))
    upper_indices = np.triu_indices(len(terms))
    information[upper_indices] = information[upper_indices[::-1]] = sums[len(terms) :]
    return log_likelihood, np.array(sums[: len(terms)]), information
