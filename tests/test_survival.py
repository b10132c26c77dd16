import numpy as np
import pytest
from pyspark.sql.functions import col

from claimcohorts.models import hazards
from claimcohorts.queries import infants
from claimcohorts.queries.specifications import with_dependencies
from tests.support import create_df

INFANT_FOLLOW_UP_SQL = with_dependencies("""-- uses: infant_records
SELECT any_claim_time, any_claim_event, ins = 'Commercial', ins = 'Other', days_to_enroll > 0, birth_year - 2019
FROM infant_records
WHERE days_to_enroll <= 360 AND birth_year <= 2025 AND followup_days >= 0
""")


def reference_gradient(subjects: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Return the gradient of the penalized log partial likelihood, which is zero at the unique maximum."""
    time = subjects[:, 0]
    event = subjects[:, 1]
    x = subjects[:, 2:]
    risk = np.exp(x @ beta)
    risk_set_means = [
        np.average(x[time >= t], axis=0, weights=risk[time >= t])
        for t in time[event == 1]
    ]
    return (x[event == 1] - risk_set_means).sum(axis=0) - beta


def test_cox_fit_is_finite_under_complete_separation(spark):
    subjects = [(0, 1, 1)] * 500 + [(9, 0, 0)] * 500
    subjects_df = create_df(spark, "time int, event int, x int", subjects)
    (estimate,) = hazards.fit_cox(
        subjects_df, {"x": col("x")}, "time", "event"
    ).collect()
    assert (
        abs(
            reference_gradient(
                np.array(subjects, dtype=float), np.log([estimate.hazard_ratio])
            )[0]
        )
        < 1e-6
    )


def test_cox_fit_supports_continuous_covariate(spark):
    subjects_df = spark.range(300).selectExpr(
        "id % 17 AS time", "int(id % 3 > 0) AS event", "sin(id) + time / 9 AS x"
    )
    (estimate,) = hazards.fit_cox(
        subjects_df, {"x": col("x")}, "time", "event"
    ).collect()
    assert (
        abs(
            reference_gradient(
                np.array(subjects_df.collect()), np.log([estimate.hazard_ratio])
            )[0]
        )
        < 1e-6
    )
