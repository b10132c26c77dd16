import logging

import numpy as np
import pytest

from claimcohorts.models import age_rule
from claimcohorts.queries import deliveries
from claimcohorts.queries.specifications import with_dependencies
from tests.support import assert_rows, get_data_folder, create_df, run_sql

LABELS_SQL = with_dependencies("""-- uses: delivery_dated_hits
SELECT DISTINCT pers_id, CASE WHEN age_status = 'in range' THEN 1 WHEN age_status IS NULL THEN 0 END
FROM delivery_dated_hits
""")


def compute_pairwise_auc(scored_rows) -> float:
    positive_scores, negative_scores = (
        np.array([row.score for row in scored_rows if row.label == label])
        for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_held_out_auc_meets_threshold_and_is_reported(spark, caplog):
    with caplog.at_level(logging.INFO, "claimcohorts"):
        scored_rows = deliveries.age_rule_classifier(
            spark, get_data_folder("sf0.01")
        ).collect()
    assert compute_pairwise_auc(scored_rows) >= 0.9
    assert "auc" in caplog.text
    evaluation = deliveries.age_rule_evaluation(
        spark, get_data_folder("sf0.01")
    ).first()
    assert evaluation.auc == pytest.approx(compute_pairwise_auc(scored_rows), abs=1e-9)
    assert evaluation.n_unknown_expected_to_pass == pytest.approx(
        sum(row.score for row in scored_rows if row.label is None)
    )


def test_labels_match_sql_and_scores_are_deterministic(
    spark, spark_at_scale, dirty_folder
):
    scored_df = deliveries.age_rule_classifier(spark_at_scale, dirty_folder)
    assert_rows(scored_df.drop("score"), run_sql(dirty_folder, LABELS_SQL)[1])
    assert all(0 <= row.score <= 1 for row in scored_df.collect())
    assert_rows(deliveries.age_rule_classifier(spark, dirty_folder), scored_df)


def test_person_label_does_not_leak_into_own_score(spark):
    codes_df = create_df(
        spark,
        "pers_id bigint, token bigint",
        [(p, t) for p in range(40) for t in (p % 2, 10 + p % 5)],
    )

    def compute_scores(first_person_label: int) -> dict[int, float]:
        labels = [
            (0, first_person_label),
            *((person_id, person_id % 2) for person_id in range(1, 40)),
            (99, None),
        ]
        scored_df = age_rule.score_persons(
            create_df(spark, "pers_id bigint, label int", labels), codes_df
        )
        return {row.pers_id: row.score for row in scored_df.collect()}

    before = compute_scores(0)
    after = compute_scores(1)
    assert after[0] == pytest.approx(before[0], abs=1e-12)
    assert after != pytest.approx(before)
    assert before[99] == pytest.approx(0.5, abs=0.15)
