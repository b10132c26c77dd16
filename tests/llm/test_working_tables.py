"""Test that operators clean up intermediate tables, keeping only those their result reads."""

from random import Random

import pytest

from claimcohorts.llm.simhash import drop_near_duplicates, find_near_duplicates
from claimcohorts.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import create_documents_df, generate_text
from tests.support import get_input_table_paths


@pytest.mark.parametrize(
    ("operator", "n_rows"),
    [
        (find_near_duplicates, 12),
        (drop_near_duplicates, 4),
        (remove_repeated_passages, 12),
    ],
)
def test_removes_unreferenced_intermediate_tables(spark, new_tables, operator, n_rows):
    result_df = operator(
        create_documents_df(
            spark,
            [
                (n, generate_text(Random(n % 4), 5000) + " end" * (n // 8))
                for n in range(12)
            ],
        )
    )
    assert new_tables() == get_input_table_paths(result_df)
    assert len(result_df.collect()) == n_rows
