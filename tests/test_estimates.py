"""Test approximate queries against exact results."""

from collections import defaultdict

import pytest

from claimcohorts.queries import infants
from claimcohorts.queries.specifications import with_dependencies
from claimcohorts.reports.infants import PERCENTILES, TIMING_MEASURES
from tests.support import get_data_folder, run_sql

EXACT_VOLUMES_SQL = """
SELECT yr, submitter, count(*), count(DISTINCT pers_id), count(DISTINCT (pers_id, clm_id)) FILTER (clm_id IS NOT NULL)
FROM medical_adj, unnest([ifnull(CAST(payor_code AS VARCHAR), 'Unknown'), 'Total']) AS submitters(submitter)
WHERE yr IS NOT NULL AND pers_id IS NOT NULL
GROUP BY ALL
"""
EXACT_TIMINGS_SQL = with_dependencies(f"""-- uses: infants_by_group
SELECT ins, {", ".join(TIMING_MEASURES)} FROM infants_by_group WHERE birth_year <= 2024
""")


@pytest.fixture(params=["sample", "dirty"])
def folder(request, dirty_folder) -> str:
    return dirty_folder if request.param == "dirty" else get_data_folder("sf0.1")


def test_percentile_rank_error_is_within_one_percent(spark, folder):
    values_by_group = defaultdict(list)
    for ins, *timings in run_sql(folder, EXACT_TIMINGS_SQL)[1]:
        for measure, days in zip(TIMING_MEASURES, timings, strict=True):
            if days is not None:
                values_by_group[measure, ins].append(days)
    estimates = infants.approx_timing_quantiles(spark, folder).collect()
    assert len(estimates) == len(values_by_group) * len(PERCENTILES)
    for row in estimates:
        exact_values = values_by_group[row.measure, row.ins]
        assert row.n == len(exact_values) and row.days in exact_values
        assert (
            100 * sum(days <= row.days for days in exact_values)
            >= (row.percentile - 1) * row.n
        )
        assert (
            100 * sum(days < row.days for days in exact_values)
            <= (row.percentile + 1) * row.n
        )
