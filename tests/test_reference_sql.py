"""Every batch job equals its DuckDB reference SQL on the small and the odd tables.

The reference SQL states each result directly (a last-value scan for the
as-of join, one running sum per street for the fold), independently of the
bucketed, skew-safe plans the jobs use.
"""

from __future__ import annotations

import pytest

from curbstone.plans import jobs
from curbstone.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duck

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, dataset, name):
    data_dir = f"{data_root}/{dataset}"
    expected = duck(data_dir).execute(REFERENCE_SQL[name]).df()
    assert_same(getattr(jobs, name)(spark, data_dir), expected)
