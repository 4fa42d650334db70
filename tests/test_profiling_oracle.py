"""Profiling jobs against their DuckDB SQL."""

from __future__ import annotations

import pytest

from ridescope.plans import profiling as p
from tests.oracle import assert_same, duck

CASES = [
    (p.data_health_check, p.DATA_HEALTH_CHECK_SQL),
    (p.table_profile, p.TABLE_PROFILE_SQL),
    (p.column_cardinality, p.COLUMN_CARDINALITY_SQL),
    (p.categorical_cardinality_rank, p.CATEGORICAL_CARDINALITY_RANK_SQL),
    (p.value_frequencies, p.VALUE_FREQUENCIES_SQL),
    (p.top_values, p.TOP_VALUES_SQL),
    (p.iqr_outlier_counts, p.IQR_OUTLIER_COUNTS_SQL),
    (p.first_rows_preview, p.FIRST_ROWS_PREVIEW_SQL),
    (p.distinct_values, p.DISTINCT_VALUES_SQL),
    (p.range_violations, p.RANGE_VIOLATIONS_SQL),
    (p.referential_integrity, p.REFERENTIAL_INTEGRITY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, sf, query, sql):
    data_dir = f"{data_root}/{sf}"
    assert_same(query(spark, data_dir), duck(data_dir, sql), rel=1e-6)
