"""Churn features, labels and datasets against their DuckDB SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from ridescope.plans import churn
from tests.oracle import assert_same, duck

CASES = [
    (churn.reference_dates, churn.REFERENCE_DATES_SQL),
    (churn.rider_trip_aggregates, churn.RIDER_TRIP_AGGREGATES_SQL),
    (churn.rider_rfm_features, churn.RIDER_RFM_FEATURES_SQL),
    (churn.rider_session_features, churn.RIDER_SESSION_FEATURES_SQL),
    (churn.rider_master_table, churn.RIDER_MASTER_TABLE_SQL),
    (churn.recency_churn_label, churn.RECENCY_CHURN_LABEL_SQL),
    (churn.probability_churn_label, churn.PROBABILITY_CHURN_LABEL_SQL),
    (churn.trip_activity_trend, churn.TRIP_ACTIVITY_TREND_SQL),
    (churn.full_history_churn_dataset, churn.FULL_HISTORY_CHURN_DATASET_SQL),
    (churn.leak_free_churn_dataset, churn.LEAK_FREE_CHURN_DATASET_SQL),
    (churn.churn_model_table, churn.CHURN_MODEL_TABLE_SQL),
    (churn.multi_cutoff_training_sets, churn.MULTI_CUTOFF_TRAINING_SETS_SQL),
    (churn.class_weighted_training_set, churn.CLASS_WEIGHTED_TRAINING_SET_SQL),
    (churn.riders_without_trips, churn.RIDERS_WITHOUT_TRIPS_SQL),
    (churn.label_class_balance, churn.LABEL_CLASS_BALANCE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, sf, query, sql):
    data_dir = f"{data_root}/{sf}"
    assert_same(query(spark, data_dir), duck(data_dir, sql))
