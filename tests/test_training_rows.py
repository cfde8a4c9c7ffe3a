"""Tests for query plan efficiency when building the training set."""

from lotwise.operators import features
from tests.building import make_reading, make_site, table
from tests.comparing import get_physical_plan


def test_join_with_small_site_table_does_not_shuffle_readings(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    original_row_lag_features = features.row_lag_features

    def row_lag_features_spy(clean_df, lags):
        plans.append(get_physical_plan(clean_df))
        return original_row_lag_features(clean_df, lags)

    monkeypatch.setattr(features, "row_lag_features", row_lag_features_spy)
    readings = [
        make_reading(carpark_id, f"05-{day:02} 10:00", day)
        for carpark_id in "AB"
        for day in range(1, 30)
    ]
    input_dfs = table(spark, "availability", readings), table(
        spark, "carparks", [make_site("A")]
    )
    assert features.build_training_set(*input_dfs, features.ONE_HOT).sizes == {
        "train": 4,
        "test": 1,
    }
    assert "hashpartitioning" not in plans[0]
