"""DuckDB SQL reference queries for each model's test set."""

from lotwise.plans.features_sql import (
    ONE_HOT_TRAINING_ROWS,
    TRAINING_ROWS,
    UNLAGGED_TRAINING_ROWS,
)


def _test_rows_sql(training_rows_sql: str) -> str:
    return f"""
    SELECT carpark_id, seq, timestamp, available_lots AS actual
    FROM ({training_rows_sql}) WHERE split = 'test'
    """


LAGGED_TEST_ROWS = _test_rows_sql(TRAINING_ROWS)
UNLAGGED_TEST_ROWS = _test_rows_sql(UNLAGGED_TRAINING_ROWS)
ONE_HOT_TEST_ROWS = _test_rows_sql(ONE_HOT_TRAINING_ROWS)
