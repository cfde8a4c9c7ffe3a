"""Tests for lags, label encoding, feature vectors and splits against plain Python results."""

import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import pytest

from lotwise.operators.encoding import assemble_features, fit_label_encoding
from lotwise.operators.ordering import add_row_lags
from lotwise.operators.splitting import split_chronologically
from lotwise.plans import features
from lotwise.sources.tables import create_literal_df
from tests.building import (
    parse_ts,
    make_data_dir,
    make_reading,
    make_site,
    make_stay,
    values,
)


@pytest.mark.parametrize("block_rows", [4, 30, 10_000])
def test_lags_are_independent_of_hot_key_block_size(spark, block_rows):
    rng = random.Random(3)
    series_by_key = {
        "busy": sorted([rng.randrange(1000) for _ in range(200)] + [500] * 150),
        "middling": sorted(rng.randrange(20) for _ in range(40)),
        "quiet": [4, 9],
    }
    rows = [(key, value) for key, series in series_by_key.items() for value in series]
    rng.shuffle(rows)
    lags = {"last": ("value", 1), "earlier": ("value", 24)}
    input_df = create_literal_df(spark, rows, "key string, value int")
    lagged_df = add_row_lags(input_df, "key", ["value"], lags, block_rows)
    assert values(lagged_df, "key", "seq", "value", "last", "earlier") == [
        (
            key,
            i + 1,
            value,
            *(series[i - offset] if i >= offset else None for offset in (1, 24)),
        )
        for key, series in series_by_key.items()
        for i, value in enumerate(series)
    ]


@pytest.mark.parametrize(
    ("minutes", "validation", "sizes"),
    [
        (range(0, 660, 60), False, {"train": 8, "test": 3}),
        (range(0, 700, 7), True, {"fit": 64, "validation": 16, "test": 20}),
        ([5] * 25, True, {"fit": 16, "validation": 4, "test": 5}),
        ([5], True, {"fit": 0, "validation": 0, "test": 1}),
    ],
)
def test_split_sizes_are_exact_with_duplicate_rows(spark, minutes, validation, sizes):
    rows = sorted(
        (parse_ts("03-30 00:00") + timedelta(minutes=m), i % 2)
        for i, m in enumerate(minutes)
    )
    reversed_df = create_literal_df(
        spark, rows[::-1], "timestamp timestamp_ntz, tie int"
    )
    split = split_chronologically(reversed_df, ["tie"], validation)
    assert split.sizes == sizes
    split_names = Counter(sizes).elements()
    assert values(split.rows) == sorted(
        (*row, name) for row, name in zip(rows, split_names)
    )


def test_split_rejects_train_fraction_of_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split_chronologically(spark.range(1), [], share=Fraction(1))


def test_label_encoding_uses_code_point_order_and_defaults_for_unseen_labels(spark):
    schema = "carpark_id string, area string, agency string"
    train_rows = [
        ("2", "b", None),
        ("10", "B", "URA"),
        ("A1", "B", "HDB"),
        ("～", "B", "HDB"),
    ]
    vocabulary = fit_label_encoding(
        create_literal_df(spark, [*train_rows, ("\U0001f697", "B", "HDB")], schema)
    )
    encoded_df = vocabulary.encode(
        create_literal_df(spark, [*train_rows, ("ZZ", None, "LTA")], schema)
    )
    assert values(
        encoded_df, "carpark_id", "carpark_encoded", "area_encoded", "agency_encoded"
    ) == [
        ("10", 0, 0, 1),
        ("2", 1, 1, 2),
        ("A1", 2, 0, 0),
        ("ZZ", None, 0, 0),
        ("～", 3, 0, 0),
    ]


def test_feature_vector_has_input_columns_followed_by_one_hot_site(spark):
    input_df = create_literal_df(
        spark, [(7, 2), (8, None)], "hour int, carpark_encoded int"
    )
    rows = (
        assemble_features(input_df, ["absent", "hour"], site_count=3)
        .orderBy("hour")
        .collect()
    )
    assert [list(row.features.toArray()) for row in rows] == [
        [0, 7, 0, 0, 1],
        [0, 8, 0, 0, 0],
    ]


def test_site_with_only_24_readings_is_encoded_but_excluded_from_training(
    spark, tmp_path
):
    start = parse_ts("04-01 00:30")
    history = [
        make_reading(carpark_id, start + timedelta(hours=hour), hour)
        for carpark_id, count in (("A", 24), ("B", 25))
        for hour in range(count)
    ]
    input_dir = make_data_dir(
        tmp_path / "data",
        availability=history,
        carparks=[make_site("A"), make_site("B", area="SOUTH")],
        stays=[
            make_stay(1, "A", "04-02 05:59"),
            make_stay(2, "B", "04-05 05:00"),
            make_stay(3, "C", None),
        ],
    )
    training_df = features.build_one_hot_training_set(spark, input_dir)
    assert values(training_df, "carpark_id", "seq", "site_index", "site_count") == [
        ("B", 25, 1, 2)
    ]

    serving_df = features.serving_features(spark, input_dir, output=str(tmp_path))
    assert values(serving_df, "stay_id", "site_index", "lag_observed") == [
        (1, None, True),
        (2, 1, False),
    ]
    stored_rows = (
        spark.read.parquet(str(tmp_path / "serving_features"))
        .orderBy("stay_id")
        .collect()
    )
    assert [row.features.toArray().tolist() for row in stored_rows] == [
        [5, 2, 0, 100, 0, 0, 5, 0, 0],
        [5, 5, 1, 100, 1, 0, 0, 0, 1],
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "reports/unusable_stays"))
    assert values(rejected_df, "stay_id", "reason") == [(3, "unknown_site")]
