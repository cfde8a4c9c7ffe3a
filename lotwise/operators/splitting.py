"""Chronological splits, so models are always evaluated on data that follows their training data."""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)

from lotwise.functions.clock import (
    from_epoch_hour,
    to_epoch_hour,
    year_of_epoch_hour,
    local_time_literal,
)
from lotwise.operators.monitoring import QUANTILE_ACCURACY
from lotwise.operators.ordering import SortOrder, add_row_numbers
from lotwise.sources.tables import create_literal_df

TRAIN_SHARE = Fraction(4, 5)


@dataclass(frozen=True)
class Split:
    """Rows labeled with a ``split`` column, the size of each split, and the years covered."""

    rows: DataFrame
    sizes: Mapping[str, int]
    years: frozenset[int] = frozenset()


def split_sizes(total_rows: int, share: Fraction, validation: bool) -> dict[str, int]:
    """Return train/test sizes, or fit/validation/test sizes by applying ``share`` again to train."""
    train_size = math.floor(total_rows * share)
    if not validation:
        return {"train": train_size, "test": total_rows - train_size}
    fit_size = math.floor(train_size * share)
    return {
        "fit": fit_size,
        "validation": train_size - fit_size,
        "test": total_rows - train_size,
    }


def split_chronologically(
    df: DataFrame,
    tie_breakers: SortOrder,
    validation: bool = False,
    share: Fraction = TRAIN_SHARE,
) -> Split:
    """Assign rows to splits of exact sizes, ordered by ``timestamp`` and then ``tie_breakers``.

    To avoid a global sort, hourly row counts locate the hour containing each split boundary. Only
    rows in those hours are numbered; all other rows are assigned by their hour alone.
    """
    if not 0 < share < 1:
        raise ValueError("The share of rows to train on must lie between 0 and 1.")
    epoch_hour = to_epoch_hour("timestamp")
    hourly_counts = sorted(df.groupBy(epoch_hour).count().collect())
    *row_offsets, total_rows = accumulate(
        (count for _, count in hourly_counts), initial=0
    )
    sizes = split_sizes(total_rows, share, validation)
    boundaries = list(accumulate(sizes.values()))[:-1]
    if not total_rows:
        return Split(df.withColumn("split", lit("test")), sizes)

    def get_split_label(boundary_flags: Sequence[Column]) -> Column:
        return lit(list(sizes))[sum(flag.cast("int") for flag in boundary_flags)]

    hour_indices = [bisect_right(row_offsets, boundary) - 1 for boundary in boundaries]
    boundary_hours = [
        (hourly_counts[i][0], boundary - row_offsets[i])
        for boundary, i in zip(boundaries, hour_indices)
    ]
    timestamp = col("timestamp")
    in_boundary_hour = reduce(
        or_,
        (
            (timestamp >= from_epoch_hour(hour))
            & (timestamp < from_epoch_hour(hour + 1))
            for hour, _ in boundary_hours
        ),
    )
    past_boundary_by_hour = [
        timestamp >= from_epoch_hour(hour) for hour, _ in boundary_hours
    ]
    non_boundary_rows = df.filter(~in_boundary_hour).withColumn(
        "split", get_split_label(past_boundary_by_hour)
    )
    numbered = add_row_numbers(
        df.filter(in_boundary_hour).withColumn("_hour", epoch_hour),
        ["timestamp", *tie_breakers],
        "_place",
        ["_hour"],
    )
    past_boundary_by_row = [
        expr(f"_hour > {hour} OR _hour = {hour} AND _place > {offset}")
        for hour, offset in boundary_hours
    ]
    boundary_rows = numbered.select(
        *df.columns, get_split_label(past_boundary_by_row).alias("split")
    )
    years = frozenset(year_of_epoch_hour(hour) for hour, _ in hourly_counts)
    return Split(non_boundary_rows.unionByName(boundary_rows), sizes, years)


def approx_split_cutoffs(df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return approximate timestamp percentiles and the exact row count at or before each."""
    quantiles = [percent / 100 for percent in percents]
    cutoffs = df.agg(
        percentile_approx("timestamp", quantiles, QUANTILE_ACCURACY)
    ).first()[0]
    if cutoffs is None:
        schema = (
            "percent int, readings bigint, cutoff timestamp_ntz, rows_through bigint"
        )
        return create_literal_df(df.sparkSession, [], schema)
    summaries = [
        struct(
            lit(percent).alias("percent"),
            F.count("*").alias("readings"),
            local_time_literal(cutoff).alias("cutoff"),
            count_if(col("timestamp") <= local_time_literal(cutoff)).alias(
                "rows_through"
            ),
        )
        for percent, cutoff in zip(percents, cutoffs)
    ]
    return df.agg(array(*summaries).alias("cutoffs")).select(inline("cutoffs"))
