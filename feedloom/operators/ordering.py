"""Operations on ordered groups that avoid processing a large group in a single task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedloom.operators.joins import get_hot_key_threshold, join_lookup
from feedloom.operators.projection import with_computed_once
from feedloom.operators.sizing import get_shuffle_partitions
from feedloom.scratch import materialize

_BOUNDARIES_PER_PARTITION = 16
_MAX_BOUNDARIES = 65_535

# Skew slows a sort sooner than a join, so range bucketing starts at the hot key threshold divided by this factor.
_HOT_KEY_THRESHOLD_DIVISOR = 16


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the `order_by` columns and `value_columns` of the row that sorts last by `order_by` for each key.

    Map-side partial aggregation reduces each partition to one row per key before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *value_columns)).alias("latest"))
        .select(*keys, "latest.*")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    name: str = "seqno",
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1.

    For counts up to 1000, Spark applies the per-group limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= count)


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Build a sum over preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a maximum over preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    `order_by` is ascending, nulls first, and must be unique within a group. A plain window would sort each group in
    one task, so large groups are split into range buckets. Each bucket gets its own window, whose result is combined
    with an offset computed from one summary row per preceding bucket.
    """
    materialized = materialize(df, "ordered")
    keyed_df = materialized.withColumns(
        {"_group": F.struct(*keys), "_position": F.struct(*order_by)}
    )
    row_count = materialized.count()
    if row_count * _HOT_KEY_THRESHOLD_DIVISOR < get_hot_key_threshold(df.sparkSession):
        partition_by = ["_group"]
        offsets = {name: F.lit(None) for name in aggregates}
    else:
        partition_by = ["_group", "_stretch"]
        keyed_df = _assign_range_buckets(keyed_df, row_count)
        keyed_df = join_lookup(
            keyed_df,
            _compute_bucket_offsets(keyed_df, aggregates),
            partition_by,
            "left",
        )
        offsets = {name: F.col(f"_before_{name}") for name in aggregates}
    window = _preceding_rows_window(partition_by, "_position")
    aggregate_columns = [
        agg.combine(offsets[name], agg.aggregate(agg.value).over(window)).alias(name)
        for name, agg in aggregates.items()
    ]
    return keyed_df.select(*df.columns, *aggregate_columns)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "seqno",
) -> DataFrame:
    """Add a 1-based row number within groups of any size. See `with_running_aggregates` for `order_by`."""
    numbered = with_running_aggregates(
        df, keys, order_by, **{name: running_sum(F.lit(1))}
    )
    return numbered.withColumn(name, (F.col(name) + 1).cast("int"))


def _preceding_rows_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _assign_range_buckets(df: DataFrame, row_count: int) -> DataFrame:
    """Add `_stretch`, the bucket index in sort order, and `_is_cut`, which flags groups split into buckets.

    The rows with the lowest hashes are the bucket boundaries. This sample is uniform and deterministic, so each group
    gets boundaries in proportion to its size, and they do not change on recomputation.
    """
    num_boundaries = min(
        _MAX_BOUNDARIES,
        _BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )
    normalized_hash = F.xxhash64("_group", "_position") / 2.0**64 + 0.5
    boundaries = (
        # Without this filter, every task would send its lowest-hash rows to the single task that applies the limit.
        df.filter(normalized_hash < num_boundaries / row_count)
        .orderBy(normalized_hash, "_group", "_position")
        .limit(num_boundaries)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
    )
    joined = df.join(F.broadcast(boundaries), "_group", "left").withColumn(
        "_passed", F.lit(0)
    )
    # Binary search for the number of boundaries at or before the row, one bit at a time.
    bucket_index = F.col("_passed")
    for step in (2**bit for bit in reversed(range(num_boundaries.bit_length()))):
        should_advance = F.get("_cuts", bucket_index + (step - 1)) <= F.col("_position")
        joined = joined.withColumn(
            "_passed", bucket_index + F.when(should_advance, step).otherwise(0)
        )
    # Stop the optimizer from tracing the join key back through these steps, doubling the expression size at each one.
    bucketed = with_computed_once(
        joined.withColumn("_is_cut", F.col("_cuts").isNotNull()),
        "_stretch",
        bucket_index,
    )
    return bucketed.drop("_cuts", "_passed")


def _compute_bucket_offsets(
    df: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    summaries = (
        df.filter("_is_cut")
        .groupBy("_group", "_stretch")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    window = _preceding_rows_window(["_group"], "_stretch")
    offsets = (
        agg.aggregate(F.col(name)).over(window).alias(f"_before_{name}")
        for name, agg in aggregates.items()
    )
    return summaries.select("_group", "_stretch", *offsets)
