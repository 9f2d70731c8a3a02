"""Skew-tolerant joins between a large DataFrame and a lookup table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.sizing import SizedDataFrame, check_size, get_shuffle_partitions
from feedloom.scratch import materialize

HOT_KEY_SETTING = "spark.feedloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

_SAMPLES_PER_HOT_KEY = 100
_SALT_BUCKETS_PER_HOT_KEY = 4


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup` on shared key columns; `how` is `inner`, `left`, `left_semi` or `left_anti`.

    A lookup that passes the size check is broadcast to avoid shuffling `df`. A larger one uses a shuffle join, with
    each hot key salted in proportion to its row count. Detecting hot keys takes an extra scan of the join keys, so
    `df` should ideally be materialized.
    """
    sized_lookup = check_size(lookup)
    return prepare_join(df, sized_lookup, on, how)(sized_lookup.rows)


def prepare_join(
    df: DataFrame, sized_lookup: SizedDataFrame, on: Sequence[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins `df` to a lookup like `join_lookup`, reusing one size check across lookups."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    hot_keys = (
        None if sized_lookup.is_small or df.isStreaming else _detect_hot_keys(df, on)
    )
    if hot_keys is None:
        return lambda lookup: df.join(sized_lookup.join_side(lookup), list(on), how)
    return lambda lookup: _salted_join(df, lookup, on, how, hot_keys)


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    def with_salt_count(side: DataFrame) -> DataFrame:
        key_hash = F.xxhash64(
            *(F.col(name).try_cast(nullable_schema[name].dataType) for name in on)
        )
        return side.withColumn("_key_hash", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )

    nullable_schema = df.schema.toNullable()
    salt_count = F.coalesce("_salts", F.lit(1))
    # Salt by partition id: it spreads even identical rows and, unlike rand(), is stable across task retries.
    salted = with_salt_count(df).withColumn(
        "_salt", F.pmod(F.spark_partition_id(), salt_count)
    )
    replicated = with_salt_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    salted, replicated = (
        side.drop("_key_hash", "_salts") for side in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _detect_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return each hot key's hash and number of salt buckets, or None if there are no hot keys.

    Key frequencies are estimated from a sample, which affects only partitioning, never the join result. A hot key
    needs at least a quarter of an average partition's rows, so there are at most four hot keys per partition.
    """
    row_threshold = get_hot_key_threshold(df.sparkSession)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / row_threshold)
    sample = df.select(F.xxhash64(*on).alias("_key_hash")).sample(fraction, seed=0)
    key_counts = materialize(sample.groupBy("_key_hash").count(), "sightings")
    sample_size, max_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    sample_threshold = max(
        row_threshold * fraction,
        (sample_size or 0) / num_partitions / _SALT_BUCKETS_PER_HOT_KEY,
    )
    if not max_count or max_count < sample_threshold:
        return None
    salt_count = F.ceil(
        F.col("count") * _SALT_BUCKETS_PER_HOT_KEY / sample_threshold
    ).cast("int")
    return key_counts.filter(F.col("count") >= sample_threshold).select(
        "_key_hash", salt_count.alias("_salts")
    )
