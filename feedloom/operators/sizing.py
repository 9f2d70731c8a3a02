"""Size checks that guard every broadcast and every window over a potentially large group."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from feedloom.scratch import materialize

SMALL_TABLE_SETTING = "spark.feedloom.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 32 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8
_COMPRESSION_RATIO = 4
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


class SizedDataFrame(NamedTuple):
    """A DataFrame and the result of its size check. Use `rows` downstream, as it may have been materialized."""

    rows: DataFrame
    is_small: bool

    def join_side(self, df: DataFrame) -> DataFrame:
        """Hint `df` for a broadcast join if `is_small`, else a sort-merge join. It must be no larger than `rows`."""
        return F.broadcast(df) if self.is_small else df.hint("merge")


def get_small_table_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source files. Sources without statistics, such as topics, count as very large."""
    # PySpark has no accessor for these statistics, which `explain("cost")` prints.
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def is_tiny(df: DataFrame) -> bool:
    """Return whether the source files total at most a few megabytes, without triggering a Spark job."""
    return estimate_input_bytes(df) * _COMPRESSION_RATIO < get_small_table_threshold(
        df.sparkSession
    )


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse, unless its input is so small that recomputing it is cheaper."""
    return df if is_tiny(df) else materialize(df, "reused")


def check_size(df: DataFrame) -> SizedDataFrame:
    """Check whether `df` is small enough to broadcast.

    Spark's size estimates are unreliable after a filter or aggregation, so `df` is materialized first if needed.
    """
    return check_materialized_size(materialize_if_needed(df))


def check_materialized_size(df: DataFrame) -> SizedDataFrame:
    """Check the file size and, if it is small, the estimated in-memory size, which can be much larger."""
    limit = get_small_table_threshold(df.sparkSession)
    return SizedDataFrame(
        df,
        estimate_input_bytes(df) < limit
        and (df.agg(F.sum(_estimate_row_bytes(df.schema))).first()[0] or 0) < limit,
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    varlen_fields = (
        field for field in schema if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    )
    lengths = (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in varlen_fields
    )
    return sum(
        lengths, F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema)).cast("bigint")
    )
