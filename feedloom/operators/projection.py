"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from re-evaluating `value`.

    Spark pushes a filter below a projection by inlining the projected expression at each reference, so a filter on
    three fields would split the line three more times. Generator output cannot be inlined this way.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def supports_filter_pushdown(df: DataFrame) -> bool:
    """Return False if a nondeterministic plan blocks pushdown, as when text file lines are assigned ids on read."""
    return df._jdf.queryExecution().analyzed().deterministic()
