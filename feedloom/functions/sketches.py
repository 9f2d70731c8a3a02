"""Approximate distinct counts in fixed memory, using Spark's HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^13 registers: at most about 4 kB per stored sketch, and a standard error of 1.2%.
_REGISTER_BITS = 13


def distinct_sketch(col: Column | str) -> Column:
    """Aggregate non-null values into a sketch. Values are hashed first because sketches ignore empty strings."""
    return F.hll_sketch_agg(F.when(F.isnotnull(col), F.xxhash64(col)), _REGISTER_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch.

    An unmerged sketch uses an estimator that depends on insertion order. A union with itself disables that
    estimator, so the result depends only on the set of values, not on partitioning or duplicates.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
