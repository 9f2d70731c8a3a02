"""Compute the count and average age by state, protocol and profession, and rank the groups within each protocol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.enrichment import CountedMaster, count_matches
from feedloom.operators.ordering import with_row_number, top_per_group

GROUP_COLUMNS = ("statedesc", "protocol", "profession")
RANKING_COLUMNS = ("seqno", "avgage", "count", *GROUP_COLUMNS)
SUMMARY_SCHEMA = "statedesc string, protocol string, profession string, count bigint, age_sum decimal(38, 0), age_count bigint"


def age_aggregates() -> list[Column]:
    """Return `count`, `age_sum` and `age_count`, weighted by `matches`. Unlike a mean, these merge incrementally."""
    return [
        F.sum("matches").alias("count"),
        F.sum(F.col("matches").cast("decimal(18, 0)") * F.col("age"))
        .cast("decimal(38, 0)")
        .alias("age_sum"),
        F.sum(F.when(F.col("age").isNotNull(), F.col("matches"))).alias("age_count"),
    ]


def average_age() -> Column:
    """Return the mean age from the `age_aggregates` columns, or null if all ages are null."""
    return (F.col("age_sum").cast("double") / F.col("age_count")).alias("avgage")


def summarize(records: DataFrame, master: CountedMaster) -> DataFrame:
    """Aggregate matched records into one row of totals per group."""
    return count_matches(records, master).groupBy(*GROUP_COLUMNS).agg(*age_aggregates())


def merge_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two summaries by summing every non-grouping column."""
    totals = (
        F.sum(name).alias(name) for name in left.columns if name not in GROUP_COLUMNS
    )
    return left.unionByName(right).groupBy(*GROUP_COLUMNS).agg(*totals)


def rank(summary: DataFrame) -> DataFrame:
    """Add `avgage` and `seqno`, the group's rank within its protocol by descending count."""
    return with_row_number(summary, ["protocol"], _ranking_order()).select(
        "*", average_age()
    )


def leaders(summary: DataFrame, count: int) -> DataFrame:
    """Return the top `count` groups per protocol without ranking the rest."""
    top_groups = top_per_group(summary, ["protocol"], _ranking_order(), count)
    return top_groups.select("*", average_age()).select(*RANKING_COLUMNS)


def _ranking_order() -> list[Column]:
    return [-F.col("count"), F.col("statedesc"), F.col("profession")]
