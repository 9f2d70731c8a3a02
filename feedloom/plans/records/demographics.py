"""Customer age and profession statistics per state and protocol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import ranking
from feedloom.operators.enrichment import CountedMaster, count_matches
from feedloom.operators.joins import join_lookup
from feedloom.operators.ordering import running_sum, with_running_aggregates
from feedloom.sinks.tables import VersionChangeLog, SnapshotTable
from feedloom.storage import Location

QUARTILES = (25, 50, 75)


class IncrementalRanking:
    """A cumulative ranking of all records, stored with the aggregates needed to update it incrementally."""

    def __init__(self, location: Location, name: str | None = None):
        schema = (
            f"{ranking.SUMMARY_SCHEMA}, added_count bigint, seqno int, avgage double"
        )
        self._table = SnapshotTable(location, schema, name)
        self._deliveries = VersionChangeLog(self._table, "delivery_no bigint")

    def read(self) -> DataFrame:
        """Return the ranking. `added_count` is the increase in each group's count from the last refresh."""
        return self._table.read().select(
            "seqno", "avgage", "count", "added_count", *ranking.GROUP_COLUMNS
        )

    def refresh(
        self, records: DataFrame, master: CountedMaster, delivery_no: int | None = None
    ) -> DataFrame:
        """Add new records without rereading earlier ones. Each `delivery_no` is applied only once, in any order."""
        if (
            delivery_no is not None
            and self._deliveries.entries()
            .filter(F.col("delivery_no") == delivery_no)
            .count()
        ):
            return self.read()
        existing = (
            self._table.read()
            .drop("seqno", "avgage")
            .withColumn("added_count", F.lit(0))
        )
        incoming = ranking.summarize(records, master).withColumn(
            "added_count", F.col("count")
        )
        self._deliveries.replace(
            ranking.rank(ranking.merge_summaries(existing, incoming)),
            delivery_no=delivery_no,
        )
        return self.read()


def compute_age_subtotals(records: DataFrame, master: DataFrame) -> DataFrame:
    """Compute the match count, distinct customer count and mean age per group, with subtotals.

    `depth` is the number of grouping columns. The join output is already partitioned by customer; `rollup` would lose
    that partitioning and shuffle the rows again for every depth.
    """
    depth = F.explode(F.lit(list(range(len(ranking.GROUP_COLUMNS) + 1))))
    group_keys = (
        F.when(F.col("depth") > index, F.col(name)).alias(name)
        for index, name in enumerate(ranking.GROUP_COLUMNS)
    )
    exploded = count_matches(records, CountedMaster.of(master)).withColumn(
        "depth", depth
    )
    per_customer = exploded.groupBy("custnum", "depth", *group_keys).agg(
        *ranking.age_aggregates()
    )
    totals = per_customer.groupBy("depth", *ranking.GROUP_COLUMNS).agg(
        F.count("*").alias("customers"),
        *(F.sum(name).alias(name) for name in ("count", "age_sum", "age_count")),
    )
    return totals.select(
        "depth",
        *ranking.GROUP_COLUMNS,
        F.col("count").alias("records"),
        "customers",
        ranking.average_age(),
    )


def compute_age_quartiles(records: DataFrame, master: DataFrame) -> DataFrame:
    """Compute the age quartiles of matched customers per state and protocol.

    The quartiles are derived from an age histogram, which is exact and smaller than a quantile sketch.
    """
    group_key = F.struct("statedesc", "protocol").alias("group")
    matches_with_age = count_matches(records, CountedMaster.of(master)).filter(
        F.col("age").isNotNull()
    )
    histogram = matches_with_age.groupBy(group_key, "age").agg(
        F.sum("matches").alias("matches")
    )
    cumulative = with_running_aggregates(
        histogram, ["group"], ["age"], younger=running_sum(F.col("matches"))
    )
    group_sizes = cumulative.groupBy("group").agg(F.sum("matches").alias("records"))
    quartiles = (
        F.max(
            F.when(F.col("younger") * 100 < F.col("records") * percentile, F.col("age"))
        ).alias(f"age_p{percentile}")
        for percentile in QUARTILES
    )
    grouped = join_lookup(cumulative, group_sizes, ["group"]).groupBy(
        "group.statedesc", "group.protocol", "records"
    )
    return grouped.agg(*quartiles)
