"""Maintenance of stored records: append, restatement and deduplication."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.functions.times import year_and_month
from feedloom.operators.joins import join_lookup
from feedloom.schemas import FEED_COLUMNS, FEED_RECORD
from feedloom.scratch import materialize
from feedloom.sinks.catalog import append_to_external_table, attach_partitioned_table
from feedloom.sinks.files import overwrite_partitions
from feedloom.sinks.tables import SnapshotTable
from feedloom.storage import Location

MONTH_COLUMN = "business_month"


class RecordsTable:
    """An external table of the feed columns, partitioned by the month of `businessdate`.

    Rows loaded from a feed also carry their `feed` and `line_id`. A delivery spans few months, so updates read and
    write only the affected partitions.
    """

    def __init__(self, location: Location, name: str):
        self._location = location.make_folder()
        self._name = name
        schema = StructType.fromDDL(
            f"feed int, line_id bigint, {FEED_RECORD.toDDL()}, {MONTH_COLUMN} date"
        )
        attach_partitioned_table(name, location, schema, MONTH_COLUMN)

    def read(self) -> DataFrame:
        return self._location.spark.table(self._name)

    def append(self, records: DataFrame) -> None:
        """Append records without deduplicating them."""
        append_to_external_table(
            self._as_stored(records), self._name, self._location, [MONTH_COLUMN]
        )

    def append_new(self, records: DataFrame) -> None:
        """Append the first occurrence of each feed record that is not already stored, making loads idempotent."""
        incoming = materialize(self._as_stored(records), "incoming")
        record_hash = F.xxhash64(*FEED_COLUMNS)
        stored = self._in_months_of(incoming).withColumn("hash", record_hash)
        candidates = join_lookup(
            stored,
            incoming.select(record_hash.alias("hash")).distinct(),
            ["hash"],
            "left_semi",
        )
        # A null `feed` sorts stored rows first, so one aggregation both deduplicates and detects existing rows.
        existing = candidates.drop("hash").withColumn("feed", F.lit(None).cast("int"))
        self.append(
            _get_first_occurrences(incoming.unionByName(existing)).filter(
                F.col("feed").isNotNull()
            )
        )

    def restate(self, records: DataFrame) -> DataFrame:
        """Replace all stored rows for each issuer and business date in `records` with the incoming records.

        Returns the before, deleted, inserted and after row counts per `yr` and `mth`.
        """
        join_keys = ["issuerid", "businessdate"]
        incoming = materialize(
            self._as_stored(_get_first_occurrences(records.na.drop(subset=join_keys))),
            "incoming",
        )
        restated_keys = (
            incoming.select(*join_keys)
            .distinct()
            .withColumn("is_restated", F.lit(True))
        )
        affected = join_lookup(
            self._in_months_of(incoming), restated_keys, join_keys, "left"
        )
        is_restated = F.col("is_restated").isNotNull()
        changes = _count_rows_per_month(
            rows_before=self.read(),
            rows_deleted=affected.filter(is_restated),
            rows_inserted=incoming,
        )
        changes = materialize(changes, "changes")
        self._replace_months(
            self._as_stored(affected.filter(~is_restated)).unionByName(incoming)
        )
        counts_after = _count_rows_per_month(rows_after=self.read())
        joined = changes.join(
            counts_after, changes[MONTH_COLUMN].eqNullSafe(counts_after[MONTH_COLUMN])
        )
        return joined.select(
            *year_and_month(counts_after[MONTH_COLUMN]),
            *joined.drop(MONTH_COLUMN).columns,
        )

    def _as_stored(self, records: DataFrame) -> DataFrame:
        lineage_columns = (
            (
                F.col(name)
                if name in records.columns
                else F.lit(None).cast(data_type).alias(name)
            )
            for name, data_type in (("feed", "int"), ("line_id", "bigint"))
        )
        return records.select(
            *lineage_columns,
            *FEED_COLUMNS,
            F.trunc("businessdate", "month").alias(MONTH_COLUMN),
        )

    def _in_months_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows for the months in `df`. Months are few enough to collect for partition pruning."""
        month = F.coalesce(F.col(MONTH_COLUMN).cast("string"), F.lit("undated"))
        return self.read().filter(
            month.isin([value for (value,) in df.select(month).distinct().collect()])
        )

    def _replace_months(self, df: DataFrame) -> None:
        overwrite_partitions(df, self._location, [MONTH_COLUMN])
        self._location.spark.catalog.recoverPartitions(self._name)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate on all feed columns, keeping the earliest loaded record and counting occurrences in `copies`."""
    first = F.min(F.struct("loaded_at", "record_id")).alias("first")
    grouped = records.groupBy(*FEED_COLUMNS).agg(first, F.count("*").alias("copies"))
    return grouped.select("first.record_id", *FEED_COLUMNS, "first.loaded_at", "copies")


def rewrite_deduplicated(
    records: DataFrame, location: Location, name: str
) -> DataFrame:
    """Replace the catalog table `name` with the deduplicated records and return it.

    The table switches to the new files only once they are complete, so a failed rewrite leaves it unchanged.
    """
    deduplicated = deduplicate_records(records)
    SnapshotTable(location, deduplicated.schema, name).replace(deduplicated)
    return location.spark.table(name)


def _get_first_occurrences(records: DataFrame) -> DataFrame:
    first = F.min(F.struct("feed", "line_id")).alias("first")
    return records.groupBy(*FEED_COLUMNS).agg(first).select("first.*", *FEED_COLUMNS)


def _count_rows_per_month(**named_dfs: DataFrame) -> DataFrame:
    """Count each DataFrame's rows per month, in a column named after its keyword argument."""
    tagged = (
        df.select(MONTH_COLUMN, F.lit(name).alias("part"))
        for name, df in named_dfs.items()
    )
    counts = (F.count_if(F.col("part") == name).alias(name) for name in named_dfs)
    return reduce(DataFrame.unionByName, tagged).groupBy(MONTH_COLUMN).agg(*counts)
