"""Current and historical network coverage per customer and issuer, and customer retention per issuer."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.times import year_and_month
from feedloom.operators.feed_lines import DELIVERY_ORDER
from feedloom.operators.ordering import latest_per_key
from feedloom.sinks.tables import ExpiredVersion, SnapshotTable
from feedloom.storage import Location

log = logging.getLogger(__name__)

KEY_COLUMNS = ["custnum", "issuerid"]

# Each delivery in a merge needs one open file per task and keeps a version on disk until the next expiry.
DELIVERIES_PER_MERGE = 4

_ATTRIBUTE_COLUMNS = ("statecode", "networkname", "networkurl")
_VALUE_COLUMNS = ("businessdate", *_ATTRIBUTE_COLUMNS)
_SCHEMA = (
    "custnum string, issuerid int, businessdate date, statecode string, networkname string, networkurl string, "
    "outcome string"
)


class CoverageTable:
    """The current network per customer and issuer. `outcome` records how the last merge affected each row.

    Every write creates a new version. Earlier versions are immutable and remain readable until they are expired.
    """

    def __init__(self, location: Location, name: str | None = None):
        self._table = SnapshotTable(location, _SCHEMA, name, keep=None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default. Raises `InputError` if the version has expired."""
        return (
            self._table.read() if version is None else self._table.read_version(version)
        )

    def versions(self) -> list[int]:
        return self._table.versions()

    def expire(self, keep: int) -> list[ExpiredVersion]:
        """Expire all but the latest `keep` versions. See `SnapshotTable.expire`."""
        expired = self._table.expire(keep)
        log.info(
            "expired the coverage versions %s", [entry.version for entry in expired]
        )
        return expired

    def rebuild(self, records: DataFrame) -> DataFrame:
        """Rebuild the table from the latest loaded record per key. For a new table, this creates version 0."""
        latest = latest_per_key(
            _drop_null_keys(records),
            KEY_COLUMNS,
            ["businessdate", "record_id"],
            _ATTRIBUTE_COLUMNS,
        )
        return self._table.replace(
            latest.withColumn("outcome", F.lit("inserted")),
            None if self.versions() else 0,
        )

    def merge(self, feed_records: DataFrame, *later_deliveries: DataFrame) -> DataFrame:
        """Upsert the latest feed record per key, unless its business date is earlier than the stored one.

        Multiple deliveries are applied in order and each creates a version, even if empty, but the table is read and
        joined only once. Pass at most `DELIVERIES_PER_MERGE` deliveries per call.
        """
        deliveries = [feed_records, *later_deliveries]
        joined = self.read().join(_pivot_deliveries(deliveries), KEY_COLUMNS, "full")
        merged = _build_step_snapshots(joined, len(deliveries))
        if not later_deliveries:
            return self._table.replace(merged)
        return self._table.replace_in_steps(merged, "step", len(deliveries))


def describe_versions(
    table: CoverageTable, delivery_dates: Mapping[int, str]
) -> DataFrame:
    """Return the key count, latest business date and superseded row count per retained version and state.

    A row is superseded if it is changed or absent in the latest version. Keys are unique within a version, so each
    window partition is bounded by the number of retained versions.
    """

    def read_with_metadata(version: int) -> DataFrame:
        delivery_date = F.lit(delivery_dates.get(version)).cast("date")
        return table.read(version).withColumns(
            {"version_no": F.lit(version), "delivery_date": delivery_date}
        )

    versions = table.versions()
    version_window = Window.partitionBy(*KEY_COLUMNS).orderBy(F.desc("version_no"))
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_current = F.first("version_no").over(unbounded_window) == versions[-1]
    for name in _VALUE_COLUMNS:
        is_current &= F.first(name).over(unbounded_window).eqNullSafe(F.col(name))
    all_versions = reduce(
        DataFrame.unionByName, map(read_with_metadata, versions)
    ).withColumn("is_current", is_current)
    return all_versions.groupBy("version_no", "delivery_date", "statecode").agg(
        F.count("*").alias("pairs"),
        F.max("businessdate").alias("last_businessdate"),
        F.count_if(~F.col("is_current")).alias("superseded"),
    )


def build_coverage_periods(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per customer and issuer: one row per run of business dates with the same network.

    Records are first deduplicated per key and date, so each window partition is bounded by the number of dates.
    """
    daily = latest_per_key(
        _drop_null_keys(records),
        [*KEY_COLUMNS, "businessdate"],
        ["record_id"],
        ["networkname"],
    )
    date_window = Window.partitionBy(*KEY_COLUMNS).orderBy("businessdate")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = daily.withColumns(
        {
            "day_no": F.row_number().over(date_window),
            "last_day_no": F.count("*").over(unbounded_window),
            "continues": F.lag("networkname")
            .over(date_window)
            .eqNullSafe(F.col("networkname")),
        }
    )
    period_starts = numbered.filter((F.col("day_no") == 1) | ~F.col("continues"))
    next_start_no = F.coalesce(
        F.lead("day_no").over(date_window), F.col("last_day_no") + 1
    )
    return period_starts.select(
        *KEY_COLUMNS,
        F.col("businessdate").alias("valid_from"),
        F.lead("businessdate").over(date_window).alias("valid_to"),
        "networkname",
        (next_start_no - F.col("day_no")).alias("days_seen"),
    )


def compute_monthly_retention(records: DataFrame) -> DataFrame:
    """Count customers per issuer and month: new, retained from the previous month, and returning after a gap."""
    active = (
        _drop_null_keys(records)
        .select(*KEY_COLUMNS, F.trunc("businessdate", "month").alias("month"))
        .distinct()
    )
    previous_active_month = F.lag("month").over(
        Window.partitionBy(*KEY_COLUMNS).orderBy("month")
    )
    with_gap = active.withColumn(
        "months_since", F.months_between("month", previous_active_month)
    )
    months_since = F.col("months_since")
    return with_gap.groupBy("issuerid", *year_and_month("month")).agg(
        F.count("*").alias("customers"),
        F.count_if(months_since.isNull()).alias("new_customers"),
        F.count_if(months_since == 1).alias("retained_customers"),
        F.count_if(months_since > 1).alias("returned_customers"),
    )


def _pivot_deliveries(deliveries: Sequence[DataFrame]) -> DataFrame:
    """Pivot to one row per key. `new_0`, `new_1` and so on hold the key's latest values in each delivery, if any."""
    tagged = [
        delivery.withColumn("step", F.lit(step))
        for step, delivery in enumerate(deliveries)
    ]
    records = _drop_null_keys(reduce(DataFrame.unionByName, tagged))
    values = F.struct(*_VALUE_COLUMNS)
    latest = latest_per_key(
        records,
        [*KEY_COLUMNS, "step"],
        ["businessdate", *DELIVERY_ORDER],
        _ATTRIBUTE_COLUMNS,
    )
    if len(tagged) == 1:
        return latest.select(*KEY_COLUMNS, values.alias("new_0"))
    pivot_columns = (
        F.max(F.when(F.col("step") == step, values)).alias(f"new_{step}")
        for step in range(len(tagged))
    )
    return latest.groupBy(*KEY_COLUMNS).agg(*pivot_columns)


def _build_step_snapshots(joined: DataFrame, num_steps: int) -> DataFrame:
    """Build the table snapshot after each `step` from the join of stored and incoming rows."""
    columns = [*_VALUE_COLUMNS, "outcome"]
    stack_args = []
    for step in range(num_steps):
        existing_date, incoming = F.col("businessdate"), F.col(f"new_{step}")
        outcome = (
            F.when(existing_date.isNull(), "inserted")
            .when(incoming["businessdate"].isNull(), "untouched")
            .when(incoming["businessdate"] < existing_date, "stale")
            .otherwise("updated")
        )
        is_upserted = F.col("outcome").isin("inserted", "updated")
        values = {
            name: F.when(is_upserted, incoming[name]).otherwise(F.col(name))
            for name in _VALUE_COLUMNS
        }
        snapshot = {f"{name}_{step}": F.col(name) for name in columns}
        joined = (
            joined.withColumn("outcome", outcome)
            .withColumns(values)
            .withColumns(snapshot)
        )
        stack_args += [F.lit(step), *snapshot]
    snapshots = joined.select(
        *KEY_COLUMNS, F.stack(F.lit(num_steps), *stack_args).alias("step", *columns)
    )
    # A new key has a null date in the steps before it is inserted, so drop those rows.
    return snapshots.filter(F.col("businessdate").isNotNull())


def _drop_null_keys(records: DataFrame) -> DataFrame:
    return records.na.drop(subset=[*KEY_COLUMNS, "businessdate"])
