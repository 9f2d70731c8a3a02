"""One current row per customer, upserted from successive loads of the master file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import master_lines
from feedloom.schemas import CUSTOMER
from feedloom.scratch import materialize
from feedloom.sinks.tables import VersionChangeLog, SnapshotTable
from feedloom.storage import Location

_ATTRIBUTE_COLUMNS = tuple(name for name in CUSTOMER.names if name != "custid")


class CustomerTable:
    """Stores each customer's last non-null value per column, so an empty field never overwrites an existing value."""

    def __init__(self, location: Location, name: str | None = None):
        self._table = SnapshotTable(
            location, f"{CUSTOMER.toDDL()}, versions bigint, last_line_id bigint", name
        )
        self._loads = VersionChangeLog(
            self._table, "load string, first_id bigint, last_id bigint, shift bigint"
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, lines: DataFrame, load: str | None = None) -> DataFrame:
        """Upsert one load of master lines, after all earlier loads and in `line_id` order, and return the table.

        Loads are identified by a content fingerprint by default, so merging is idempotent. For a file that grows or
        may be redelivered intentionally, pass a name as `load` instead: each line id is applied once per name. Line ids
        that restart, as they do in text files, are offset to follow the highest id applied so far.
        """
        lines = materialize(lines, "load")
        applied_loads = self._loads.entries()
        load = load or master_lines.compute_fingerprint(
            lines, _get_last_non_null_values(lines).drop("last_line_id")
        )
        for previous_load in applied_loads.filter(F.col("load") == load).collect():
            lines = lines.filter(
                ~F.col("line_id").between(previous_load.first_id, previous_load.last_id)
            )
        first_id, last_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
        if first_id is None:
            return self.read()
        max_applied_id = applied_loads.agg(
            F.max(F.col("last_id") + F.col("shift"))
        ).first()[0]
        offset = 0 if max_applied_id is None else max(0, max_applied_id + 1 - first_id)
        updates = _get_last_non_null_values(
            lines.withColumn("line_id", F.col("line_id") + offset)
        )
        joined = self.read().alias("old").join(updates.alias("new"), "custid", "full")
        merged = joined.select(
            "custid",
            *(
                F.coalesce(f"new.{name}", f"old.{name}").alias(name)
                for name in (*_ATTRIBUTE_COLUMNS, "last_line_id")
            ),
            (F.zeroifnull("old.versions") + F.zeroifnull("new.versions")).alias(
                "versions"
            ),
        )
        return self._loads.replace(
            merged, load=load, first_id=first_id, last_id=last_id, shift=offset
        )


def _get_last_non_null_values(lines: DataFrame) -> DataFrame:
    customers_with_id = master_lines.customers(lines).filter(
        F.col("custid").isNotNull()
    )
    return customers_with_id.groupBy("custid").agg(
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col("line_id"))).alias(name)
            for name in _ATTRIBUTE_COLUMNS
        ),
        F.count("*").alias("versions"),
        F.max("line_id").alias("last_line_id"),
    )
