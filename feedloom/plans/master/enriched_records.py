"""Incrementally maintain enriched records as late-arriving or corrected master lines are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.concurrency import run_concurrently
from feedloom.errors import InputError
from feedloom.operators import master_lines
from feedloom.operators.joins import join_lookup
from feedloom.operators.ordering import latest_per_key
from feedloom.schemas import LOADED_RECORD, STATE
from feedloom.scratch import materialize, temporary_scratch
from feedloom.sinks.files import read_parquet, write_split_by_key, write_parquet
from feedloom.sinks.tables import BATCH_ID, BatchTable
from feedloom.storage import Location

ENRICHMENT_COLUMNS = ("statedesc", "age", "profession")

_CUSTOMER_LOOKUP_SCHEMA = (
    StructType()
    .add("custnum", "string")
    .add("age", "integer")
    .add("profession", "string")
)
_ENRICHMENT_SCHEMA = "outcome string, statedesc string, age int, profession string"


class EnrichedRecords:
    """Storage for records matched to both a state and a customer, with unmatched records held separately as pending.

    Each load of master lines writes a snapshot of the master data, the remaining pending records, and only the
    enriched records that it released from pending or corrected. A load is committed by its entry in the load log,
    which is written last, so loads are atomic and idempotent.
    """

    def __init__(self, location: Location):
        self._location = location
        self._changes = BatchTable(
            location / "enriched", f"{LOADED_RECORD.toDDL()}, {_ENRICHMENT_SCHEMA}"
        )
        self._loads = BatchTable(location / "loads", "load string")

    def start(self, records: DataFrame, lines: DataFrame) -> None:
        """Enrich `records` from the initial load of master lines. Does nothing if a load is already committed."""
        if not self._last_load():
            self._apply(lines, records, None)

    def refresh(self, lines: DataFrame, load: str | None = None) -> None:
        """Apply an incremental load, identified by `load` if given and otherwise by its content fingerprint."""
        self._apply(lines, self.pending(), load)

    def pending(self) -> DataFrame:
        if not self._last_load():
            raise InputError(f"{self._location.path} holds no records yet")
        return read_parquet(self._part("pending", self._last_load()), LOADED_RECORD)

    def enriched(self) -> DataFrame:
        """Return the matched records. `outcome` marks each as released, corrected or unchanged by the latest load."""
        last_batch_id = self._last_load()
        changes = self._changes.read_with_batch_id(before=last_batch_id + 1)
        if last_batch_id == 1:
            return changes.drop(BATCH_ID)
        base = changes.filter(F.col(BATCH_ID) == 1)
        deltas = changes.filter(F.col(BATCH_ID) > 1)
        upserts = latest_per_key(
            deltas,
            ["record_id"],
            [BATCH_ID],
            deltas.drop("record_id", BATCH_ID).columns,
        )
        current = join_lookup(
            base, deltas.select("record_id"), ["record_id"], "left_anti"
        ).unionByName(upserts)
        outcome = F.when(F.col(BATCH_ID) == last_batch_id, F.col("outcome")).otherwise(
            "unchanged"
        )
        return current.withColumn("outcome", outcome).drop(BATCH_ID)

    def outcomes(self) -> DataFrame:
        """Return the `outcome` and current enrichment values of every record, including pending ones."""
        pending = self.pending().withColumn("outcome", F.lit("pending"))
        return (
            self.enriched()
            .unionByName(pending, allowMissingColumns=True)
            .select("record_id", "outcome", *ENRICHMENT_COLUMNS)
        )

    def _last_load(self) -> int:
        return self._loads.next_batch() - 1

    def _part(self, name: str, batch_id: int) -> Location:
        return self._location / name / f"load_{batch_id}"

    @temporary_scratch()
    def _apply(self, lines: DataFrame, pending: DataFrame, load: str | None) -> None:
        spark = lines.sparkSession
        batch_id = self._loads.next_batch()
        new_states = master_lines.get_latest_states(lines)
        new_customers = master_lines.get_latest_customers(
            lines, "age", "profession"
        ).toDF(*_CUSTOMER_LOOKUP_SCHEMA.names)
        if batch_id > 1:
            new_states, new_customers = materialize(new_states), materialize(
                new_customers
            )
            load = load or master_lines.compute_fingerprint(
                lines, new_states, new_customers
            )
            if self._loads.read(before=batch_id).filter(F.col("load") == load).count():
                return
        states, customers = run_concurrently(
            spark,
            lambda: self._update("states", STATE, new_states, batch_id),
            lambda: self._update(
                "customers", _CUSTOMER_LOOKUP_SCHEMA, new_customers, batch_id
            ),
        )
        # The initial load cannot be a duplicate and equals the master snapshot, so fingerprint the snapshot.
        load = load or master_lines.compute_fingerprint(lines, states, customers)
        records = _enrich_with_outcome(pending, states, customers)
        if batch_id > 1:
            changed_states = self._changed("states", STATE, new_states, batch_id)
            changed_customers = self._changed(
                "customers", _CUSTOMER_LOOKUP_SCHEMA, new_customers, batch_id
            )
            records = records.unionByName(
                _corrected(self.enriched(), changed_states, changed_customers)
            )
        kind = F.when(F.col("outcome") == "pending", "pending").otherwise("enriched")
        targets = {
            "pending": self._part("pending", batch_id),
            "enriched": self._changes.folder(batch_id),
        }
        write_split_by_key(records.withColumn("kind", kind), "kind", targets)
        self._loads.write(
            spark.range(1, numPartitions=1).select(F.lit(load).alias("load")), batch_id
        )

    def _update(
        self, name: str, schema: StructType, rows: DataFrame, batch_id: int
    ) -> DataFrame:
        """Upsert `rows` into a master lookup table and write its new snapshot. Matching rows are replaced in full."""
        if batch_id > 1:
            previous = read_parquet(self._part(name, batch_id - 1), schema)
            rows = rows.unionByName(previous.join(rows, schema.names[0], "left_anti"))
        return write_parquet(rows, self._part(name, batch_id))

    def _changed(
        self, name: str, schema: StructType, rows: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the incoming rows that change an existing key's values. Only these can correct an enriched record."""
        key, *value_columns = schema.names
        previous = read_parquet(self._part(name, batch_id - 1), schema).select(
            key, F.struct(*value_columns).alias("earlier")
        )
        return materialize(
            rows.join(previous, key)
            .filter(F.struct(*value_columns) != F.col("earlier"))
            .drop("earlier")
        )


def _join_master_lines(
    records: DataFrame, states: DataFrame, customers: DataFrame
) -> DataFrame:
    """Left-join the lookups as `state` and `customer` structs, each null if the record has no match."""
    states = states.select("statecode", F.struct("statedesc").alias("state"))
    customers = customers.select(
        "custnum", F.struct("age", "profession").alias("customer")
    )
    return join_lookup(
        join_lookup(records, states, ["statecode"], "left"),
        customers,
        ["custnum"],
        "left",
    )


def _enrich_with_outcome(
    records: DataFrame, states: DataFrame, customers: DataFrame
) -> DataFrame:
    is_matched = F.isnotnull("state") & F.isnotnull("customer")
    outcome = F.when(is_matched, "released").otherwise("pending")
    joined = _join_master_lines(records, states, customers).withColumns(
        {
            "outcome": outcome,
            "state": F.when(is_matched, F.col("state")),
            "customer": F.when(is_matched, F.col("customer")),
        }
    )
    return joined.select(*LOADED_RECORD.names, "outcome", "state.*", "customer.*")


def _corrected(
    enriched: DataFrame, new_states: DataFrame, new_customers: DataFrame
) -> DataFrame:
    old_state = F.struct("statedesc")
    old_customer = F.struct("age", "profession")
    updated = _join_master_lines(enriched, new_states, new_customers).withColumns(
        {
            "state": F.coalesce("state", old_state),
            "customer": F.coalesce("customer", old_customer),
        }
    )
    changed = updated.filter(
        (F.col("state") != old_state) | (F.col("customer") != old_customer)
    )
    return changed.select(
        *LOADED_RECORD.names,
        "state.*",
        "customer.*",
        F.lit("corrected").alias("outcome"),
    )
