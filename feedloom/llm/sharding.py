"""Shards of near-equal bytes through fixed virtual slots.

A record hashes to one of a few thousand slots for good. Bytes are added up per slot, and a stored, versioned map says
which shard holds each slot. Rebalancing, after the corpus has grown or for another number of shards, edits that map
and moves few slots. Records only ever pass through built-in functions.
"""

import heapq
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.errors import InputError
from feedloom.llm.documents import text_or_empty
from feedloom.operators.ordering import running_sum, with_running_aggregates
from feedloom.sinks.tables import SnapshotTable
from feedloom.storage import Location

VIRTUAL_SLOTS = 4096
IMBALANCE_TOLERANCE = 0.002

_MAP_SCHEMA = "virtual_slot int, shard int, bytes bigint, spread boolean"
_RECORD_ORDER = ("virtual_slot", "group", "doc_id")


def to_shard_records(docs: DataFrame, *carry: Column | str) -> DataFrame:
    """What sharding needs of a document: `doc_id`, `size` (its bytes and a separator) and its text's `group`."""
    size = F.octet_length(text_or_empty()).cast("bigint") + 1
    return docs.select(
        "doc_id", size.alias("size"), F.xxhash64(text_or_empty()).alias("group"), *carry
    )


class SlotMap:
    """The versions of one corpus's slot-to-shard map. Only its `slots` rows are ever collected or broadcast.

    Equal texts, null being empty, share a slot and so a shard. The exception is a slot that outweighs a whole shard:
    it is marked as `spread`, and its records are hashed again by their ids. Rows that repeat both text and id always
    stay together.
    """

    def __init__(self, location: Location, slots: int = VIRTUAL_SLOTS):
        self._table = SnapshotTable(location, _MAP_SCHEMA, keep=None)
        self._slots = slots

    def rebalance(self, records: DataFrame, shards: int) -> int:
        """Store a new version that evens out the bytes of `records` over `shards` shards, and return its number."""
        if not 0 < shards <= self._slots:
            raise InputError(f"{self._slots} slots can't fill {shards} shards")
        before = [None] * self._slots
        if self._table.version() is not None:
            before = [
                shard
                for _, shard in sorted(
                    self.read().select("virtual_slot", "shard").collect()
                )
            ]
        sizes = self._bytes_per_slot(records, F.lit(False))
        fair = sum(sizes) / shards
        spread = {slot for slot, size in enumerate(sizes) if size > fair}
        if spread:
            sizes = self._bytes_per_slot(records, self._slot(F.lit(False)).isin(spread))
        entries = [
            {
                "virtual_slot": slot,
                "shard": shard,
                "bytes": sizes[slot],
                "spread": slot in spread,
            }
            for slot, shard in enumerate(rebalance_slots(sizes, before, shards))
        ]
        rows = F.inline(
            F.from_json(F.lit(json.dumps(entries)), f"array<struct<{_MAP_SCHEMA}>>")
        )
        self._table.replace(records.sparkSession.range(1, numPartitions=1).select(rows))
        return self._table.version()

    def read(self, version: int | None = None) -> DataFrame:
        """A version of the map, by default the latest."""
        entries = self._table.read_version(version or self._table.version())
        if entries.count() != self._slots:
            raise InputError(
                f"{self._table.location.path} holds no map of {self._slots} slots"
            )
        return entries

    def assign(self, records: DataFrame, version: int | None = None) -> DataFrame:
        """`records` with their `virtual_slot` and `shard`, without a shuffle."""
        entries = self.read(version)
        spread = [
            slot
            for (slot,) in entries.filter("spread").select("virtual_slot").collect()
        ]
        slotted = records.withColumn(
            "virtual_slot", self._slot(self._slot(F.lit(False)).isin(spread))
        )
        return slotted.join(
            F.broadcast(entries.select("virtual_slot", "shard")), "virtual_slot"
        )

    def moves(self, before: int, after: int) -> DataFrame:
        """The slots that changed shard between two versions, with their bytes."""
        origins = self.read(before).select(
            "virtual_slot", F.col("shard").alias("from_shard")
        )
        moved = origins.join(self.read(after), "virtual_slot").filter(
            F.col("from_shard") != F.col("shard")
        )
        return moved.select(
            "virtual_slot", "from_shard", F.col("shard").alias("to_shard"), "bytes"
        )

    def _slot(self, is_spread: Column) -> Column:
        key = F.when(is_spread, F.xxhash64("group", "doc_id")).otherwise(F.col("group"))
        return F.pmod(key, F.lit(self._slots)).cast("int")

    def _bytes_per_slot(self, records: DataFrame, is_spread: Column) -> list[int]:
        sums = dict(records.groupBy(self._slot(is_spread)).agg(F.sum("size")).collect())
        return [sums.get(slot, 0) for slot in range(self._slots)]


def rebalance_slots(
    sizes: Sequence[int], before: Sequence[int | None], shards: int
) -> list[int]:
    """Each slot's shard. A shard keeps the slots that fit its share; the rest go, largest first, to the lightest."""
    most = sum(sizes) / shards * (1 + IMBALANCE_TOLERANCE)
    after = list(before)
    loads = [0] * shards
    homeless = []
    for slot in sorted(range(len(sizes)), key=lambda slot: -sizes[slot]):
        shard = before[slot]
        if shard is not None and shard < shards and loads[shard] + sizes[slot] <= most:
            loads[shard] += sizes[slot]
        else:
            homeless.append(slot)
    lightest_first = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in homeless:
        load, shard = lightest_first[0]
        # Empty slots are dealt out in turn, so that later records don't all land in one shard.
        after[slot] = shard if sizes[slot] else slot % shards
        heapq.heapreplace(lightest_first, (load + sizes[slot], shard))
    return after


def with_positions(assigned: DataFrame) -> DataFrame:
    """Add each record's `position` in its shard, gapless from 0, and the `byte_offset` at which it starts there.

    Records lie in the order of their slots, groups and ids. No shard is sorted in one task.
    """
    numbered = assigned.withColumn("_row_no", F.monotonically_increasing_id())
    totals = {
        "position": running_sum(F.lit(1)),
        "byte_offset": running_sum(F.col("size")),
    }
    return with_running_aggregates(
        numbered, ["shard"], [*_RECORD_ORDER, "_row_no"], **totals
    ).drop("_row_no")


def write_shards(
    docs: DataFrame, slot_map: SlotMap, output: Location, version: int | None = None
) -> None:
    """Write each document, as the struct `document`, into the folder `shard=<n>` of the new folder `output`.

    A shard's files, read in the order of their names, give its records in the order of their positions.
    """
    assigned = slot_map.assign(
        to_shard_records(docs, F.struct("*").alias("document")), version
    )
    ordered = assigned.orderBy("shard", *_RECORD_ORDER).select(
        "shard", "virtual_slot", "document"
    )
    ordered.write.partitionBy("shard").parquet(output.path)
