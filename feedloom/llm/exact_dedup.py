"""Exact deduplication that keeps heavy hitters (the most duplicated texts) out of the shuffle.

Each task builds a Misra-Gries summary of its digests. The merged summary contains every digest that accounts for
more than 1 / (counters + 1) of all rows (Agarwal et al., "Mergeable summaries", 2012). An exact count verifies these
candidates and picks the row to keep for each. These winners are broadcast, so their duplicates are resolved map-side.
Only the remaining digests are shuffled, and none of them is frequent enough to skew a partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.documents import (
    materialize_with_row_ids,
    text_digest,
    exclude_documents,
)
from feedloom.operators.sizing import get_shuffle_partitions
from feedloom.scratch import materialize

MIN_COUNTERS = 1024
COUNTERS_PER_PARTITION = 4


def exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Flag exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `heavy_hitter` per row.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per group is kept: the one with the
    largest id. Null ids sort first, and ties are broken arbitrarily. `counters` limits the size of the summaries and
    the broadcast; it never affects which row is kept.
    """
    digests = materialize_with_row_ids(docs.select("doc_id", text_digest()), "row_no")
    return _flag_duplicates(digests, _verify_heavy_hitters(digests, counters))


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows that `exact_duplicates` marks as kept, preserving all columns."""
    digests = materialize_with_row_ids(docs.select("doc_id", text_digest()), "row_no")
    heavy_hitters = _verify_heavy_hitters(digests, counters)
    keyed = docs.select(text_digest(), "doc_id", F.struct("*").alias("row"))
    is_candidate = F.col("winner").isNull() | F.col("doc_id").eqNullSafe(
        F.col("winner.doc_id")
    )
    prefiltered = (
        keyed.join(F.broadcast(heavy_hitters), "digest", "left")
        .filter(is_candidate)
        .select("row.*")
    )
    has_keep_id = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    duplicates = _flag_duplicates(digests, heavy_hitters).filter(
        ~F.col("kept") & (~F.col("heavy_hitter") | has_keep_id)
    )
    return exclude_documents(prefiltered, duplicates, spare_one=has_keep_id)


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return at most `counters` digests, including all that occur in more than 1 / (counters + 1) of the rows."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary: list[pa.RecordBatch] = []
        for batch in batches:
            weighted = batch.append_column(
                "count", pa.array(np.ones(batch.num_rows, np.int64))
            )
            sums = (
                pa.Table.from_batches([*summary, weighted])
                .group_by("digest", False)
                .aggregate([("count", "sum")])
            )
            counts = sums["count_sum"].to_numpy()
            if len(counts) > counters:
                counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
            summary = (
                pa.table([sums["digest"], counts], schema=weighted.schema)
                .filter(counts > 0)
                .to_batches()
            )
        yield from summary

    summaries = digests.select("digest").mapInArrow(
        summarize_partition, "digest binary, count bigint"
    )
    merged = materialize(
        summaries.groupBy("digest").agg(F.sum("count").alias("count")), "summary"
    )
    # Each decrement applies equally to more than `counters` digests, so a frequent digest keeps its share of the total.
    return merged.filter(
        F.col("count") * (counters + 1) > merged.agg(F.sum("count")).scalar()
    ).select("digest")


def _verify_heavy_hitters(digests: DataFrame, counters: int | None) -> DataFrame:
    counters = counters or max(
        MIN_COUNTERS,
        COUNTERS_PER_PARTITION * get_shuffle_partitions(digests.sparkSession),
    )
    candidates = digests.join(
        F.broadcast(frequent_digests(digests, counters)), "digest", "left_semi"
    )
    group_stats = candidates.groupBy("digest").agg(
        *(expr.alias(name) for name, expr in _group_aggregates().items())
    )
    return materialize(group_stats.filter(F.col("group_size") > 1), "winners")


def _group_aggregates() -> dict[str, Column]:
    return {"winner": F.max(F.struct("doc_id", "row_no")), "group_size": F.count("*")}


def _flag_duplicates(digests: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    frequent = digests.join(F.broadcast(heavy_hitters), "digest")
    rare = digests.join(F.broadcast(heavy_hitters), "digest", "left_anti").withColumns(
        {
            name: expr.over(Window.partitionBy("digest"))
            for name, expr in _group_aggregates().items()
        }
    )
    flagged = frequent.withColumn("heavy_hitter", F.lit(True)).unionByName(
        rare.withColumn("heavy_hitter", F.lit(False))
    )
    is_kept = (F.col("row_no") == F.col("winner.row_no")).alias("kept")
    keep_id = F.col("winner.doc_id").alias("keep_id")
    return flagged.select(
        "doc_id", keep_id, "group_size", is_kept, "digest", "heavy_hitter"
    )
