"""Shared similarity join helpers: split a cell's comparisons into bounded tiles and label connected components."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.components import connected_components
from feedloom.operators.joins import join_lookup
from feedloom.operators.sizing import get_shuffle_partitions
from feedloom.scratch import materialize

# A cell either compares its LEFT rows with its RIGHT rows, or is a self-join with every row marked BOTH.
LEFT, RIGHT, BOTH = 1, 2, 3


def into_tiles(df: DataFrame, weight: Column, capacity: int) -> DataFrame:
    """Replace `cell` with `tile` so that each pair of `node`s compared in a cell appears in exactly one tile.

    Each `side` of a cell is hash-partitioned into chunks with a total `weight` of about `capacity`. A tile is a pair
    of chunks, so task size stays bounded regardless of cell size.
    """
    side = F.col("side")

    def count_chunks_excluding(excluded_side: int) -> Column:
        return F.ceil(F.sum(F.when(side != excluded_side, weight)) / capacity).cast(
            "int"
        )

    counts = df.groupBy("cell").agg(
        count_chunks_excluding(RIGHT).alias("lefts"),
        count_chunks_excluding(LEFT).alias("rights"),
    )
    with_counts = join_lookup(
        df, counts.filter(F.greatest("lefts", "rights") > 1), ["cell"], "left"
    )
    left_chunks = F.coalesce("lefts", F.lit(1))
    right_chunks = F.coalesce("rights", F.lit(1))
    chunk, other_chunk = F.col("own"), F.col("met")
    paired = (
        with_counts.withColumn(
            "own",
            F.pmod(
                F.xxhash64("node"),
                F.when(side == RIGHT, right_chunks).otherwise(left_chunks),
            ),
        )
        .withColumn(
            "met",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(side == RIGHT, left_chunks).otherwise(right_chunks) - 1,
                )
            ),
        )
        .withColumn(
            "side",
            F.when((side != BOTH) | (chunk == other_chunk), side)
            .when(chunk < other_chunk, LEFT)
            .otherwise(RIGHT),
        )
    )
    chunk_pair = F.when(side == RIGHT, F.array(other_chunk, chunk)).otherwise(
        F.array(chunk, other_chunk)
    )
    return paired.select(
        F.struct("cell", chunk_pair.alias("chunks")).alias("tile"),
        *df.drop("cell").columns
    )


def apply_per_tile(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply `kernel` to each `tile`. Tiles are compute-heavy for their size, so partitions are not coalesced."""

    def apply_kernel(tile: pa.Table) -> pa.Table:
        return kernel(tile.combine_chunks().to_batches()[0])

    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), "tile")
    return repartitioned.groupBy("tile").applyInArrow(apply_kernel, schema)


def min_per_component(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Return each linked `node` with `least`, the minimum non-null `value_col` in its connected component."""
    linked = materialize(
        nodes.select("node", value_col).join(connected_components(edges), "node"),
        "linked",
    )
    component_mins = linked.groupBy("component").agg(F.min(value_col).alias("least"))
    return join_lookup(linked, component_mins, ["component"]).select("node", "least")
