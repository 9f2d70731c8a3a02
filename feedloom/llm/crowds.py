"""Skew handling that keeps the near-duplicate join linear on large clusters of similar texts, such as templated pages.

Such clusters contain both near-duplicates and texts whose unique words keep them just below the similarity threshold.
The former are best linked to the cluster's medoid. The latter become candidates for every other member, but counting
their exclusive shingles proves that they have no match. Neither step changes the connected components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import pack_lists, row_sums
from feedloom.llm.linking import BOTH, LEFT, RIGHT, apply_per_tile
from feedloom.llm.shingles import build_shingle_sets
from feedloom.llm.tasks import map_texts
from feedloom.operators.joins import join_lookup
from feedloom.scratch import materialize


def recentre_clusters(
    members: DataFrame, samples: DataFrame, shingle_words: int
) -> DataFrame:
    """Replace each `home` in `members` with the medoid of its texts in `samples`, if it has any."""
    tiles = samples.select(F.col("home").alias("tile"), "node", "text")
    medoids = apply_per_tile(
        tiles,
        partial(_find_medoid, shingle_words=shingle_words),
        "home bigint, centre bigint",
    )
    joined = join_lookup(members, materialize(medoids, "centres"), ["home"], "left")
    return joined.withColumn("home", F.coalesce("centre", "home")).drop("centre")


def prune_skewed_candidates(
    candidates: DataFrame,
    members: DataFrame,
    shingle_words: int,
    threshold_pct: int,
    skew_threshold: int,
) -> DataFrame:
    """Drop candidates that can't match any text on the opposite join side, in cells with weight above `skew_threshold`.

    A text's exclusive shingles (`own`) are in every union and in no intersection. A match therefore requires
    100 * (size - own) >= threshold_pct * (size + other.own). `room` is the resulting upper bound on other.own.
    """
    cell_weights = candidates.groupBy("cell").agg(F.sum("weight").alias("weight"))
    skewed_cells = materialize(
        cell_weights.filter(F.col("weight") > skew_threshold).select("cell"), "crowded"
    )
    if skewed_cells.isEmpty():
        return candidates
    skewed = join_lookup(candidates, skewed_cells, ["cell"], "left_semi")
    texts = join_lookup(
        members,
        materialize(skewed.select("node").distinct(), "crowd"),
        ["node"],
        "left_semi",
    )
    size = F.col("n_shingles")
    n_exclusive = F.coalesce("own", F.lit(0))
    side = F.col("side")
    bounds = texts.join(
        _count_exclusive_shingles(texts, shingle_words), "node", "left"
    ).select(
        "node",
        n_exclusive.alias("own"),
        (F.floor(100 * (size - n_exclusive) / threshold_pct) - size).alias("room"),
    )
    skewed = materialize(skewed.join(bounds, "node"), "bounds")
    other_side = (
        F.when(side == LEFT, RIGHT)
        .when(side == RIGHT, LEFT)
        .otherwise(BOTH)
        .alias("side")
    )
    limits = skewed.groupBy("cell", other_side).agg(
        F.min("own").alias("least_own"), F.max("room").alias("most_room")
    )
    filtered = join_lookup(skewed, limits, ["cell", "side"]).filter(
        "own <= most_room AND least_own <= room"
    )
    non_skewed = join_lookup(candidates, skewed_cells, ["cell"], "left_anti")
    return materialize(
        non_skewed.unionByName(filtered.select(*candidates.columns)), "meetings"
    )


def _find_medoid(sample: pa.RecordBatch, shingle_words: int) -> pa.Table:
    """Find the text with the highest ratio of total shingle intersection to total union with the other texts."""
    shingle_sets = build_shingle_sets(sample["text"], shingle_words)
    sizes = np.diff(shingle_sets.offsets)
    overlaps = row_sums(
        np.bincount(shingle_sets.numbers)[shingle_sets.numbers] - 1,
        shingle_sets.offsets,
    )
    medoid_idx = int(
        np.argmax(overlaps / (len(sizes) * sizes + sizes.sum() - overlaps))
    )
    return pa.table(
        {
            "home": sample["tile"].slice(medoid_idx, 1),
            "centre": sample["node"].slice(medoid_idx, 1),
        }
    )


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles exclusive to each `node`. Hash collisions only lower the count, which loosens the bound."""

    def hash_shingles(batch: pa.Array) -> list[pa.Array]:
        shingle_sets = build_shingle_sets(batch, shingle_words)
        return [pack_lists(shingle_sets.hashes.view(np.int64), shingle_sets.offsets)]

    hashes = map_texts(
        texts, hash_shingles, "hashes array<bigint>", ["node"]
    ).withColumn("hash", F.explode("hashes"))
    doc_frequencies = hashes.groupBy("hash").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    return (
        doc_frequencies.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
