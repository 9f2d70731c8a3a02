"""Unsupervised detection of recurring issues: spherical k-means over IDF-weighted message keywords.

Cosine distance is used because Euclidean distance would put nearly half of these short messages in the least specific
cluster. The vocabulary is neither truncated nor hashed, and the part collected to the driver is bounded by the
small-table threshold. Weights are fixed-point integers whose sums are order-independent, so the clusters are the same
for any partitioning of the messages, whether fitted in memory or in blocks on the executors.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.chat_lines import KEYWORD
from feedloom.operators.joins import get_hot_key_threshold, join_lookup
from feedloom.operators.ordering import top_per_group
from feedloom.operators.sizing import (
    get_shuffle_partitions,
    check_materialized_size,
    get_small_table_threshold,
)
from feedloom.plans.learning.cluster_blocks import (
    FINGERPRINT,
    SQUARES,
    STEP_SCHEMA,
    SUMS_TYPE,
    decode_assignments,
    nearest,
    serialize_block,
    step,
    sum_of_squares,
    deserialize_block,
)
from feedloom.scratch import materialize, materialize_result

NUM_CLUSTERS = 20

_FIXED_POINT_SCALE = 10_000
_MIN_IDF = 0.01


def cluster_messages(messages: DataFrame, clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add `cluster_id` to the messages that have `keywords`. Messages with the same keywords share a cluster.

    The model is fitted to the distinct bags of keywords, weighted by message count, so duplicate messages add no
    fitting cost. It iterates until the assignments converge. A bag that is not connected to any centroid through
    shared keywords, even transitively, is equidistant from all of them; only those bags are assigned by hash.
    """
    with_keywords = messages.where(F.size("keywords") > 0).withColumn(
        "bag", F.xxhash64(F.sort_array("keywords"))
    )
    entries = _compute_keyword_weights(with_keywords)
    seeds = _select_seeds(entries, clusters)
    fit = (
        _fit_in_memory
        if not seeds or check_materialized_size(entries).is_small
        else _fit_in_blocks
    )
    assignments = materialize_result(
        messages.sparkSession, lambda: fit(entries, seeds, clusters), "placed"
    )
    clustered = join_lookup(with_keywords, assignments, ["bag"], "left")
    cluster_id = F.coalesce("cluster_id", F.pmod("bag", F.lit(clusters))).cast("int")
    return clustered.select(*messages.columns, cluster_id.alias("cluster_id"))


def describe_clusters(clustered: DataFrame, count: int = 10) -> DataFrame:
    """Return each cluster's size and most distinctive keywords: those frequent in it and rare elsewhere."""
    exploded = clustered.select(
        "cluster_id", F.explode(F.array_distinct("keywords")).alias(KEYWORD)
    )
    keyword_counts = exploded.groupBy("cluster_id", KEYWORD).count()
    total_count = F.sum("count").over(Window.partitionBy(KEYWORD))
    scored = keyword_counts.withColumn(
        "score", F.col("count") * (F.col("count") / total_count)
    )
    top_keywords = (
        top_per_group(scored, ["cluster_id"], [F.desc("score"), KEYWORD], count)
        .groupBy("cluster_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("seqno", KEYWORD)))[KEYWORD].alias(
                "telling_keywords"
            )
        )
    )
    return (
        clustered.groupBy("cluster_id")
        .agg(F.count("*").alias("messages"))
        .join(top_keywords, "cluster_id")
    )


def _compute_keyword_weights(messages: DataFrame) -> DataFrame:
    """Return each bag as a unit vector: one row per keyword with its `weight` and `mass` (weight * message count)."""
    bags = materialize(
        messages.groupBy(
            "bag", F.array_distinct(F.sort_array("keywords")).alias("words")
        ).count()
    )
    exploded = bags.select("bag", "count", F.explode("words").alias(KEYWORD))
    idf = F.ceil(_FIXED_POINT_SCALE * (F.log(bags.count() / F.count("*")) + _MIN_IDF))
    with_idf = join_lookup(
        exploded, exploded.groupBy(KEYWORD).agg(idf.alias("rarity")), [KEYWORD]
    )
    norm = F.sqrt(
        F.sum(F.col("rarity") * F.col("rarity")).over(Window.partitionBy("bag"))
    )
    weighted = with_idf.withColumn(
        "weight", F.ceil(_FIXED_POINT_SCALE * F.col("rarity") / norm)
    )
    return materialize(
        weighted.select(
            "bag", KEYWORD, "weight", (F.col("weight") * F.col("count")).alias("mass")
        )
    )


def _select_seeds(entries: DataFrame, clusters: int) -> list[str]:
    """Return the keywords with the highest total mass, each of which seeds one cluster."""
    masses = entries.groupBy(KEYWORD).agg(F.sum("mass").alias("mass"))
    return sorted(
        word
        for word, _ in masses.orderBy(F.desc("mass"), KEYWORD).limit(clusters).collect()
    )


def _normalization_factor(squared_norm: int) -> float:
    """Return the factor that scales a cluster's sums to a fixed-point unit vector, given their squared L2 norm."""
    return _FIXED_POINT_SCALE**2 / math.sqrt(squared_norm or 1)


def _fit_in_memory(entries: DataFrame, seeds: list[str], clusters: int) -> DataFrame:
    """Run k-means on the driver and return each bag's `cluster_id`.

    Stops when the assignments match any earlier iteration, not just the last, because rounding can cause a cycle.
    """
    entries_pdf = entries.toPandas()
    (bag_indices, bags), (word_indices, keywords) = pd.factorize(
        entries_pdf["bag"]
    ), pd.factorize(entries_pdf[KEYWORD])
    weights = entries_pdf["weight"].to_numpy(np.int64)
    masses = entries_pdf["mass"].to_numpy(np.int64)
    centroids = np.zeros((clusters, len(keywords)))
    seen = set()
    centroids[np.arange(len(seeds)), keywords.get_indexer(seeds)] = (
        _normalization_factor(1)
    )
    while True:
        assignments = nearest(bag_indices, word_indices, weights, centroids, len(bags))
        fingerprint = hashlib.sha256(assignments).digest()
        if fingerprint in seen:
            converged = pa.table(
                {"bag": bags.to_numpy(np.int64), "cluster_id": assignments}
            )
            return entries.sparkSession.createDataFrame(converged).where(
                F.col("cluster_id") >= 0
            )
        seen.add(fingerprint)
        cluster_ids = assignments[bag_indices]
        for cluster in range(clusters):
            sums = np.bincount(
                word_indices[cluster_ids == cluster],
                masses[cluster_ids == cluster],
                len(keywords),
            )
            centroids[cluster] = np.ceil(
                sums * _normalization_factor(sum_of_squares(sums))
            )


def _fit_in_blocks(entries: DataFrame, seeds: list[str], clusters: int) -> DataFrame:
    """Run the distributed equivalent of `_fit_in_memory`. The entries are shuffled once, not on every iteration."""
    spark = entries.sparkSession
    num_blocks = -(-entries.count() // get_hot_key_threshold(spark))
    block_entries = entries.withColumn(
        "block", F.pmod("bag", F.lit(num_blocks)).cast("int")
    )
    common, links = _find_shared_keywords(block_entries, seeds, clusters)
    common_bc = spark.sparkContext.broadcast(common)
    with_links = join_lookup(block_entries, links, [KEYWORD], "left")
    block_links = (
        None
        if links.isEmpty()
        else materialize(
            with_links.selectExpr("block", "link AS word").dropna().distinct()
        )
    )

    def pack_block(rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": rows["block"][:1],
                "packed": [serialize_block(rows, common_bc.value)],
            }
        )

    def unpack_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized_block, encoded_assignments in zip(
                batch["packed"], batch["placed"]
            ):
                bags = deserialize_block(serialized_block).bags
                yield pa.record_batch(
                    {
                        "bag": bags,
                        "cluster_id": decode_assignments(encoded_assignments, clusters),
                    }
                )

    num_partitions = min(num_blocks, get_shuffle_partitions(spark))
    grouped = with_links.repartition(num_partitions, "block").groupBy("block")
    blocks = grouped.applyInArrow(pack_block, "block int, packed binary")
    # Unlike a stored table, a materialized cache has a known partitioning, so joining it shuffles only the other side.
    blocks = blocks.repartition(num_partitions, "block").persist(StorageLevel.DISK_ONLY)
    try:
        blocks.count()
        converged = _with_state(
            blocks,
            _iterate_until_converged(
                blocks, block_links, len(common), len(seeds), clusters
            ),
        )
        return materialize(
            converged.mapInArrow(
                unpack_assignments, "bag bigint, cluster_id bigint"
            ).where("cluster_id >= 0")
        )
    finally:
        blocks.unpersist()


def _find_shared_keywords(
    block_entries: DataFrame, seeds: list[str], clusters: int
) -> tuple[pa.Array, DataFrame]:
    """Return the common keywords to broadcast, and a table of `link` ids for the remaining multi-block keywords.

    The common keywords are the seeds, followed by the most frequent keywords that occur in multiple blocks.
    """
    spark = block_entries.sparkSession
    keyword_stats = block_entries.groupBy(KEYWORD).agg(
        F.count("*").alias("bags"), (F.min("block") < F.max("block")).alias("is_shared")
    )
    shared = keyword_stats.where(F.col("is_shared") & ~F.col(KEYWORD).isin(seeds))
    shared = materialize(
        shared.select(KEYWORD, "bags", F.monotonically_increasing_id().alias("link")),
        "shared",
    )
    max_common = get_small_table_threshold(spark) // (
        np.dtype(np.int64).itemsize * clusters
    )
    common = materialize(
        shared.orderBy(F.desc("bags"), KEYWORD).limit(max_common).select(KEYWORD),
        "common",
    )
    links = materialize(
        shared.join(F.broadcast(common), KEYWORD, "left_anti").drop("bags"), "links"
    )
    return pa.array(seeds + common.toArrow()[KEYWORD].to_pylist()), links


def _iterate_until_converged(
    blocks: DataFrame,
    block_links: DataFrame | None,
    num_common: int,
    num_seeds: int,
    clusters: int,
) -> DataFrame:
    """Iterate until the assignments match an earlier iteration, and return them per block.

    `block_links` maps blocks to the linked keywords they contain, or is None if there are no linked keywords.
    """
    null_linked = F.lit(None).cast(SUMS_TYPE).alias("linked")
    state = blocks.select(
        "block", F.lit(None).cast("binary").alias("placed"), null_linked
    ).limit(0)
    sums = np.zeros((clusters, num_common), np.int64)
    scales = np.zeros(clusters)
    seen = set()
    centroids = np.zeros(sums.shape, np.int32)
    centroids[np.arange(num_seeds), np.arange(num_seeds)] = _normalization_factor(1)
    while True:
        updates = _run_iteration(_with_state(blocks, state), centroids, scales)
        state = updates.select("block", "placed", null_linked)
        reported = _added_up(updates, "reported").toArrow()
        word_ids = reported["word"].to_numpy()
        cluster_ids = reported["cluster"].to_numpy()
        amounts = reported["amount"]
        (fingerprint,) = amounts.filter(word_ids == FINGERPRINT).to_pylist()
        if fingerprint in seen:
            return state
        seen.add(fingerprint)
        is_delta = word_ids >= 0
        is_squared_norm = word_ids == SQUARES
        sums[cluster_ids[is_delta], word_ids[is_delta]] += (
            amounts.filter(is_delta).cast(pa.int64()).to_numpy()
        )
        squared_norms = dict(
            zip(
                cluster_ids[is_squared_norm].tolist(),
                map(int, amounts.filter(is_squared_norm).to_pylist()),
            )
        )
        if block_links is not None:
            linked = materialize(_added_up(updates, "linked"), "linked")
            for cluster, squared_norm in (
                linked.groupBy("cluster")
                .agg(F.sum(F.col("amount") * F.col("amount")))
                .collect()
            ):
                squared_norms[cluster] += int(squared_norm)
            cells = F.collect_list(F.struct("word", "cluster", "amount")).alias(
                "linked"
            )
            state = state.drop("linked").join(
                block_links.join(linked, "word").groupBy("block").agg(cells),
                "block",
                "left",
            )
        scales = np.array(
            [
                _normalization_factor(
                    squared_norms[cluster] + sum_of_squares(sums[cluster])
                )
                for cluster in range(clusters)
            ]
        )
        centroids = np.ceil(sums * scales[:, None]).astype(np.int32)


def _with_state(blocks: DataFrame, state: DataFrame) -> DataFrame:
    return blocks.join(state.hint("shuffle_hash"), "block", "left")


def _run_iteration(
    blocks: DataFrame, centroids: np.ndarray, scales: np.ndarray
) -> DataFrame:
    centroids_bc = blocks.sparkSession.sparkContext.broadcast(centroids)

    def reassign_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield step(batch.slice(row_index, 1), centroids_bc.value, scales)

    updates = materialize(blocks.mapInArrow(reassign_partition, STEP_SCHEMA), "step")
    centroids_bc.destroy()
    return updates


def _added_up(updates: DataFrame, sums_column: str) -> DataFrame:
    return (
        updates.select(F.inline(sums_column))
        .groupBy("word", "cluster")
        .agg(F.sum("amount").alias("amount"))
    )
