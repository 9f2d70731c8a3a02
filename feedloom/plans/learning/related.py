"""Find keywords that refer to the same issue, based on the similarity of their contexts.

Every keyword, however rare, is represented as a sparse vector of positive pointwise mutual information (PPMI) with its
co-occurring keywords. Related keywords are its nearest neighbors by cosine similarity.

The search is exact and uses the full vectors. Identical query vectors are deduplicated. The vocabulary is never
collected to the driver: it is sharded into inverted indexes of millions of weights, and the per-index top-k results are
merged into a global top-k. Within an index, very long posting lists are only probed for existing candidates, unless a
full scan could find a closer neighbor.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.chat_lines import KEYWORD, keyword_cooccurrences
from feedloom.operators.joins import join_lookup
from feedloom.operators.ordering import top_per_group
from feedloom.scratch import materialize

KEYWORDS_PER_BUCKET = 512
WEIGHTS_PER_INDEX = 2_000_000

# Round to nine decimals so that ties are exact regardless of floating-point summation order.
_DECIMALS = 9

# Performance tuning only: these thresholds select between exact search strategies.
_MIN_POSTINGS_TO_PRUNE = 1024
_DENSITY_THRESHOLD = 1 / 16


def find_related_keywords(
    messages: DataFrame,
    count: int = 5,
    reach: int = 3,
    bucket_keywords: int = KEYWORDS_PER_BUCKET,
    index_weights: int = WEIGHTS_PER_INDEX,
) -> DataFrame:
    """Return up to `count` related keywords, with their cosine `similarity`, for each word in the messages' `keywords`.

    Two keywords co-occur if they are at most `reach` positions apart in a message. `bucket_keywords` is the number of
    keywords that justifies a separate task, and `index_weights` is the approximate number of weights in each task's
    index. Neither affects the result.
    """
    entry = F.struct(F.xxhash64("context").alias("context"), "weight")
    profile = F.sort_array(F.collect_list(entry)).alias("profile")
    profiles = build_context_vectors(messages, reach).groupBy(KEYWORD).agg(profile)
    profiles = materialize(
        profiles.withColumn("digest", F.unhex(F.sha2(F.to_json("profile"), 256))),
        "profiles",
    )
    # Ties are broken by keyword, so only the first keywords sharing a vector can reach the top-k.
    # Keep one extra, since one of them may be the query keyword itself.
    candidates = materialize(
        top_per_group(profiles, ["digest"], [KEYWORD], count + 1), "firsts"
    )
    tiles = _tiles(candidates, bucket_keywords, index_weights).groupBy("tile")
    scored = tiles.applyInArrow(
        _make_tile_search(count + 1),
        "digest binary, related_keyword string, similarity double",
    )
    order = [F.desc("similarity"), "related_keyword"]
    neighbors = materialize(
        top_per_group(scored, ["digest"], order, count + 1).drop("seqno"), "nearest"
    )
    pairs = join_lookup(profiles.select(KEYWORD, "digest"), neighbors, ["digest"])
    nearest = top_per_group(
        pairs.filter(F.col(KEYWORD) != F.col("related_keyword")),
        [KEYWORD],
        order,
        count,
    )
    return nearest.select(KEYWORD, "seqno", "related_keyword", "similarity")


def build_context_vectors(messages: DataFrame, reach: int) -> DataFrame:
    """Build each keyword's L2-normalized PPMI vector, as one row per `context` with its `weight`.

    Rare co-occurrences are discounted: a context seen only once gets half the weight.
    """
    pairs = keyword_cooccurrences(
        messages, [distance for distance in range(-reach, reach + 1) if distance]
    )
    pair_counts = materialize(
        pairs.toDF(KEYWORD, "context").groupBy(KEYWORD, "context").count(), "contexts"
    )
    totals = materialize(
        pair_counts.groupBy(KEYWORD).agg(F.sum("count").alias("of_keyword")), "totals"
    )
    joined = join_lookup(
        join_lookup(pair_counts, totals, [KEYWORD]),
        totals.toDF("context", "of_context"),
        ["context"],
    )
    pair_count = F.col("count")
    total_pairs = totals.agg(F.sum("of_keyword")).first()[0] or 1
    weight = (
        F.log(pair_count / F.col("of_keyword") * total_pairs / F.col("of_context"))
        * pair_count
        / (pair_count + 1)
    )
    weighted = joined.select(KEYWORD, "context", weight.alias("weight")).filter(
        F.col("weight") > 0
    )
    norms = weighted.groupBy(KEYWORD).agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    normalized = (F.col("weight") / F.col("length")).alias("weight")
    return materialize(
        join_lookup(weighted, norms, [KEYWORD]).select(KEYWORD, "context", normalized),
        "vectors",
    )


def _tiles(firsts: DataFrame, bucket_keywords: int, index_weights: int) -> DataFrame:
    """Build one partition per `tile`, pairing an index shard (keyword rows) with a query bucket (digest rows).

    The number of query buckets is capped at the default parallelism, but is never below the number of index shards.
    """
    num_keywords, num_weights = firsts.agg(
        F.count("*"), F.sum(F.size("profile"))
    ).first()
    num_shards = -(-(num_weights or 1) // index_weights)
    num_buckets = max(
        num_shards,
        min(
            num_keywords // bucket_keywords,
            firsts.sparkSession.sparkContext.defaultParallelism,
        ),
    )

    def hash_and_replicate(
        df: DataFrame, key: str, hash_col: str, replica_col: str
    ) -> DataFrame:
        sizes = {"index": num_shards, "share": num_buckets}
        hash_id = (
            F.pmod(F.xxhash64(key), F.lit(sizes[hash_col])).cast("int").alias(hash_col)
        )
        return df.select(
            key,
            "profile",
            hash_id,
            F.explode(F.sequence(F.lit(0), F.lit(sizes[replica_col] - 1))).alias(
                replica_col
            ),
        )

    queries = hash_and_replicate(
        firsts.filter(F.col("seqno") == 1), "digest", "share", "index"
    )
    combined = queries.unionByName(
        hash_and_replicate(firsts, KEYWORD, "index", "share"), allowMissingColumns=True
    )
    tile = (F.col("index") * num_buckets + F.col("share")).alias("tile")
    return combined.select(tile, "digest", KEYWORD, "profile").repartitionById(
        num_shards * num_buckets, "tile"
    )


def _make_tile_search(count: int) -> Callable[[pa.Table], pa.Table]:
    """Create a function that finds up to `count` nearest keywords with positive similarity for each query in a tile.

    The function and its helpers are nested so that they are serialized with the tasks.
    """

    def flatten_profiles(keywords: pa.Table) -> list[np.ndarray]:
        profiles = keywords["profile"].combine_chunks()
        contexts, weights = (field.to_numpy() for field in profiles.flatten().flatten())
        return [
            contexts,
            weights,
            np.repeat(np.arange(len(profiles)), profiles.value_lengths().to_numpy()),
        ]

    class Index:
        """Inverted index from each context to a posting list of keyword IDs, in ascending order, and their weights."""

        def __init__(self, keywords: pa.Table):
            columns = flatten_profiles(keywords)
            self.size = len(keywords)
            order = columns[0].argsort(kind="stable")
            self.contexts, self.weights, self.owners = (
                column[order] for column in columns
            )

        def nearest(
            self, starts: np.ndarray, lengths: np.ndarray, query: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return the top-k keyword IDs and cosine similarities, given posting lists sorted shortest first.

            A keyword that appears only in unscanned lists scores at most the norm of the remaining query weights,
            which allows early termination.
            """
            is_long = lengths[1:] > np.maximum(
                _MIN_POSTINGS_TO_PRUNE, 2 * lengths.cumsum()[:-1]
            )
            for cutoff in [*(is_long.nonzero()[0] + 1), len(lengths)]:
                candidates, cosines = self.read(
                    starts[:cutoff], lengths[:cutoff], query[:cutoff]
                )
                for start, length, weight in zip(
                    starts[cutoff:], lengths[cutoff:], query[cutoff:]
                ):
                    positions = start + self.owners[
                        start : start + length - 1
                    ].searchsorted(candidates)
                    cosines += (
                        weight
                        * self.weights[positions]
                        * (self.owners[positions] == candidates)
                    )
                cosines = cosines.round(_DECIMALS)
                kth_score = (
                    np.partition(cosines, -count)[-count]
                    if len(cosines) >= count
                    else 0.0
                )
                if (
                    np.sqrt(query[cutoff:] @ query[cutoff:]) + 10.0**-_DECIMALS
                    < kth_score
                ):
                    break
            top_k = (cosines >= kth_score if kth_score else cosines).nonzero()[0]
            top_k = top_k[(-cosines[top_k]).argsort(kind="stable")[:count]]
            return candidates[top_k], cosines[top_k]

        def read(
            self, starts: np.ndarray, lengths: np.ndarray, query: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            """Scan the given posting lists and return their sorted keyword IDs with partial cosine similarities."""
            ends = lengths.cumsum()
            positions = (starts + lengths - ends).repeat(lengths) + np.arange(ends[-1])
            keyword_ids = self.owners[positions]
            products = query.repeat(lengths) * self.weights[positions]
            if len(positions) < _DENSITY_THRESHOLD * self.size:
                candidates, inverse = np.unique(keyword_ids, return_inverse=True)
                return candidates, np.bincount(inverse, products)
            cosines = np.bincount(keyword_ids, products)
            candidates = (cosines > 0).nonzero()[0]
            return candidates, cosines[candidates]

    def search(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["digest"].is_valid())
        candidates = tile.filter(tile["digest"].is_null()).sort_by(KEYWORD)
        index, (contexts, query_weights, query_ids) = Index(
            candidates
        ), flatten_profiles(queries)
        starts = index.contexts.searchsorted(contexts)
        lengths = index.contexts.searchsorted(contexts, "right") - starts
        order = np.lexsort((lengths, query_ids))
        order = order[lengths[order] > 0]
        offsets = query_ids[order].searchsorted(np.arange(len(queries) + 1))
        nearest = np.zeros((len(queries), count), np.int64)
        cosines = np.zeros((len(queries), count))
        for row in np.flatnonzero(np.diff(offsets)):
            entry_ids = order[offsets[row] : offsets[row + 1]]
            neighbor_ids, scores = index.nearest(
                starts[entry_ids], lengths[entry_ids], query_weights[entry_ids]
            )
            nearest[row, : len(neighbor_ids)], cosines[row, : len(neighbor_ids)] = (
                neighbor_ids,
                scores,
            )
        matches = cosines.nonzero()
        columns = [
            queries["digest"].take(matches[0]),
            candidates[KEYWORD].take(nearest[matches]),
            cosines[matches],
        ]
        return pa.table(columns, ["digest", "related_keyword", "similarity"])

    return search
