"""Near-duplicate detection using an inverted index join on MinHash signatures.

Each distinct text is indexed by the coordinate-value pairs of its signature. Two texts that collide on at least
`matches` coordinates must share one of their `coordinates - matches + 1` shortest posting lists (prefix filtering).
Only these prefix lists are merged; long lists are skipped and probed only for candidates (Li, Lu and Lu, "Efficient
merging and filtering algorithms for approximate string searches", 2008). Pairs with enough collisions are verified
against their full shingle sets.

Tasks emit only a spanning forest, never the pairs themselves. The first pass clusters texts around the most central
text in their posting lists (the `home` column). This resolves small clusters and links any number of near duplicates
to their centre in linear time. The second pass compares the remaining pairs that share a prefix list, unless they are
already known to be connected or provably below the similarity threshold (see `crowds`).
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_lists,
    concat_ranges,
    row_sums,
    take_rows,
    union_components,
    unpack_lists,
)
from feedloom.llm.crowds import recentre_clusters, prune_skewed_candidates
from feedloom.llm.documents import (
    materialize_with_row_ids,
    text_digest,
    exclude_documents,
)
from feedloom.llm.linking import (
    BOTH,
    LEFT,
    RIGHT,
    into_tiles,
    apply_per_tile,
    min_per_component,
)
from feedloom.llm.shingles import build_shingle_sets, compute_signatures
from feedloom.llm.tasks import map_texts
from feedloom.operators.joins import join_lookup, prepare_join
from feedloom.operators.sizing import check_materialized_size
from feedloom.scratch import materialize, materialize_result

_FOREST_SCHEMA = "node bigint, root bigint"


@dataclass(frozen=True)
class MinHash:
    """Settings for linking texts whose `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    The false negative probability is below `miss_chance` for a pair exactly at the threshold, and lower for more
    similar pairs. A task holds about twice `chunk_shingles` shingles at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-6
    chunk_shingles: int = 200_000

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.coordinates, self.chunk_shingles) < 1
        ):
            raise ValueError(f"no texts can be compared with {self}")

    @property
    def tile_shingles(self) -> int:
        return 2 * self.chunk_shingles

    def matches(self) -> int:
        """Return the required number of collisions: the `miss_chance` quantile of their binomial distribution."""
        p = self.percent / 100
        n = self.coordinates
        cdf = 0.0
        for k in range(n):
            cdf += math.comb(n, k) * p**k * (1 - p) ** (n - k)
            if cdf >= self.miss_chance:
                return max(1, k)
        return n


def near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Flag near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the row's connected component, and `kept` marks rows with that id. Texts
    without words are never linked, even to each other. Null ids sort last, so `component_id` is null only if every id
    in the component is null. Identical rows get the same result.
    """
    component_id = F.col("first.doc_id")
    is_kept = F.col("doc_id").eqNullSafe(component_id).alias("kept")
    return _assign_components(docs, settings).select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row with the smallest id from each connected component, preserving all columns."""
    duplicates = _assign_components(docs, settings).filter(
        F.col("row_no") != F.col("first.row_no")
    )
    matches_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("digest") == F.col("first.digest")
    )
    return exclude_documents(docs, duplicates, spare_one=matches_canonical)


def _assign_components(docs: DataFrame, settings: MinHash) -> DataFrame:
    """Annotate each row with `first`, the canonical row of its connected component."""

    def compute() -> DataFrame:
        signature_fn = partial(_compute_signature_columns, settings=settings)
        signatures = map_texts(
            docs,
            signature_fn,
            "n_shingles bigint, signature array<bigint>",
            ["doc_id", text_digest()],
        )
        rows = materialize_with_row_ids(signatures, "row_no")
        rank = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "row_no"
        )
        texts = materialize(_distinct_texts(rows, rank), "texts")
        edges = materialize_result(
            docs.sparkSession,
            lambda: _find_similarity_edges(docs, texts, settings),
            "links",
        )
        canonical_rows = (
            texts.join(min_per_component(texts, edges, "first"), "node", "left")
            .filter(F.col("least").isNotNull() | (F.col("copies") > 1))
            .select("digest", F.coalesce("least", "first").alias("first"))
        )
        with_canonical = join_lookup(
            rows.drop("signature"), canonical_rows, ["digest"], "left"
        )
        return with_canonical.withColumn("first", F.coalesce("first", rank))

    return materialize_result(docs.sparkSession, compute, "components")


def _compute_signature_columns(texts: pa.Array, settings: MinHash) -> list:
    shingles = build_shingle_sets(texts, settings.shingle_words)
    signatures = compute_signatures(shingles, settings.coordinates)
    return [
        np.diff(shingles.offsets),
        pack_lists(
            signatures.ravel(), np.arange(len(texts) + 1) * settings.coordinates
        ),
    ]


def _distinct_texts(rows: DataFrame, rank: Column) -> DataFrame:
    """Collapse exact duplicates into a single `node` before indexing."""
    shared_cols = (F.first(name).alias(name) for name in ("n_shingles", "signature"))
    by_digest = rows.filter(F.col("n_shingles") > 0).groupBy("digest")
    return by_digest.agg(
        F.min("row_no").alias("node"),
        F.min(rank).alias("first"),
        F.count("*").alias("copies"),
        *shared_cols,
    )


def _find_similarity_edges(
    docs: DataFrame, texts: DataFrame, settings: MinHash
) -> DataFrame:
    clusters = materialize_result(
        docs.sparkSession,
        lambda: _assign_clusters(_select_prefixes(texts, settings.matches())),
        "homes",
    )
    weight = (F.col("n_shingles") + settings.coordinates).alias("weight")
    clustered = texts.select("node", "digest", "n_shingles", weight).join(
        clusters, "node"
    )
    members = join_lookup(
        docs.select(text_digest(), "text"), clustered, ["digest"]
    ).drop("digest")
    members = materialize(
        members.dropDuplicates(["node"]).withColumn("text", F.make_valid_utf8("text")),
        "members",
    )
    chunked, chunk_counts = _assign_chunks(members, settings.chunk_shingles)
    if not chunk_counts.filter("chunks > 1").isEmpty():
        recentred = recentre_clusters(
            members, chunked.filter("chunks > 1 AND chunk = 0"), settings.shingle_words
        )
        chunked, chunk_counts = _assign_chunks(recentred, settings.chunk_shingles)

    merge_fn = partial(
        _merge_posting_lists, settings=settings, matches=settings.matches()
    )
    cluster_edges = materialize(
        apply_per_tile(
            _build_cluster_tiles(members, chunked, chunk_counts),
            merge_fn,
            _FOREST_SCHEMA,
        ),
        "forest",
    )
    remaining = materialize(
        _build_remaining_candidates(chunked.join(cluster_edges, "node", "left")),
        "meetings",
    )
    remaining = prune_skewed_candidates(
        remaining,
        members,
        settings.shingle_words,
        settings.percent,
        settings.tile_shingles,
    )
    if remaining.isEmpty():
        return cluster_edges
    tiles = into_tiles(remaining, F.col("weight"), settings.chunk_shingles)
    return cluster_edges.union(
        apply_per_tile(
            tiles.join(members.drop("weight"), "node"), merge_fn, _FOREST_SCHEMA
        )
    )


def _select_prefixes(texts: DataFrame, matches: int) -> DataFrame:
    """Return the `prefix` of each text with enough collisions, and `pull`, the total length of those posting lists."""
    postings = texts.select("node", F.explode("signature").alias("key"))
    shared_lists = postings.groupBy("key").count().filter(F.col("count") > 1)
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "key")))
    colliding = (
        join_lookup(postings, shared_lists, ["key"])
        .groupBy("node")
        .agg(rarest_first.alias("lists"))
    )
    # Singleton posting lists were filtered out above, but they are the rarest and still count towards the prefix.
    prefix = F.slice("lists", 1, F.size("lists") - matches + 1)
    total_length = F.aggregate(
        prefix["count"], F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    candidates = colliding.filter(F.size("lists") >= matches)
    return materialize(
        candidates.select(
            "node", prefix["key"].alias("prefix"), total_length.alias("pull")
        ),
        "prefixes",
    )


def _assign_clusters(prefixes: DataFrame) -> DataFrame:
    """Return each text's cluster centre (`home`) and the prefix keys it shares with other texts.

    A text's parent is the text with the highest `pull` in any of its posting lists, and its centre is three parent
    hops away. This merges the periphery of a large cluster into it, instead of leaving many small clusters that would
    each have to be compared with it.
    """
    postings = prefixes.select("node", "pull", F.explode("prefix").alias("key"))
    leaders = postings.groupBy("key").agg(
        F.max(F.struct("pull", "node")).alias("leader"), F.count("*").alias("count")
    )
    with_leaders = join_lookup(
        postings, leaders.filter(F.col("count") > 1).drop("count"), ["key"]
    )
    clusters = with_leaders.groupBy("node").agg(
        F.max("leader")["node"].alias("home"), F.collect_list("key").alias("prefix")
    )
    clusters = materialize(clusters, "leaders")
    parents = check_materialized_size(
        clusters.select(F.col("node").alias("home"), F.col("home").alias("next_home"))
    )
    for _ in range(2):
        clusters = prepare_join(clusters, parents, ["home"])(parents.rows).selectExpr(
            "node", "next_home AS home", "prefix"
        )
    return clusters


def _assign_chunks(
    members: DataFrame, chunk_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each cluster. Return the members with their `chunk`, and the number of `chunks` per cluster."""
    chunk_counts = members.groupBy("home").agg(
        F.ceil(F.sum("weight") / chunk_shingles).alias("chunks")
    )
    chunk_counts = materialize(chunk_counts, "chunks")
    with_counts = join_lookup(
        members, chunk_counts.filter("chunks > 1"), ["home"], "left"
    ).fillna(1, "chunks")
    return (
        with_counts.withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks")),
        chunk_counts,
    )


def _build_cluster_tiles(
    members: DataFrame, chunked: DataFrame, chunk_counts: DataFrame
) -> DataFrame:
    """Build one tile per cluster chunk, replicating the cluster centre into each."""
    non_centres = chunked.filter(F.col("node") != F.col("home"))
    centres = members.drop("home").join(
        chunk_counts.withColumn("node", F.col("home")), "node"
    )
    centres = centres.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    tile = F.struct("home", "chunk").alias("tile")
    return non_centres.unionByName(centres).select(
        tile, "node", "home", "prefix", "text", F.lit(BOTH).alias("side")
    )


def _build_remaining_candidates(chunked: DataFrame) -> DataFrame:
    """Build a cell for each pair of groups that share a posting list, containing only the texts in shared lists.

    Each cluster splits into at most two groups. Texts in the resolved (`settled`) group have all been compared or are
    all connected to the centre, so only the unresolved group needs a self-join cell.
    """
    is_resolved = (F.col("chunks") == 1) | (F.coalesce("root", "node") == F.col("home"))
    with_groups = chunked.withColumn("settled", is_resolved).withColumn(
        "party", F.struct("home", "settled")
    )
    postings = with_groups.select(
        "node", "weight", "party", F.explode("prefix").alias("key")
    )
    group = F.col("party")
    other_group = F.col("other")
    pairs = join_lookup(
        postings, postings.select("key", group.alias("other")).distinct(), ["key"]
    )
    cell = F.struct(F.least(group, other_group), F.greatest(group, other_group))
    side = (
        F.when(group < other_group, LEFT)
        .when(group > other_group, RIGHT)
        .otherwise(BOTH)
    )
    unresolved = pairs.filter((group != other_group) | ~group["settled"])
    return unresolved.select(
        cell.alias("cell"), "node", "weight", side.alias("side")
    ).distinct()


def _merge_posting_lists(
    tile: pa.RecordBatch, settings: MinHash, matches: int
) -> pa.Table:
    """Run the inverted index join on one tile and return (node, root) edges. Cluster centres take priority as roots."""
    tile = tile.take(
        np.argsort(tile["node"].to_numpy() != tile["home"].to_numpy(), kind="stable")
    )
    nodes = tile["node"].to_numpy()
    sides = tile["side"].to_numpy()
    shingles = build_shingle_sets(tile["text"], settings.shingle_words)
    signatures = compute_signatures(shingles, settings.coordinates)
    sizes = np.diff(shingles.offsets)
    max_overlap = row_sums(
        np.bincount(shingles.numbers)[shingles.numbers] > 1, shingles.offsets
    )

    def meets_threshold(
        overlap: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= settings.percent * (
            sizes[probe] + sizes[candidates] - overlap
        )

    keys, prefix_offsets = unpack_lists(tile["prefix"])
    key_rows = offsets_to_row_indices(prefix_offsets)
    postings = np.flatnonzero(sides[key_rows] != LEFT)
    postings = postings[np.argsort(keys[postings])]
    list_starts, list_ends = (
        np.searchsorted(keys[postings], keys, side) for side in ("left", "right")
    )
    list_lengths = list_ends - list_starts
    posting_rows = key_rows[postings]

    roots = np.arange(len(nodes))
    in_probe = np.zeros(shingles.numbers.max() + 1, bool)
    for probe in np.flatnonzero(sides != RIGHT):
        prefix = slice(*prefix_offsets[probe : probe + 2])
        candidates = np.flatnonzero(
            np.bincount(
                posting_rows[concat_ranges(list_starts[prefix], list_lengths[prefix])]
            )
        )
        candidates = candidates[
            (roots[candidates] != roots[probe])
            & ((candidates > probe) | (sides[probe] == LEFT))
        ]
        candidates = candidates[
            meets_threshold(
                np.minimum(max_overlap[probe], max_overlap[candidates]),
                probe,
                candidates,
            )
        ]
        candidates = candidates[
            np.count_nonzero(signatures[candidates] == signatures[probe], axis=1)
            >= matches
        ]
        if not candidates.size:
            continue
        probe_shingles = shingles.numbers[
            shingles.offsets[probe] : shingles.offsets[probe + 1]
        ]
        indices, offsets = take_rows(shingles.offsets, candidates)
        in_probe[probe_shingles] = True
        overlap = row_sums(in_probe[shingles.numbers[indices]], offsets)
        in_probe[probe_shingles] = False
        candidates = candidates[meets_threshold(overlap, probe, candidates)]
        roots = union_components(roots, candidates, np.full(len(candidates), probe))
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})
