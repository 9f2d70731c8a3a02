"""Find texts at edit distance 1 (one insertion, deletion or substitution) without pairwise comparison.

Each text is expanded into patterns by substituting or inserting one wildcard: `cat` gives `*at`, `c*t`, `ca*`, `*cat`,
`c*at`, `ca*t` and `cat*`. Two distinct texts share a pattern if and only if they are one edit apart, so the search is
an equi-join on patterns with no false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import join_lookup
from feedloom.scratch import materialize

# A pattern is represented by two 64-bit hashes.
_PATTERN_COLUMNS = ("pattern_a", "pattern_b")
_MIN_BLOCK_SIZE = 64


def find_one_edit_pairs(texts: DataFrame, column: str) -> DataFrame:
    """Return all pairs of rows whose distinct texts are one edit apart, as the structs `lower` and `higher`."""
    indexed_texts = _assign_text_ids(texts)
    patterns = _hash_wildcard_patterns(indexed_texts, column)
    id_pairs = (
        patterns.withColumnRenamed("text_no", "one")
        .join(
            patterns.withColumnRenamed("text_no", "other").hint("merge"),
            list(_PATTERN_COLUMNS),
        )
        .filter(F.col("one") < F.col("other"))
        .select("one", "other")
        .distinct()
    )
    text_pairs = _resolve_text_ids(
        _resolve_text_ids(id_pairs, "one", indexed_texts), "other", indexed_texts
    )
    is_ordered = F.col("one")[column] < F.col("other")[column]
    return text_pairs.select(
        F.when(is_ordered, F.col("one")).otherwise(F.col("other")).alias("lower"),
        F.when(is_ordered, F.col("other")).otherwise(F.col("one")).alias("higher"),
    )


def find_best_one_edit_neighbours(
    texts: DataFrame,
    column: str,
    best_first: list[Column],
    wants_neighbour: Column,
    may_be_neighbour: Column,
) -> DataFrame:
    """Return each `text` that is one edit from a higher-ranked text, with its top-ranked `neighbour`, as structs.

    Only the top-ranked text per pattern is kept, which avoids a quadratic join when thousands of texts share a pattern.
    """
    indexed_texts = _assign_text_ids(texts.orderBy(*best_first))
    candidate_patterns = _hash_wildcard_patterns(
        indexed_texts.filter(may_be_neighbour), column
    )
    best_per_pattern = candidate_patterns.groupBy(*_PATTERN_COLUMNS).agg(
        F.min("text_no").alias("neighbour")
    )
    best_matches = (
        _hash_wildcard_patterns(indexed_texts.filter(wants_neighbour), column)
        .join(best_per_pattern.hint("merge"), list(_PATTERN_COLUMNS))
        .filter(F.col("neighbour") < F.col("text_no"))
        .groupBy(F.col("text_no").alias("text"))
        .agg(F.min("neighbour").alias("neighbour"))
    )
    return _resolve_text_ids(
        _resolve_text_ids(best_matches, "text", indexed_texts),
        "neighbour",
        indexed_texts,
    )


def _assign_text_ids(texts: DataFrame) -> DataFrame:
    """Assign ids in the current row order, so that patterns carry an id instead of a variable-length text."""
    return materialize(
        texts.withColumn("text_no", F.monotonically_increasing_id()), "texts"
    )


def _resolve_text_ids(
    df: DataFrame, id_column: str, indexed_texts: DataFrame
) -> DataFrame:
    """Replace the text id in `id_column` with a struct of that text's row."""
    row = F.struct(*indexed_texts.drop("text_no").columns).alias("row")
    joined = join_lookup(
        df, indexed_texts.select(F.col("text_no").alias(id_column), row), [id_column]
    )
    return joined.withColumn(id_column, F.col("row")).drop("row")


def _hash_wildcard_patterns(indexed_texts: DataFrame, column: str) -> DataFrame:
    """Return the hashes of all wildcard patterns for each text.

    Hashing each of a text's 2n + 1 patterns in full would be O(n^2). Instead, wildcard positions are grouped into
    blocks of about sqrt(n), and the prefix and suffix around a block are hashed once for all its positions.
    """
    text = F.col(column)
    masked_length = F.col("hidden")
    start = F.col("start")
    position = F.col("place")
    unmasked_length = F.col("shown")
    block_size = F.col("block_size")
    block = F.col("block")
    blocks = (
        # Repartition first, since even a small input explodes into many patterns.
        indexed_texts.repartition(
            indexed_texts.sparkSession.sparkContext.defaultParallelism, "text_no"
        )
        .select("text_no", text, F.explode(F.array(F.lit(0), F.lit(1))).alias("hidden"))
        .withColumn("shown", F.length(text) - masked_length)
        .filter(unmasked_length >= 0)
        .withColumn(
            "block_size",
            F.greatest(F.lit(_MIN_BLOCK_SIZE), F.sqrt(unmasked_length).cast("int")),
        )
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), unmasked_length, block_size))
        )
    )
    block_context = (
        F.substr(text, F.lit(1), start),
        F.substr(text, start + block_size + masked_length + 1),
    )
    hashed_blocks = blocks.select(
        "text_no",
        masked_length,
        F.substr(text, start + 1, block_size + masked_length).alias("block"),
        F.least(block_size - 1, unmasked_length - start).alias("last_place"),
        *(
            F.xxhash64(F.lit(name), *block_context).alias(name)
            for name in _PATTERN_COLUMNS
        ),
    )
    wildcard_context = (
        F.substr(block, F.lit(1), position),
        F.substr(block, position + masked_length + 1),
    )
    return hashed_blocks.withColumn(
        "place", F.explode(F.sequence(F.lit(0), "last_place"))
    ).select(
        "text_no",
        *(F.xxhash64(name, *wildcard_context).alias(name) for name in _PATTERN_COLUMNS),
    )
