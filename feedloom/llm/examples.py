"""Size-limited sampling of labelled documents for classifier training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.documents import sample_by_hash, text_digest, text_or_empty
from feedloom.operators.joins import join_lookup
from feedloom.scratch import materialize

FOLDS = 5


def is_held_out() -> Column:
    """Return a predicate matching the one in five `doc_id`s held out for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct texts by id hash, along with their `digest`, `doc_id` and `label`.

    `labels` must have `doc_id` and `label` columns. Null ids and labels other than 0 and 1 are ignored. Conflicting
    labels for the same id or text resolve to 1. If an id has several texts, the one that sorts last is used.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    labelled_ids = materialize(
        join_lookup(docs.select("doc_id"), valid_labels, ["doc_id"]).distinct(),
        "labelled",
    )
    sampled_ids = sample_by_hash(labelled_ids, "doc_id", max_rows)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return texts.groupBy(text_digest()).agg(
        F.min("doc_id").alias("doc_id"),
        F.max("label").alias("label"),
        F.first("text").alias("text"),
    )


def collect_within_budget(
    sample: DataFrame, size: Column, budget: int
) -> dict[str, pa.Array]:
    """Collect rows of a labelled sample in digest order, up to a total `size` of `budget`, as Arrow columns."""
    eligible = materialize(sample, "examples").filter(size <= budget)
    cutoff_digest, total_size = b"", 0
    for digest, row_size in sorted(eligible.select("digest", size).collect()):
        total_size += row_size
        if total_size > budget:
            break
        cutoff_digest = digest
    table = (
        eligible.filter(F.col("digest") <= F.lit(cutoff_digest))
        .toArrow()
        .sort_by("digest")
    )
    return {name: table[name].combine_chunks() for name in table.column_names}
