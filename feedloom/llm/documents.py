"""Column expressions for documents, and helpers to assign row ids, sample rows and exclude documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import join_lookup, prepare_join
from feedloom.operators.sizing import check_materialized_size
from feedloom.scratch import materialize


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 converted to the replacement character, so it is safe to decode."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest used in place of the text in shuffles and joins."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def materialize_with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row id and materialize the result, so task retries cannot change the ids."""
    return materialize(
        df.withColumn(id_col, F.monotonically_increasing_id()), "numbered"
    )


def sample_by_hash(materialized_df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows deterministically, regardless of partitioning. `key` must be unique."""
    unit_hash = F.xxhash64(key) / 2.0**64 + 0.5
    # Without this filter, every task would send its lowest-hash rows to the single task that applies the limit.
    return (
        materialized_df.filter(
            unit_hash * materialized_df.count() <= 2 * max_rows + 100
        )
        .orderBy(unit_hash, key)
        .limit(max_rows)
    )


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, spare_one: Column | None = None
) -> DataFrame:
    """Remove the rows of `docs` whose (`doc_id`, `digest`) key appears in `exclusions`.

    The key can't distinguish duplicate rows, so one row is kept for each key where `spare_one` is true in `exclusions`.
    Texts are shuffled only if `exclusions` is too large to broadcast.
    """
    keep_one = F.bool_or(F.lit(False) if spare_one is None else spare_one).alias(
        "spare_one"
    )
    keys = materialize(
        exclusions.groupBy(F.struct("doc_id", "digest").alias("key")).agg(keep_one),
        "dropped",
    )
    keyed_docs = docs.select(
        F.struct("doc_id", text_digest()).alias("key"), F.struct("*").alias("row")
    )
    result = prepare_join(
        keyed_docs, check_materialized_size(keys), ["key"], "left_anti"
    )(keys)
    dedup_keys = keys.filter("spare_one")
    if spare_one is not None and not dedup_keys.isEmpty():
        result = result.unionByName(
            join_lookup(keyed_docs, dedup_keys, ["key"], "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return result.select("row.*")
