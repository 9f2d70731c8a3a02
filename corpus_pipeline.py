"""Build packed training sequences from raw documents: toxicity filtering, deduplication, source mixing and packing.

Each stage consumes the previous stage's output, which is materialized in the shared checkpoint directory so that
executor loss never recomputes an earlier stage. Some stages are memory-intensive in the JVM and others in Python,
so each starts by releasing executor memory; otherwise their memory usage would accumulate.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm import exact_dedup, minhash, mixing, queries, toxicity
from feedloom.llm.tasks import release_executor_memory
from feedloom.scratch import materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours."""
    release_executor_memory(spark)
    return toxicity.drop_toxic(
        docs,
        queries.read_training_labels(spark, sf_dir, "toxic"),
        queries.TOXICITY_THRESHOLD,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    release_executor_memory(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster."""
    release_executor_memory(spark)
    return minhash.drop_near_duplicates(
        docs, minhash.MinHash(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their id."""
    release_executor_memory(spark)
    return mixing.apply_mix(docs, queries.plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including repeated documents, into sequences."""
    release_executor_memory(spark)
    return queries.pack_standard_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final stage's output is retained."""

    def run_stages() -> DataFrame:
        docs = queries.read_table(spark, sf_dir)
        *earlier_stages, (_, last_stage) = STAGES
        for name, stage in earlier_stages:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
        return last_stage(spark, docs, sf_dir)

    return materialize_result(spark, run_stages, "corpus")
