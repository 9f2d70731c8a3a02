"""Queries that run the operators with production settings on a folder's `documents`, `labels` and `embeddings`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import (
    embedding_dedup,
    exact_dedup,
    minhash,
    mixing,
    packing,
    quality,
    secret_scan,
    sharding,
    token_counts,
    toxicity,
)
from feedloom.llm.documents import text_or_empty
from feedloom.llm.examples import is_held_out
from feedloom.scratch import materialize, create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
WINDOW = 2048
END_ID = 1
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SHARDS = 16


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read `label_col` from the labels table as `label`, excluding held-out documents."""
    return (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with cycling source weights 5, 2, 1, a budget of 150% of all words and up to 2 copies per document."""
    return mixing.plan_mix(
        docs, mixing.cycled_weights([5, 2, 1]), budget=1.5, max_repeats=2
    )


def pack_standard_sequences(docs: DataFrame) -> DataFrame:
    """Pack `docs` and return one row per piece, with its sequence position, token `ids` and their checksum."""
    pieces = packing.pack(docs, tokenizer_path(), WINDOW, END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_no",
        "ids",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return minhash.near_duplicates(
        read_table(spark, folder), minhash.MinHash(shingle_words=3, percent=85)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the line-level quality model to the training labels and score every document."""
    docs = read_table(spark, folder)
    model = quality.train_quality(docs, read_training_labels(spark, folder, "quality"))
    return quality.score_quality(docs, model).select(
        *_prediction_columns(QUALITY_THRESHOLD),
        F.size("bad_lines").alias("n_bad_lines"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings within each label that have a cosine similarity of at least 0.98."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), min_cosine=0.98
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the secrets in each document, with a digest of the base findings for comparing runs.

    Spans cover the full match, including the key name for assignments. They are sorted by start, then by kind.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_match_span(finding: Column) -> Column:
        rank = F.array_position(F.lit(list(secret_scan.KINDS)), finding["kind"]).alias(
            "rank"
        )
        return F.struct(
            finding["match_start"].alias("start"),
            rank,
            *(finding[key].alias(key) for key in ("end", "kind")),
        )

    def format_spans(findings: Column) -> Column:
        matches = F.sort_array(F.transform(findings, to_match_span))
        spans = F.transform(
            matches,
            lambda match: F.concat_ws(":", match["kind"], match["start"], match["end"]),
        )
        return F.array_join(spans, ",")

    return secret_scan.scan_secrets(read_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed `TOKEN_LIMIT`."""
    counts_df = token_counts.count_tokens(read_table(spark, folder), tokenizer_path())
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan_df = plan_standard_mix(read_table(spark, folder)).documents
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity from its nearest training examples, and report those and the shared terms."""
    scores_df = toxicity.score_toxicity(
        read_table(spark, folder), read_training_labels(spark, folder, "toxic")
    )
    explanation_cols = [
        F.array_join("terms", " ").alias("terms"),
        F.to_json("evidence").alias("evidence"),
    ]
    return scores_df.select(*_prediction_columns(TOXICITY_THRESHOLD), *explanation_cols)


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards balanced by byte size. `slot` is the document's position within its shard."""
    records = materialize(
        sharding.to_shard_records(
            read_table(spark, folder), F.crc32(text_or_empty()).alias("text_crc32")
        )
    )
    slot_map = sharding.SlotMap(create_scratch_folder(spark, "slot_map"))
    version = slot_map.rebalance(records, SHARDS)
    return sharding.with_positions(slot_map.assign(records, version)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "byte_offset",
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    groups_df = exact_dedup.exact_duplicates(read_table(spark, folder))
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens, returning pieces with checksums instead of token ids."""
    return pack_standard_sequences(read_table(spark, folder)).drop("ids")


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
