import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedloom.llm import duckdb_sql, queries
from feedloom.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    frequent_digests,
)
from tests.helpers import make_df, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, fetch_sql_rows

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "same"),
    (3, "same"),
    (None, "same"),
    (2, "Same"),
    (4, "on " * 900_000),
    (5, "on " * 900_001),
]


def test_sample_duplicate_groups_match_duckdb(spark, sample_dir):
    result_df = queries.exact_duplicate_documents(spark, sample_dir)
    assert rows_of(result_df) == fetch_sql_rows(
        sample_dir, duckdb_sql.EXACT_DUPLICATE_GROUPS
    )


@pytest.mark.parametrize("counters", [1, 100])
def test_keeps_one_row_per_text_regardless_of_sketch_size(either_session, counters):
    docs = documents(either_session, ROWS)
    assert rows_of(
        exact_duplicates(docs, counters), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 3, 3, False),
        (1, 3, 3, False),
        (2, 2, 1, True),
        (3, 3, 3, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (9001, 9002, 2, False),
        (9002, 9002, 2, True),
        (9003, 9003, 1, True),
        (9004, 9004, 2, False),
        (9004, 9004, 2, True),
        (9005, 9005, 1, True),
        (9005, 9005, 1, True),
    ]
    deduped_df = drop_exact_duplicates(docs, counters)
    assert deduped_df.dtypes == docs.dtypes
    dropped_rows = Counter(ROWS) - Counter(rows_of(deduped_df, "doc_id", "text"))
    assert dropped_rows == Counter(
        [(None, "same"), (1, "same"), (9001, None), (9004, "a repeated row")]
    )


def test_frequent_digests_finds_all_heavy_hitters_across_partitions(spark):
    digests = [bytes([i]) for i in range(4) for _ in range(260)] + [
        b"rare%d" % n for n in range(1500)
    ]
    random.Random(1).shuffle(digests)
    frequent_df = frequent_digests(
        make_df(spark, zip(digests), "digest binary").repartition(7), counters=9
    )
    assert {bytes([i]) for i in range(4)} <= {
        digest for (digest,) in frequent_df.collect()
    }
    assert frequent_df.count() <= 9


def test_hot_key_duplicates_are_spread_across_partitions(spark):
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    docs = spark.range(30_000, numPartitions=8).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    hot_pdf = (
        exact_duplicates(docs)
        .withColumn("task", F.spark_partition_id())
        .where("group_size > 1")
        .toPandas()
    )
    assert (
        len(hot_pdf) == 10_000
        and hot_pdf["heavy_hitter"].all()
        and set(hot_pdf["keep_id"]) == {29_997}
    )
    assert hot_pdf["task"].value_counts(normalize=True).max() <= 0.5


def test_empty_table(spark):
    assert (
        exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )
