"""Tests for the query plan properties that jobs need to scale on a large cluster."""

import re
import time

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import feed_lines
from feedloom.operators.joins import HOT_KEY_SETTING, join_lookup
from feedloom.operators.ordering import with_row_number
from feedloom.operators.sizing import SMALL_TABLE_SETTING, estimate_input_bytes
from feedloom.plans.chat import queries as chat
from feedloom.plans.feeds import queries as feeds
from feedloom.plans.records import queries as records
from feedloom.sinks.files import write_parquet
from feedloom.sources.files import read_feeds
from feedloom.sources.tables import Tables
from tests.helpers import rows_of, write_lines


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(as_if_large):
    """Yield a DataFrame with a third of its rows on one key. AQE is disabled to preserve shuffle partitions."""
    as_if_large.conf.set("spark.sql.adaptive.enabled", False)
    yield as_if_large.range(30_000, numPartitions=32).withColumn(
        "key", F.col("id") * (F.col("id") % 3)
    )
    as_if_large.conf.unset("spark.sql.adaptive.enabled")


def _largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


def test_hot_join_key_is_distributed_across_tasks(skewed):
    lookup_df = skewed.sparkSession.range(60_000).toDF("key")
    assert _largest_task_share(skewed.join(lookup_df, "key")) > 1 / 3
    assert _largest_task_share(join_lookup(skewed, lookup_df, ["key"])) < 1 / 5


@pytest.mark.parametrize("customers", [300_000, 900_000])
def test_lookup_from_small_files_is_broadcast_or_salted_with_default_thresholds(
    spark, plan_of, output, customers
):
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, 1000)
    lookup_df = write_parquet(
        session.range(customers).selectExpr(
            "string(id) AS key", "'Pilot' AS profession"
        ),
        output,
    )
    df = session.range(30_000).selectExpr("string(id * (id % 3)) AS key")
    plan = plan_of(join_lookup(df, lookup_df, ["key"]))
    assert estimate_input_bytes(lookup_df) < 7_000_000
    assert ("BroadcastHashJoin [key" if customers < 500_000 else "_salt") in plan


def test_hundreds_of_hot_keys_are_all_salted(spark):
    session = spark.newSession()
    for setting, value in {
        SMALL_TABLE_SETTING: 0,
        HOT_KEY_SETTING: 50,
        "spark.sql.shuffle.partitions": 100,
    }.items():
        session.conf.set(setting, value)
    df = session.range(30_000, numPartitions=8).withColumn("key", F.col("id") % 300)
    joined_df = join_lookup(df, session.range(300).toDF("key"), ["key"])
    session.conf.set("spark.sql.adaptive.enabled", False)
    joined_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        len(joined_pdf) == 30_000
        and joined_pdf.groupby("key")["task"].nunique().min() > 1
    )


def test_headers_are_found_without_sorting(spark, sample_dir, plan_of):
    plan = plan_of(
        feed_lines.first_lines(Tables(spark, sample_dir).feed_lines()), "formatted"
    )
    assert "Sort" not in plan and "PushedFilters: [In(line_id" in plan


def test_text_file_headers_are_found_in_one_scan_without_sorting(
    spark, tmp_path, plan_of
):
    headers_df = feed_lines.first_lines(
        read_feeds(spark, write_lines(tmp_path / "a.csv", "z", "a"))
    )
    plan = plan_of(headers_df)
    assert "Sort" not in plan and plan.count("FileScan") == 1
    assert rows_of(headers_df, "feed", "first_line") == [(1, "z")]


def test_row_numbering_distributes_large_group_across_tasks(skewed):
    assert _largest_task_share(with_row_number(skewed, ["key"], ["id"])) < 1 / 5


def test_group_splitting_is_planned_quickly_with_many_shuffle_partitions(
    spark, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 20_000)
    start_time = time.monotonic()
    numbered_df = with_row_number(
        session.range(100_000).withColumn("key", F.col("id") % 2), ["key"], ["id"]
    )
    assert "_stretch" in plan_of(numbered_df)
    assert time.monotonic() - start_time < 60


def test_lookup_is_broadcast_only_below_size_threshold(spark, plan_of):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, 100_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(100_000)
    # Repeated text compresses well on disk but occupies its full size in memory.
    lookup_df = df.withColumn("text", F.repeat(F.lit("x"), 1000))
    assert "BroadcastHashJoin" in plan_of(
        join_lookup(df, lookup_df.where("id < 10"), ["id"])
    )
    assert "BroadcastHashJoin" not in plan_of(
        join_lookup(df, lookup_df.where("id < 1000"), ["id"])
    )


def test_csv_parsing_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, plan_of
):
    """The JVM does not JIT-compile methods over 8000 bytes, which would make parsing several times slower."""
    parsed_df = feed_lines.parse_csv(Tables(spark, sample_dir).feed_lines())
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", plan_of(parsed_df, "codegen")),
            )
        )
        < 8000
    )


@pytest.mark.parametrize(
    "query", [feeds.feed_csv_load, feeds.profession_ranking_job, chat.keyword_topk]
)
def test_core_queries_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, plan_of, query
):
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", plan_of(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query", [records.network_name_cleaning, chat.chat_message_tokens]
)
def test_row_level_transformations_do_not_shuffle(spark, sample_dir, plan_of, query):
    assert "Exchange" not in plan_of(query(spark, sample_dir))


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(records.issuer_state_share(spark, sample_dir), "formatted")
    assert "ReadSchema: struct<issuerid:int,statecode:string,custnum:string>" in plan
    assert "IsNotNull(custnum)" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(feeds.feed_file_preview(spark, sample_dir))
    )
