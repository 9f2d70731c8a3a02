"""The master file jobs on a folder of input tables. Outputs go to a new folder under `spark.checkpoint.dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.ordering import running_sum, with_running_aggregates
from feedloom.plans.master import customers, keys, splitting
from feedloom.plans.master.customer_table import CustomerTable
from feedloom.plans.master.enriched_records import EnrichedRecords
from feedloom.scratch import materialize, create_scratch_folder
from feedloom.sources.tables import Tables


def master_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master file partitioned into customers, states and rejects, and return all three partitions."""
    lines = Tables(spark, data_dir).master_lines()
    return splitting.split_by_field_count(
        lines, create_scratch_folder(spark, "master_split")
    ).all_lines


def master_csv_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the master file's CSV rows by whether their third column is null, and flag misclassified rows."""
    return splitting.split_by_null_column(Tables(spark, data_dir).master_lines())


def master_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the master file."""
    tables = Tables(spark, data_dir)
    return keys.find_duplicate_keys(tables.master_lines(), tables.records())


def master_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest master keys for the records' unmatched state codes and customer numbers."""
    tables = Tables(spark, data_dir)
    return keys.suggest_key_corrections(tables.master_lines(), tables.records())


def customer_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the master file into an empty customer table in two batches, split at the `line_id` midpoint."""
    lines = Tables(spark, data_dir).master_lines()
    min_line_id, max_line_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    midpoint = 0 if min_line_id is None else (min_line_id + max_line_id) // 2
    table = CustomerTable(create_scratch_folder(spark, "customers"))
    table.merge(lines.filter(F.col("line_id") <= midpoint))
    return table.merge(lines.filter(F.col("line_id") > midpoint))


def enrichment_master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the records from the first 80% of the master file, refresh from the rest, and return their outcomes."""
    tables = Tables(spark, data_dir)
    store = EnrichedRecords(create_scratch_folder(spark, "enriched_records"))
    lines = tables.master_lines().withColumn("file", F.lit(0))
    lines = materialize(
        with_running_aggregates(
            lines, ["file"], ["line_id"], lines_before=running_sum(F.lit(1))
        )
    )
    in_initial_load = F.col("lines_before") < lines.count() * 4 // 5
    store.start(tables.records(), lines.filter(in_initial_load))
    store.refresh(lines.filter(~in_initial_load))
    return store.outcomes()


def lapsed_customers(
    spark: SparkSession, data_dir: str, cutoff: date = date(2019, 7, 1)
) -> DataFrame:
    """Find the customers without a recent insurance record."""
    tables = Tables(spark, data_dir)
    return customers.find_lapsed_customers(
        tables.master_lines(), tables.records(), cutoff
    )


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each customer's master data, insurance records and chat activity."""
    tables = Tables(spark, data_dir)
    return customers.build_customer_overview(
        tables.master_lines(), tables.records(), tables.chat_lines()
    )
