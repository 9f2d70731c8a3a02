"""The record jobs on a folder of input tables. Outputs go to a new folder under `spark.checkpoint.dir`."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.networks import register_sql_functions
from feedloom.operators.enrichment import CountedMaster
from feedloom.operators.feed_lines import parse_csv_records
from feedloom.plans.records import (
    coverage,
    demographics,
    issuers,
    maintenance,
    networks,
    quality,
)
from feedloom.schemas import FEED_COLUMNS
from feedloom.scratch import create_scratch_folder
from feedloom.sinks import files
from feedloom.sources.tables import Tables


def network_name_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both cleaning rules to every network name and register them as SQL functions."""
    register_sql_functions(spark)
    return networks.clean_network_names(Tables(spark, data_dir).records())


def protocol_monthly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count HTTP, HTTPS and no-protocol records by month and source, using SQL on a temp view."""
    networks.register_protocol_view(Tables(spark, data_dir).records())
    return networks.count_protocols_per_month(spark)


def network_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each issuer's networks with their most frequent spelling, state count and latest URL."""
    return networks.build_network_directory(Tables(spark, data_dir).records())


def network_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings of network names that remain after cleaning."""
    return networks.find_near_matches(Tables(spark, data_dir).records())


def records_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column."""
    return quality.profile_columns(Tables(spark, data_dir).records())


def records_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's distribution drift between the loaded records and the feeds yet to be loaded."""
    tables = Tables(spark, data_dir)
    return quality.compute_value_drift(
        tables.records(), parse_csv_records(tables.feed_lines())
    )


def records_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per source and combination of null columns."""
    return quality.count_null_patterns(Tables(spark, data_dir).records())


def records_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls per customer and issuer, and list the columns that were filled."""
    return quality.forward_fill(Tables(spark, data_dir).records())


def records_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that the enrichment joins would drop."""
    tables = Tables(spark, data_dir)
    return quality.find_unmatched_records(tables.records(), tables.master_lines())


def records_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records as JSON Lines and read them back."""
    df = Tables(spark, data_dir).records().drop("loaded_at")
    folder = create_scratch_folder(spark, "json_export")
    files.write_json(df, folder)
    return files.read_json(folder, df.schema)


def records_tilde_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records as `~`-delimited files and read them back."""
    df = Tables(spark, data_dir).records().drop("loaded_at")
    folder = create_scratch_folder(spark, "csv_export")
    files.write_tilde_csv(df, folder)
    return files.read_tilde_csv(folder, df.schema)


def records_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only new feed records to a table of the loaded records and return the inserted rows."""
    tables = Tables(spark, data_dir)
    table = _create_records_table(tables)
    table.append_new(parse_csv_records(tables.feed_lines()))
    return (
        table.read()
        .filter(F.col("feed").isNotNull())
        .select("feed", "line_id", *FEED_COLUMNS)
    )


def records_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate a table of the loaded records from the feeds and report row count changes per month."""
    tables = Tables(spark, data_dir)
    return _create_records_table(tables).restate(parse_csv_records(tables.feed_lines()))


def records_dedup_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the loaded records as a deduplicated catalog table and return it."""
    folder = create_scratch_folder(spark, "deduplicated")
    return maintenance.rewrite_deduplicated(
        Tables(spark, data_dir).records(), folder, folder.name
    )


def coverage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coverage table from the loaded records, upsert the feed records and return the table."""
    tables = Tables(spark, data_dir)
    table = coverage.CoverageTable(create_scratch_folder(spark, "coverage"))
    table.rebuild(tables.records())
    return table.merge(parse_csv_records(tables.feed_lines()))


def coverage_version_retention(
    spark: SparkSession, data_dir: str, keep: int = 3
) -> DataFrame:
    """Create a coverage table version per delivery day, then retain and describe only the latest `keep` versions."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_folder(spark, "coverage_versions")
    table = coverage.CoverageTable(folder / "coverage")
    day_col = F.col("delivered_at").cast("date").cast("string")
    days = dict(
        enumerate(
            sorted(
                day
                for (day,) in tables.feed_lines().select(day_col).distinct().collect()
            ),
            start=1,
        )
    )
    incoming = files.write_parquet(
        parse_csv_records(tables.feed_lines()).withColumn("day", day_col),
        folder / "feeds",
        ["day"],
    )
    table.rebuild(tables.records())
    for day_batch in batched(days.values(), coverage.DELIVERIES_PER_MERGE):
        table.merge(*(incoming.filter(F.col("day") == day) for day in day_batch))
        table.expire(keep)
    return coverage.describe_versions(table, days)


def coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the records into each customer's network coverage periods."""
    return coverage.build_coverage_periods(Tables(spark, data_dir).records())


def issuer_monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each issuer's new, retained and returning customers by month."""
    return coverage.compute_monthly_retention(Tables(spark, data_dir).records())


def ranking_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ranking of the loaded records, then refresh it incrementally from the feeds."""
    tables = Tables(spark, data_dir)
    ranking = demographics.IncrementalRanking(create_scratch_folder(spark, "ranking"))
    master = CountedMaster.of(tables.master_lines())
    ranking.refresh(tables.records(), master)
    return ranking.refresh(parse_csv_records(tables.feed_lines()), master)


def age_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records, customers and average age by state, protocol and profession, with subtotals."""
    tables = Tables(spark, data_dir)
    return demographics.compute_age_subtotals(tables.records(), tables.master_lines())


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age quartiles per state and protocol as a summary that is robust to outliers."""
    tables = Tables(spark, data_dir)
    return demographics.compute_age_quartiles(tables.records(), tables.master_lines())


def issuer_state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five largest issuers in each state."""
    tables = Tables(spark, data_dir)
    return issuers.top_issuers_per_state(tables.records(), tables.master_lines())


def approx_state_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and networks per state and month."""
    return issuers.estimate_state_reach(Tables(spark, data_dir).records())


def issuer_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related issuers into families."""
    return issuers.find_issuer_families(Tables(spark, data_dir).records())


def _create_records_table(tables: Tables) -> maintenance.RecordsTable:
    folder = create_scratch_folder(tables.spark, "records")
    table = maintenance.RecordsTable(folder, folder.name)
    table.append(tables.records())
    return table
