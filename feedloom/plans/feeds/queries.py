"""The feed jobs on a folder of input tables. Outputs go to a new folder under `spark.checkpoint.dir`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.concurrency import run_concurrently
from feedloom.operators import enrichment, feed_lines
from feedloom.operators.feed_lines import FILE_KEY
from feedloom.operators.joins import join_lookup
from feedloom.operators.sizing import estimate_input_bytes, materialize_if_needed
from feedloom.plans.feeds import audits, clean_merge, headers, publishing, views
from feedloom.plans.feeds.batch_run import BatchRun, RunSettings
from feedloom.plans.feeds.gated_load import QualityGatedLoad
from feedloom.plans.feeds.incremental import IncrementalLoad
from feedloom.schemas import FEED_COLUMNS
from feedloom.scratch import materialize, create_scratch_folder
from feedloom.sources.tables import Tables

_INPUT_BYTES_PER_PARTITION = 64 * 1024 * 1024


def feed_clean_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge both feeds, write all outputs and return the distinct records."""
    lines = Tables(spark, data_dir).feed_lines()
    output = create_scratch_folder(spark, "clean_merge") / "output"
    return clean_merge.clean_and_merge(
        lines, output, _choose_partition_count(lines)
    ).records


def feed_curation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and curate both feeds and return the curated table."""
    records = feed_lines.parse_csv_records(Tables(spark, data_dir).feed_lines())
    output = create_scratch_folder(spark, "curation")
    return publishing.publish_curated(
        enrichment.stage(records, enrichment.get_run_timestamp()), output, output.name
    ).table


def feed_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both feeds to states and customers and return the written rows."""
    tables = Tables(spark, data_dir)
    run_timestamp = enrichment.get_run_timestamp()
    staged = materialize_if_needed(
        enrichment.stage(
            feed_lines.parse_csv_records(tables.feed_lines()), run_timestamp
        )
    )
    return publishing.publish_enriched(
        staged,
        tables.master_lines(),
        create_scratch_folder(spark, "enriched"),
        run_timestamp,
    )


def profession_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the state and profession groups of both feeds within each protocol."""
    tables = Tables(spark, data_dir)
    return publishing.publish_ranking(
        feed_lines.parse_csv_records(tables.feed_lines()), tables.master_lines()
    )


def insurance_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four feed jobs and return the row count of each output."""
    tables = Tables(spark, data_dir)
    output = create_scratch_folder(spark, "batch_run")
    input_paths = (
        tables.location(name).path
        for name in ("insurance_feed1", "insurance_feed2", "master_lines")
    )
    settings = RunSettings(
        _choose_partition_count(tables.feed_lines()), table_prefix=output.name
    )
    return BatchRun.from_paths(*input_paths, output, settings).run()


def feed_incremental_load(
    spark: SparkSession, data_dir: str, first_run_date: str = "2019-10-04"
) -> DataFrame:
    """Simulate failure recovery: load the early files, stage the rest without committing, restart, then rerun."""
    lines = Tables(spark, data_dir).feed_lines()
    output = create_scratch_folder(spark, "incremental_load")
    deliveries = lines.groupBy(*FILE_KEY).agg(
        F.min_by("delivered_at", "line_id").cast("date").alias("delivery_date")
    )
    early_files = materialize(
        deliveries.filter(F.col("delivery_date") < first_run_date).select(*FILE_KEY),
        "early_files",
    )
    interrupted_loader = IncrementalLoad(output, output.name)
    interrupted_loader.load(join_lookup(lines, early_files, FILE_KEY, "left_semi"))
    interrupted_loader.store_records(lines)
    restarted_loader = IncrementalLoad(output, output.name)
    restarted_loader.load(lines)
    restarted_loader.load(lines)
    return restarted_loader.report()


def feed_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append files that pass the quality checks to the loaded records, quarantine the rest, and report per file."""
    tables = Tables(spark, data_dir)
    output = create_scratch_folder(spark, "gated_load")
    loader = QualityGatedLoad(output, tables.records(), output.name)
    loader.load(tables.feed_lines())
    return loader.report()


def enriched_sql_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the derived and joined records as SQL views and build the market report from them."""
    tables = Tables(spark, data_dir)
    views.register_views(tables.feed_lines(), tables.master_lines())
    return views.build_market_report(spark)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines rejected during cleaning and return them with their rejection reasons."""
    data_lines = feed_lines.data_lines(Tables(spark, data_dir).feed_lines())
    return clean_merge.quarantine(
        feed_lines.rejected_lines(data_lines),
        create_scratch_folder(spark, "feed_rejects"),
    )


def feed_cleaning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by cleaning outcome."""
    return audits.compute_cleaning_metrics(Tables(spark, data_dir).feed_lines())


def feed_merge_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts before and after the merge, and count the duplicates."""
    tables = Tables(spark, data_dir)
    feed1, feed2 = run_concurrently(
        spark,
        *(partial(feed_lines.plain_records, tables.lines_of_feed(n)) for n in (1, 2))
    )
    return clean_merge.reconcile_merge_counts(feed1, feed2, feed1.unionByName(feed2))


def feed_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that were delivered more than once."""
    return audits.duplicate_records(_load_plain_records(spark, data_dir))


def feed_file_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and fraction of each file's records that were new at delivery time."""
    return audits.count_new_records_per_file(_load_plain_records(spark, data_dir))


def feed_date_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one text partition per business date and return statistics for each."""
    return clean_merge.write_date_slices(
        _load_plain_records(spark, data_dir),
        create_scratch_folder(spark, "slices") / "output",
    )


def feed_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all files as quoted CSV, flagging malformed lines instead of failing."""
    records = feed_lines.parse_csv_records(Tables(spark, data_dir).feed_lines())
    return records.select("feed", "line_id", *FEED_COLUMNS, "malformed")


def feed_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IDs and dates that cannot be cast to their declared type."""
    return audits.find_cast_failures(_load_plain_records(spark, data_dir))


def feed_reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the lines that were rejected because a quoted field contains a comma."""
    return audits.recover_rejects(
        feed_lines.data_lines(Tables(spark, data_dir).feed_lines())
    )


def feed_delimiter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the lines that were rejected because they use a delimiter other than a comma."""
    return audits.recover_wrong_delimiter(
        feed_lines.data_lines(Tables(spark, data_dir).feed_lines())
    )


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the declared schema."""
    return headers.check_headers(Tables(spark, data_dir).feed_lines())


def feed_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map files of any layout to the declared schema by column name."""
    return headers.load_by_column_name(Tables(spark, data_dir).feed_lines())


def feed_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five data lines of every file."""
    return audits.preview_files(
        feed_lines.data_lines(Tables(spark, data_dir).feed_lines())
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct records found in only one feed and in both, per business date."""
    return audits.reconcile_feeds(_load_plain_records(spark, data_dir))


def feed_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer networks between the two default slice dates."""
    records = feed_lines.parse_csv_records(Tables(spark, data_dir).feed_lines())
    return audits.diff_business_days(records, *clean_merge.DEFAULT_SLICE_DATES)


def feed_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving records by feed and delivery date."""
    return audits.summarize_late_arrivals(
        feed_lines.parse_csv_records(Tables(spark, data_dir).feed_lines())
    )


def _load_plain_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_lines.plain_records(Tables(spark, data_dir).feed_lines())


def _choose_partition_count(lines: DataFrame) -> int:
    return max(
        clean_merge.DEFAULT_PARTITIONS,
        estimate_input_bytes(lines) // _INPUT_BYTES_PER_PARTITION,
    )
