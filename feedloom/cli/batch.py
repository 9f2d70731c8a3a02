"""CLI commands for batch jobs."""

import inspect
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date
from fractions import Fraction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedloom.errors import InputError
from feedloom.functions.delimited import QUOTE
from feedloom.operators import chat_lines, feed_lines
from feedloom.plans.chat import keyword_job, views
from feedloom.plans.chat import queries as chat_queries
from feedloom.plans.feeds import queries as feed_queries
from feedloom.plans.feeds.batch_run import JOBS, BatchRun, RunSettings
from feedloom.plans.feeds.gated_load import QualityGatedLoad, Limits
from feedloom.plans.feeds.incremental import IncrementalLoad
from feedloom.plans.learning import intents
from feedloom.plans.learning import queries as learning_queries
from feedloom.plans.master import queries as master_queries
from feedloom.plans.master.customer_table import CustomerTable
from feedloom.plans.master.enriched_records import EnrichedRecords
from feedloom.plans.records import queries as record_queries
from feedloom.plans.records.coverage import CoverageTable
from feedloom.plans.records.maintenance import RecordsTable
from feedloom.schemas import CHAT_INTENT, CHAT_LINE, FEED_RECORD, LOADED_RECORD
from feedloom.scratch import temporary_scratch
from feedloom.sinks.database import Database
from feedloom.sinks.files import write_json, write_parquet, write_tilde_csv
from feedloom.sources import files
from feedloom.storage import Location
from feedloom.streaming import queries as streaming_queries

LINES_INPUT_HELP = "text files (a file, folder or pattern) or a Parquet table of lines"

_QUERY_MODULES = (
    feed_queries,
    master_queries,
    record_queries,
    chat_queries,
    learning_queries,
    streaming_queries,
)
_WRITERS = {"parquet": write_parquet, "json": write_json, "csv": write_tilde_csv}


def run_feeds(spark: SparkSession, options: Namespace) -> None:
    """Clean, curate, enrich and rank one delivery of both feeds. Rerunning resumes an interrupted run."""
    settings = RunSettings(
        partitions=options.partitions,
        slice_dates=options.slice_dates,
        escape=options.escape,
        table_prefix=options.table_prefix,
        curated_folder=options.curated,
        single_file=options.single_file,
        database=_load_database_config(options.database) if options.database else None,
    )
    output = Location(spark, options.output)
    with temporary_scratch():
        BatchRun.from_paths(
            options.feed1, options.feed2, options.master, output, settings
        ).run(options.jobs).show()


def _run_feeds_options(parser: ArgumentParser) -> None:
    _add_feed_args(parser)
    parser.add_argument(
        "--master", required=True, help=f"customers and states: {LINES_INPUT_HELP}"
    )
    parser.add_argument(
        "--jobs", nargs="+", choices=JOBS, default=JOBS, help="default: all"
    )
    parser.add_argument(
        "--partitions",
        type=int,
        default=RunSettings.partitions,
        help="of the distinct records",
    )
    parser.add_argument(
        "--slice-dates",
        nargs="+",
        type=date.fromisoformat,
        default=RunSettings.slice_dates,
    )
    parser.add_argument(
        "--table-prefix", default=RunSettings.table_prefix, help="of the catalog tables"
    )
    parser.add_argument(
        "--curated",
        help="folder of the table that all deliveries append to; default: in --output",
    )
    parser.add_argument(
        "--single-file",
        action="store_true",
        help="one file per export; for small deliveries only",
    )
    parser.add_argument(
        "--database",
        type=Path,
        help="TOML file with the JDBC url and properties for the ranking",
    )


def load_feeds(spark: SparkSession, options: Namespace) -> None:
    """Incrementally append new feed files to the typed table."""
    loader = IncrementalLoad(
        Location(spark, options.output), options.table, options.escape
    )
    with temporary_scratch():
        run = loader.load_paths(options.feed1, options.feed2)
    print(f"run {run.number} loaded {run.file_count} new files")


def _load_feeds_options(parser: ArgumentParser) -> None:
    _add_feed_args(parser)
    parser.add_argument("--table", help="catalog name for the typed table")


def gate_feeds(spark: SparkSession, options: Namespace) -> None:
    """Append new feed files that meet the quality thresholds to a records table, and quarantine the rest."""
    trusted_df = files.read_table(spark, options.trusted, FEED_RECORD)
    thresholds = Limits(options.malformed, options.unseen)
    loader = QualityGatedLoad(
        Location(spark, options.output),
        trusted_df,
        options.table,
        thresholds,
        options.escape,
    )
    with temporary_scratch():
        run = loader.load_paths(options.feed1, options.feed2)
        loader.report().join(run.files, list(feed_lines.FILE_KEY), "left_semi").groupBy(
            "failed_checks"
        ).count().show()


def _gate_feeds_options(parser: ArgumentParser) -> None:
    _load_feeds_options(parser)
    parser.add_argument(
        "--trusted",
        required=True,
        help="Parquet table of the records that the table starts with",
    )
    parser.add_argument(
        "--malformed",
        type=Fraction,
        default=Limits.malformed,
        help="largest share of such records",
    )
    parser.add_argument(
        "--unseen",
        type=Fraction,
        default=Limits.unseen,
        help="largest share with an unseen value",
    )


def merge_master(spark: SparkSession, options: Namespace) -> None:
    """Idempotently merge one master data load into the customer table or the enriched records."""
    lines = files.MASTER.read(spark, options.master)
    output = Location(spark, options.output)
    with temporary_scratch():
        if options.records:
            EnrichedRecords(output).start(
                files.read_table(spark, options.records, LOADED_RECORD), lines
            )
            EnrichedRecords(output).refresh(lines)
        else:
            CustomerTable(output, options.customers).merge(lines)


def _merge_master_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--master", required=True, help=f"customers and states: {LINES_INPUT_HELP}"
    )
    parser.add_argument(
        "--output", required=True, help="folder of the table to keep current"
    )
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--customers",
        metavar="TABLE",
        help="keep one row per customer, under this catalog name",
    )
    target_group.add_argument(
        "--records",
        help="keep this Parquet table of records enriched; only the first load reads it",
    )


def expire_versions(spark: SparkSession, options: Namespace) -> None:
    """Expire all but the latest versions of the coverage table, and print the directories that are no longer needed."""
    for expired in CoverageTable(Location(spark, options.output)).expire(options.keep):
        print(expired.folder.path)


def _expire_versions_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        help="folder that `apply-delivery coverage` writes to",
    )
    parser.add_argument(
        "--keep",
        type=int,
        default=3,
        help="how many versions stay readable; at least 1",
    )


def apply_delivery(spark: SparkSession, options: Namespace) -> None:
    """Idempotently apply one delivery of both feeds to a persistent table."""
    lines = files.read_feeds(spark, options.feed1, options.feed2)
    output = Location(spark, options.output)
    with temporary_scratch():
        records = feed_lines.parse_csv_records(lines, options.escape)
        match options.change:
            case "append-new":
                RecordsTable(output, options.table).append_new(records)
            case "restate":
                RecordsTable(output, options.table).restate(records).filter(
                    "rows_inserted > 0"
                ).show()
            case "coverage":
                CoverageTable(output, options.table).merge(records).groupBy(
                    "outcome"
                ).count().show()


def _apply_delivery_options(parser: ArgumentParser) -> None:
    change_help = "add the records it lacks, replace the delivered issuer days, or merge into the current coverage"
    parser.add_argument(
        "change", choices=("append-new", "restate", "coverage"), help=change_help
    )
    _add_feed_args(parser)
    parser.add_argument("--table", required=True, help="catalog name for the table")


def count_keywords(spark: SparkSession, options: Namespace) -> None:
    """Extract customer keywords from a chat backlog, appending them to a table and their counts to JSON."""
    lines = files.CHAT.read(spark, options.chats)
    stopwords = files.STOPWORDS.read(spark, options.stopwords)
    outputs = keyword_job.KeywordOutputs(Location(spark, options.output), options.table)
    with temporary_scratch():
        counts = keyword_job.process_backlog(lines, stopwords, outputs)
    counts.orderBy(*chat_lines.most_frequent_first()).show(options.show)


def _count_keywords_options(parser: ArgumentParser) -> None:
    parser.add_argument("--chats", required=True, help=LINES_INPUT_HELP)
    parser.add_argument(
        "--stopwords",
        required=True,
        help="a text file or Parquet table with one word per line",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the keywords and their counts"
    )
    parser.add_argument("--table", help="catalog name for the keyword table")
    parser.add_argument(
        "--show",
        type=int,
        default=30,
        help="how many of the most recurring keywords to print",
    )


def query_chats(spark: SparkSession, options: Namespace) -> None:
    """Register chats and stopwords as SQL views, and print the keyword counts or the result of a SQL statement."""
    views.register_views(
        files.CHAT.read(spark, options.chats),
        files.STOPWORDS.read(spark, options.stopwords),
    )
    if options.sql:
        spark.sql(options.sql).show(options.show)
    else:
        counts = views.count_keywords(spark, [options.removal_form])
        counts.orderBy(*chat_lines.most_frequent_first()).show(options.show)


def _query_chats_options(parser: ArgumentParser) -> None:
    parser.add_argument("--chats", required=True, help=LINES_INPUT_HELP)
    parser.add_argument(
        "--stopwords",
        required=True,
        help="a text file or Parquet table with one word per line",
    )
    parser.add_argument("--show", type=int, default=30, help="how many rows to print")
    query_group = parser.add_mutually_exclusive_group()
    query_group.add_argument(
        "--removal-form",
        choices=views.REMOVAL_METHODS,
        default=views.REMOVAL_METHODS[0],
    )
    query_group.add_argument("--sql", help=f"a statement over {', '.join(views.VIEWS)}")


def compact_counts(spark: SparkSession, options: Namespace) -> None:
    """Fold the JSON counts of `stream-chats interval-counts` into a table of daily totals."""
    keyword_job.compact_interval_counts(
        Location(spark, options.counts), Location(spark, options.output), options.days
    )


def _compact_counts_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--counts", required=True, help="the folder `counts` in the stream's output"
    )
    parser.add_argument("--output", required=True, help="folder of the daily totals")
    parser.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="the days to replace; default: all",
    )


def train_intents(spark: SparkSession, options: Namespace) -> None:
    """Learn the intents of customer messages from their labels, and save the model for `stream-chats intents`."""
    messages = chat_lines.customer_messages(
        files.read_table(spark, options.chats, CHAT_LINE)
    )
    labelled_df = intents.with_labels(
        messages, files.read_table(spark, options.labels, CHAT_INTENT)
    )
    intents.IntentModel.train(labelled_df, options.features).save(
        Location(spark, options.model)
    )


def _train_intents_options(parser: ArgumentParser) -> None:
    parser.add_argument("--chats", required=True, help="Parquet table of chat lines")
    parser.add_argument(
        "--labels", required=True, help="Parquet table of line_id and intent"
    )
    parser.add_argument("--model", required=True, help="folder for the model")
    parser.add_argument(
        "--features",
        type=int,
        default=intents.NUM_FEATURES,
        help="hash slots for words and word pairs",
    )


def run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a job or report by name on a directory of input tables, and print or write its result."""
    with temporary_scratch():
        result_df = discover_queries()[options.name](spark, options.tables)
        if options.output:
            _WRITERS[options.format](
                result_df,
                Location(spark, options.output),
                single_file=options.single_file,
            )
        else:
            result_df.show(options.show, truncate=60)


def _run_query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--tables", required=True, help="folder that holds each input as <name>.parquet"
    )
    parser.add_argument("--output", help="folder to replace with the result")
    parser.add_argument("--format", choices=_WRITERS, default="parquet")
    parser.add_argument(
        "--single-file", action="store_true", help="for small results only"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=30,
        help="how many rows to print if there is no --output",
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all `queries` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _add_feed_args(parser: ArgumentParser) -> None:
    parser.add_argument("--feed1", required=True, help=LINES_INPUT_HELP)
    parser.add_argument("--feed2", required=True, help=LINES_INPUT_HELP)
    parser.add_argument(
        "--output", required=True, help="folder for the outputs and the progress"
    )
    parser.add_argument(
        "--escape",
        default=QUOTE,
        help="the character that protects a quote inside quotes",
    )


def _load_database_config(config_path: Path) -> Database:
    """Load JDBC settings from a TOML file, since command-line credentials are visible to all users on the host."""
    properties = {
        key: str(value) for key, value in tomllib.loads(config_path.read_text()).items()
    }
    if "url" not in properties:
        raise InputError(f"{config_path} names no url")
    return Database(properties.pop("url"), properties)


COMMANDS = {
    "run-feeds": (_run_feeds_options, run_feeds),
    "load-feeds": (_load_feeds_options, load_feeds),
    "gate-feeds": (_gate_feeds_options, gate_feeds),
    "apply-delivery": (_apply_delivery_options, apply_delivery),
    "expire-versions": (_expire_versions_options, expire_versions),
    "merge-master": (_merge_master_options, merge_master),
    "query-chats": (_query_chats_options, query_chats),
    "count-keywords": (_count_keywords_options, count_keywords),
    "compact-counts": (_compact_counts_options, compact_counts),
    "train-intents": (_train_intents_options, train_intents),
    "query": (_run_query_options, run_query),
}
