"""The three jobs that publish CSV records: curation, enrichment and ranking."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from feedloom.concurrency import run_concurrently
from feedloom.functions.networks import register_sql_functions
from feedloom.operators import enrichment, master_lines, ranking
from feedloom.sinks.catalog import overwrite_table, register_view
from feedloom.sinks.database import Database
from feedloom.sinks.files import write_json, write_parquet, write_tilde_csv
from feedloom.sinks.tables import BatchTable
from feedloom.storage import Location

log = logging.getLogger(__name__)

# SQL users and the downstream database depend on these names.
FEED_VIEW = "insureview"
CUSTOMER_VIEW = "custview"
STATE_VIEW = "statesview"
CLEAN_NAME_UDF = "remspecialcharudf"
RANKING_TABLE = "insureaggregated"


@dataclass(frozen=True)
class CurationResult:
    """The curated table, including all batches, and the number of complete rows this run added."""

    table: DataFrame
    complete_rows: int


def publish_curated(
    staged: DataFrame,
    output: Location,
    table_prefix: str = "insurance",
    single_file: bool = False,
) -> CurationResult:
    """Write the staging table and publish its complete rows.

    Each output reads from the previous one, so the feeds are parsed once and the names are cleaned once.
    """
    return publish_complete_rows(
        publish_staged(staged, output, table_prefix), output, table_prefix, single_file
    )


def publish_staged(staged: DataFrame, output: Location, table_prefix: str) -> DataFrame:
    """Overwrite the `<prefix>_staged` table and return it."""
    return overwrite_table(staged, f"{table_prefix}_staged", output / "staged")


def publish_complete_rows(
    staged: DataFrame,
    output: Location,
    table_prefix: str,
    single_file: bool = False,
    table_folder: Location | None = None,
    batch_id: int | None = None,
) -> CurationResult:
    """Write the complete staged rows to the curated table, and overwrite `curated_json` and `curated_csv` with them.

    The external table `<prefix>_curated` is stored in `table_folder`, or under `output` by default. The rows are
    appended as a new batch unless `batch_id` specifies a batch to rerun.
    """
    curated = enrichment.curate(staged)
    table = BatchTable(
        table_folder or output / "curated",
        curated.schema,
        name=f"{table_prefix}_curated",
    )
    written_batch = table.write(
        curated, table.next_batch() if batch_id is None else batch_id
    )
    complete_row_count, *_ = run_concurrently(
        staged.sparkSession,
        written_batch.count,
        lambda: write_json(written_batch, output / "curated_json", single_file),
        lambda: write_tilde_csv(written_batch, output / "curated_csv", single_file),
    )
    log.info("curated %d complete rows", complete_row_count)
    return CurationResult(table.read(), complete_row_count)


def register_views(staged: DataFrame, master: DataFrame) -> None:
    """Register the staged feed, customer and state views and the SQL cleaning functions, replacing existing ones."""
    register_view(staged, FEED_VIEW)
    register_view(master_lines.customers(master).drop("line_id"), CUSTOMER_VIEW)
    register_view(master_lines.states(master).drop("line_id"), STATE_VIEW)
    register_sql_functions(staged.sparkSession, clean_name=CLEAN_NAME_UDF)


def publish_enriched(
    staged: DataFrame,
    master: DataFrame,
    target: Location,
    run_timestamp: datetime,
    single_file: bool = False,
    counted_master: enrichment.CountedMaster | None = None,
) -> DataFrame:
    """Join the staged rows to states and customers, overwrite the Parquet `target`, and return the written rows.

    Pass `counted_master` to reuse precomputed counts of the master lines.
    """
    register_views(staged, master)
    enriched = enrichment.enrich(
        staged, counted_master or enrichment.CountedMaster.of(master), run_timestamp
    )
    return write_parquet(enriched, target, single_file=single_file)


def publish_ranking(
    records: DataFrame,
    master: DataFrame,
    database: Database | None = None,
    counted_master: enrichment.CountedMaster | None = None,
) -> DataFrame:
    """Rank the state and profession groups within each protocol, and overwrite the table in `database` if given.

    Pass `counted_master` to reuse precomputed counts of the master lines.
    """
    summary = ranking.summarize(
        records, counted_master or enrichment.CountedMaster.of(master)
    )
    ranked = ranking.rank(summary).select(*ranking.RANKING_COLUMNS)
    if database:
        database.overwrite(ranked, RANKING_TABLE)
    return ranked
