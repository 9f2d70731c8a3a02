"""Incrementally load each delivered file into the typed table exactly once."""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.delimited import QUOTE
from feedloom.operators import feed_lines
from feedloom.operators.feed_lines import FILE_KEY
from feedloom.operators.joins import join_lookup
from feedloom.schemas import FEED_COLUMNS, FEED_RECORD
from feedloom.scratch import materialize
from feedloom.sinks.tables import BATCH_ID, BatchTable
from feedloom.sources.files import read_new_feeds
from feedloom.storage import Location

FILE_SCHEMA = "feed int, file_name string"


class Run(NamedTuple):
    """A run's 1-based number and the new files it discovered."""

    number: int
    files: DataFrame
    file_count: int


class FileLedger:
    """Commit log of the files that previous runs have loaded into `tables`.

    A run stages its rows, commits its files to the ledger, and only then publishes the rows to the tables. If it
    fails before the commit, the next run reuses its number and overwrites the staged rows. If it fails after, the
    next run finishes publishing. Batch and streaming readers therefore see each file's rows exactly once.
    """

    def __init__(self, location: Location, schema: str, *tables: BatchTable):
        self.entries = BatchTable(location, schema)
        self._tables = tables
        self._publish(self.entries.next_batch() - 1)

    def read_new_files(self, *paths: str) -> DataFrame:
        """Read lines from `paths`, one path per feed, without opening text files already in the ledger."""
        return read_new_feeds(
            self.entries.read(before=self.entries.next_batch()), *paths
        )

    def begin(self, lines: DataFrame) -> tuple[Run, DataFrame]:
        """Start the next run and return it with the lines from unprocessed files."""
        run_number = self.entries.next_batch()
        unprocessed_files = (
            lines.select(*FILE_KEY)
            .distinct()
            .join(self.entries.read(before=run_number), list(FILE_KEY), "left_anti")
        )
        new_files = materialize(unprocessed_files, "new_files")
        file_count, min_file_name, max_file_name = new_files.agg(
            F.count("*"), F.min("file_name"), F.max("file_name")
        ).first()
        # For table inputs, this filter is pushed down to the scan, unlike the join. Dated file names make it selective.
        candidate_lines = lines.filter(
            F.col("file_name").between(F.lit(min_file_name), F.lit(max_file_name))
        )
        return Run(run_number, new_files, file_count), join_lookup(
            candidate_lines, new_files, FILE_KEY, "left_semi"
        )

    def commit(self, entries: DataFrame, run_number: int) -> None:
        self.entries.write(entries, run_number)
        self._publish(run_number)

    def _publish(self, run_number: int) -> None:
        for table in self._tables:
            table.publish(run_number)


class IncrementalLoad:
    """Maintain a table of typed records and a ledger of the files loaded into it."""

    def __init__(self, output: Location, table: str | None = None, escape: str = QUOTE):
        self._records = BatchTable(
            output / "records", f"{FILE_SCHEMA}, {FEED_RECORD.toDDL()}", name=table
        )
        self._ledger = FileLedger(output / "loaded_files", FILE_SCHEMA, self._records)
        self._escape = escape

    def load_paths(self, *paths: str) -> Run:
        """Load the new files under `paths`, one path per feed."""
        return self.load(self._ledger.read_new_files(*paths))

    def load(self, lines: DataFrame) -> Run:
        """Load the files that are not yet in the ledger."""
        run = self.store_records(lines)
        self._ledger.commit(run.files, run.number)
        return run

    def store_records(self, lines: DataFrame) -> Run:
        """Stage the new records, the first phase of `load`. They are invisible to readers until committed."""
        run, new_lines = self._ledger.begin(lines)
        self._records.stage(
            feed_lines.parse_csv_records(new_lines, self._escape), run.number
        )
        return run

    def records(self) -> DataFrame:
        """Return the records from all completed runs."""
        return self._records.read()

    def report(self) -> DataFrame:
        """Return each loaded file's run number and its total and complete record counts in the table."""
        is_complete = reduce(and_, map(F.isnotnull, FEED_COLUMNS))
        grouped_by_file = self.records().groupBy(*FILE_KEY)
        counts = grouped_by_file.agg(
            F.count("*").alias("records"),
            F.count_if(is_complete).alias("complete_records"),
        )
        loaded_files = self._ledger.entries.read_with_batch_id().select(
            *FILE_KEY, F.col(BATCH_ID).cast("int").alias("run_no")
        )
        return loaded_files.join(counts, list(FILE_KEY), "left").na.fill(0)
