"""Orchestrate the four feed jobs as a single resumable batch run."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.concurrency import run_concurrently
from feedloom.errors import CountMismatchError
from feedloom.functions.delimited import QUOTE
from feedloom.operators import enrichment, feed_lines
from feedloom.operators.enrichment import CountedMaster
from feedloom.plans.feeds import clean_merge, publishing
from feedloom.scratch import temporary_scratch
from feedloom.sinks.catalog import overwrite_table
from feedloom.sinks.database import Database
from feedloom.sinks.files import read_parquet, write_parquet
from feedloom.sinks.tables import BATCH_ID
from feedloom.sources import files
from feedloom.storage import Location

log = logging.getLogger(__name__)

JOBS = ("clean", "curate", "enrich", "rank")

_TIMESTAMP_FORMAT = "%Y%m%d-%H%M%S-%f"


@dataclass(frozen=True)
class RunSettings:
    """`curated_folder` holds the table that all deliveries append to. Without it, the run has a table of its own."""

    partitions: int = clean_merge.DEFAULT_PARTITIONS
    slice_dates: Sequence[date] = clean_merge.DEFAULT_SLICE_DATES
    escape: str = QUOTE
    table_prefix: str = "insurance"
    curated_folder: str | None = None
    single_file: bool = False
    database: Database | None = None


class BatchRun:
    """A batch run for one delivery. Progress is tracked in the output folder, so each delivery needs its own folder."""

    def __init__(
        self,
        lines: DataFrame,
        master: DataFrame,
        output: Location,
        settings: RunSettings,
    ):
        self._lines = lines
        self._master = master
        self._output = output
        self._settings = settings
        self._curated = Location(
            output.spark, settings.curated_folder or (output / "curated").path
        )
        self._read_back: dict[str, int] = {}

    @classmethod
    def from_paths(
        cls,
        feed1: str,
        feed2: str,
        master: str,
        output: Location,
        settings: RunSettings,
    ) -> "BatchRun":
        """Create a run from text files or tables of raw lines.

        Raises `InputError` if an input is missing or lacks a required column.
        """
        spark = output.spark
        return cls(
            files.read_feeds(spark, feed1, feed2),
            files.MASTER.read(spark, master),
            output,
            settings,
        )

    def run(self, jobs: Sequence[str] = JOBS) -> DataFrame:
        """Run any unfinished `jobs` and return the `output_name` and `row_count` of each output.

        Row counts are read back from storage. Raises `CountMismatchError` if they do not reconcile.
        """
        if not jobs or set(jobs) - set(JOBS):
            raise ValueError(f"choose one or more of {', '.join(JOBS)}")
        run_timestamp = self._first_start()
        self._read_back.clear()
        if pending_jobs := [
            job for job in JOBS if job in jobs and not self._marker(job).exists()
        ]:
            log.info("running %s", ", ".join(pending_jobs))
            lines = feed_lines.with_first_line(self._lines)
            publish_jobs = [job for job in pending_jobs if job != "clean"]
            run_concurrently(
                self._output.spark,
                lambda: "clean" in pending_jobs and self._clean(lines),
                lambda: publish_jobs
                and self._stage_and_publish(lines, publish_jobs, run_timestamp),
            )
        counts = (
            self._row_count(name, df).select(
                F.lit(name).alias("output_name"), "row_count"
            )
            for name, df in self._finished_outputs(run_timestamp).items()
        )
        report = write_parquet(
            reduce(DataFrame.unionByName, counts),
            self._output / "report",
            single_file=True,
        )
        _validate_counts(dict(report.collect()))
        return report

    def _first_start(self) -> datetime:
        """Get or create the run timestamp. It is persisted so that reruns use the same timestamp and load number."""
        if markers := (self._output / "_started" / "[0-9]*").matches():
            return datetime.strptime(markers[0].name, _TIMESTAMP_FORMAT).replace(
                tzinfo=UTC
            )
        run_timestamp = enrichment.get_run_timestamp()
        (self._output / "_started" / run_timestamp.strftime(_TIMESTAMP_FORMAT)).touch()
        return run_timestamp

    def _marker(self, job: str) -> Location:
        return self._output / "_finished" / job

    def _clean(self, lines: DataFrame) -> None:
        output, settings = self._output, self._settings
        merged = clean_merge.clean_and_merge(
            lines, output, settings.partitions, settings.slice_dates, resume=True
        )
        self._read_back["merged"] = merged.report.merged_records
        self._marker("clean").touch()

    def _stage_and_publish(
        self, lines: DataFrame, jobs: Sequence[str], run_timestamp: datetime
    ) -> None:
        """Stage the feeds and run `jobs` on the stored rows, so the feeds are parsed only once, even across reruns."""
        output, settings = self._output, self._settings
        staged = enrichment.stage(
            feed_lines.parse_csv_records(lines, settings.escape), run_timestamp
        )
        if not self._marker("stage").exists():
            publishing.publish_staged(staged, output, settings.table_prefix)
            self._marker("stage").touch()
        staged = read_parquet(output / "staged", staged.schema)
        if {"enrich", "rank"} <= set(jobs):
            run_concurrently(
                output.spark,
                lambda: "curate" in jobs
                and self._publish("curate", staged, run_timestamp),
                lambda: self._enrich_and_rank(staged, run_timestamp),
            )
        else:
            run_concurrently(
                output.spark,
                *(partial(self._publish, job, staged, run_timestamp) for job in jobs),
            )

    @temporary_scratch()
    def _enrich_and_rank(self, staged: DataFrame, run_timestamp: datetime) -> None:
        """Run the enrich and rank jobs concurrently, parsing and counting the master file only once."""
        counted_master = CountedMaster.of(self._master).stored()
        # Force a sort-merge join: the rank job does not check the size of the customers table,
        # and Spark would otherwise broadcast it based on its compressed file size.
        ranking_master = CountedMaster(
            counted_master.states, counted_master.customers.hint("merge")
        )
        run_concurrently(
            self._output.spark,
            lambda: self._publish("enrich", staged, run_timestamp, counted_master),
            lambda: self._publish("rank", staged, run_timestamp, ranking_master),
        )

    def _publish(
        self,
        job: str,
        staged: DataFrame,
        run_timestamp: datetime,
        counted_master: CountedMaster | None = None,
    ) -> None:
        output = self._output
        settings = self._settings
        master = self._master
        match job:
            case "curate":
                curated = publishing.publish_complete_rows(
                    staged,
                    output,
                    settings.table_prefix,
                    settings.single_file,
                    self._curated,
                    _make_load_number(run_timestamp),
                )
                self._read_back["curated"] = curated.complete_rows
            case "enrich":
                publishing.publish_enriched(
                    staged,
                    master,
                    output / "enriched",
                    run_timestamp,
                    settings.single_file,
                    counted_master,
                )
            case "rank":
                ranked = publishing.publish_ranking(
                    enrichment.restore_column_names(staged),
                    master,
                    settings.database,
                    counted_master,
                )
                if not settings.database:
                    overwrite_table(
                        ranked, f"{settings.table_prefix}_ranking", output / "ranking"
                    )
        self._marker(job).touch()

    def _row_count(self, name: str, df: DataFrame) -> DataFrame:
        """Return an output's row count, reusing the count cached by its job, if any, to avoid another scan."""
        if name in self._read_back:
            return self._output.spark.sql(
                "SELECT CAST(? AS BIGINT) AS row_count", [self._read_back[name]]
            )
        return df.agg(F.count("*").alias("row_count"))

    def _finished_outputs(self, run_timestamp: datetime) -> dict[str, DataFrame]:
        spark = self._output.spark
        database = self._settings.database
        slice_formats = {
            clean_merge.slice_name(day): "text" for day in self._settings.slice_dates
        }
        formats_by_job = {
            "clean": {"rejects": "parquet", "merged": "text", **slice_formats},
            "curate": {"staged": "parquet", "curated": "parquet"},
            "enrich": {"enriched": "parquet"},
            "rank": {"ranking": "parquet"},
        }

        def read_output(name: str, file_format: str) -> DataFrame:
            if name == "ranking" and database:
                return database.read(spark, publishing.RANKING_TABLE)
            folder = (
                self._curated / f"{BATCH_ID}={_make_load_number(run_timestamp)}"
                if name == "curated"
                else self._output / name
            )
            # A placeholder schema is enough for counting, and an empty output may have no files to infer one from.
            return spark.read.load(folder.path, file_format, "value string")

        finished_jobs = (job for job in JOBS if self._marker(job).exists())
        return {
            name: read_output(name, file_format)
            for job in finished_jobs
            for name, file_format in formats_by_job[job].items()
        }


def _make_load_number(run_timestamp: datetime) -> int:
    return round(run_timestamp.timestamp() * 1000)


def _validate_counts(counts: dict[str, int]) -> None:
    """Check that rejects + merged equals staged, since every data line is staged and either rejected or merged."""
    log.info("outputs: %s", counts)
    if {"merged", "staged"} <= counts.keys() and counts["rejects"] + counts[
        "merged"
    ] != counts["staged"]:
        raise CountMismatchError(
            f"rejected and merged lines don't add up to the staged rows: {counts}"
        )
