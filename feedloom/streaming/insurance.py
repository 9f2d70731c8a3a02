"""Streaming versions of the insurance jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.concurrency import run_concurrently
from feedloom.operators import feed_lines, ranking
from feedloom.operators.enrichment import CountedMaster
from feedloom.sinks.tables import COMPACTION_INTERVAL, BatchTable, SnapshotTable
from feedloom.sources.files import with_line_id
from feedloom.storage import Location
from feedloom.streaming.deduplication import SeenKeyStore
from feedloom.streaming.job import StreamJob

_REJECTS_SCHEMA = "feed int, line_id bigint, file_name string, raw_line string, field_count int, reason string"


class FeedCleanMerge(StreamJob):
    """Appends deduplicated raw feed records to a table and quarantines rejected lines.

    All lines of a file must arrive in the same batch, as they do with `sources.streams.read_feed_stream`.
    """

    def __init__(
        self,
        output: Location,
        table: str | None = None,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(output)
        date_bucket = F.coalesce(F.col("businessdate").cast("string"), F.lit("undated"))
        self._seen = SeenKeyStore(
            output / "seen", "digest binary", date_bucket, fold_every
        )
        self._records = BatchTable(
            output / "records", "raw_line string, businessdate date", name=table
        )
        self.quarantine = BatchTable(output / "rejects", _REJECTS_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = feed_lines.data_lines(
            batch_df if "line_id" in batch_df.columns else with_line_id(batch_df)
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._append_new(feed_lines.accepted_lines(lines_df), batch_id),
            lambda: self.quarantine.write(
                feed_lines.rejected_lines(lines_df), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self._records.read()

    def _append_new(self, accepted_df: DataFrame, batch_id: int) -> None:
        digest = F.unhex(F.sha2("raw_line", 256)).alias("digest")
        records_df = accepted_df.select(
            "raw_line", feed_lines.plain_business_date(), digest
        )
        self._records.write(self._seen.first_deliveries(records_df, batch_id), batch_id)


class ProfessionLeaders(StreamJob):
    """Maintains the top `count` state and profession groups per protocol as insurance records arrive."""

    def __init__(
        self,
        output: Location,
        master: DataFrame,
        count: int = 10,
        table: str | None = None,
    ):
        super().__init__(output)
        self._totals = SnapshotTable(output / "totals", ranking.SUMMARY_SCHEMA)
        self._leaders = SnapshotTable(
            output / "leaders",
            ranking.leaders(self._totals.read(), count).schema,
            table,
        )
        self._master = CountedMaster.of(master).stored()
        self._count = count

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = ranking.merge_summaries(
            ranking.summarize(batch_df, self._master), self._totals.read()
        )
        self._leaders.replace(
            ranking.leaders(self._totals.replace(totals_df, batch_id), self._count),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._leaders.read()
