"""Load the files that pass data quality checks and quarantine the rest with their failure reasons."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.concurrency import run_concurrently
from feedloom.functions.delimited import QUOTE
from feedloom.operators import feed_lines
from feedloom.operators.feed_lines import FILE_KEY
from feedloom.operators.joins import join_lookup
from feedloom.plans.feeds.headers import check_headers
from feedloom.plans.feeds.incremental import FILE_SCHEMA, FileLedger, Run
from feedloom.schemas import FEED_RECORD
from feedloom.scratch import materialize
from feedloom.sinks.files import write_parquet
from feedloom.sinks.tables import BatchTable
from feedloom.storage import Location

# Low-cardinality columns, where an unseen value suggests shifted columns or a file from another source.
CATEGORICAL_COLUMNS = ("statecode", "sourcename", "marketcoverage", "dentalonlyplan")

_VALIDATION_RESULT_SCHEMA = f"{FILE_SCHEMA}, records bigint, malformed_records bigint, unseen_records bigint, failed_checks string"


@dataclass(frozen=True)
class Limits:
    """Maximum allowed fractions, per file, of malformed records and of records with an unseen value."""

    malformed: Fraction = Fraction(1, 10)
    unseen: Fraction = Fraction(1, 10)


class QualityGatedLoad:
    """Maintain a records table seeded from `trusted`, a quarantine table and per-file validation results.

    A value counts as seen only if it appears in `trusted`, so each file is validated independently of the others.
    Once the output exists, `trusted` is not read again.
    """

    def __init__(
        self,
        output: Location,
        trusted: DataFrame,
        table: str | None = None,
        limits: Limits = Limits(),
        escape: str = QUOTE,
    ):
        self.records = BatchTable(
            output / "records", f"{FILE_SCHEMA}, {FEED_RECORD.toDDL()}", name=table
        )
        self.quarantine = BatchTable(
            output / "held",
            f"{FILE_SCHEMA}, line_id bigint, raw_line string, reason string",
        )
        self._seen_values = output / "seen_values"
        if not self._seen_values.is_complete():
            self._start_from(trusted)
        self._ledger = FileLedger(
            output / "verdicts",
            _VALIDATION_RESULT_SCHEMA,
            self.records,
            self.quarantine,
        )
        self._limits = limits
        self._escape = escape

    def load_paths(self, *paths: str) -> Run:
        """Validate and load the new files under `paths`, one path per feed."""
        return self.load(self._ledger.read_new_files(*paths))

    def load(self, lines: DataFrame) -> Run:
        """Validate unprocessed files and load those that pass, excluding their malformed records."""
        run, new_lines = self._ledger.begin(lines)
        new_lines = feed_lines.with_first_line(new_lines)
        parsed = feed_lines.parse_csv_records(
            new_lines.withColumn("line", F.col("raw_line")), self._escape
        )
        records = self._with_unseen(
            materialize(parsed.withColumnRenamed("line", "raw_line"), "parsed")
        )
        validation_results = materialize(
            self._verdicts(check_headers(new_lines), records), "verdicts"
        )
        checked_records = join_lookup(
            records, validation_results.select(*FILE_KEY, "failed_checks"), FILE_KEY
        )
        failed_checks = F.col("failed_checks")
        checked_records = checked_records.withColumn(
            "reason",
            F.when(failed_checks != "", failed_checks).when(
                F.col("malformed"), "malformed_record"
            ),
        )
        run_concurrently(
            lines.sparkSession,
            lambda: self.records.stage(
                checked_records.filter(F.col("reason").isNull()), run.number
            ),
            lambda: self.quarantine.stage(
                checked_records.filter(F.col("reason").isNotNull()), run.number
            ),
        )
        self._ledger.commit(validation_results, run.number)
        return run

    def report(self) -> DataFrame:
        """Return each file's validation result with its row counts in the records and quarantine tables."""
        report = self._ledger.entries.read()
        for count_column, table in (
            ("loaded_records", self.records),
            ("held_records", self.quarantine),
        ):
            report = report.join(
                table.read().groupBy(*FILE_KEY).agg(F.count("*").alias(count_column)),
                list(FILE_KEY),
                "left",
            )
        return report.na.fill(0)

    def _start_from(self, trusted: DataFrame) -> None:
        null_file_key = {
            "feed": F.lit(None).cast("int"),
            "file_name": F.lit(None).cast("string"),
        }
        seed_records = self.records.write(trusted.withColumns(null_file_key), 0)
        write_parquet(
            seed_records.unpivot(
                [], list(CATEGORICAL_COLUMNS), "column_name", "value"
            ).distinct(),
            self._seen_values,
        )

    def _with_unseen(self, records: DataFrame) -> DataFrame:
        seen_values = records.sparkSession.read.schema(
            "column_name string, value string"
        ).parquet(self._seen_values.path)
        has_unseen_value = F.lit(False)
        for name in CATEGORICAL_COLUMNS:
            lookup = (
                seen_values.filter(F.col("column_name") == name)
                .select(F.col("value").alias(name))
                .distinct()
            )
            records = join_lookup(
                records, lookup.withColumn(f"seen_{name}", F.lit(True)), [name], "left"
            )
            has_unseen_value |= F.isnotnull(name) & F.isnull(f"seen_{name}")
        return records.withColumn("unseen", has_unseen_value)

    def _verdicts(self, headers: DataFrame, records: DataFrame) -> DataFrame:
        def flag_if_exceeded(check_name: str, threshold: Fraction) -> Column:
            return F.when(
                F.col(f"{check_name}_records") * threshold.denominator
                > F.col("records") * threshold.numerator,
                check_name,
            )

        counts = records.groupBy(*FILE_KEY).agg(
            F.count("*").alias("records"),
            F.count_if("malformed").alias("malformed_records"),
            F.count_if("unseen").alias("unseen_records"),
        )
        failed_checks = F.concat_ws(
            ",",
            F.when(F.col("status") != "ok", "header"),
            flag_if_exceeded("malformed", self._limits.malformed),
            flag_if_exceeded("unseen", self._limits.unseen),
        )
        file_metrics = (
            headers.select(*FILE_KEY, "status")
            .join(counts, list(FILE_KEY), "left")
            .na.fill(0)
        )
        return file_metrics.withColumn("failed_checks", failed_checks)
