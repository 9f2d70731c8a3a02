"""Clean, merge and deduplicate the feeds as plain comma-delimited records."""

import codecs
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.concurrency import run_concurrently
from feedloom.errors import CountMismatchError
from feedloom.functions.delimited import get_plain_field
from feedloom.functions.text import empty_to_null
from feedloom.operators import feed_lines
from feedloom.operators.projection import with_computed_once
from feedloom.schemas import FEED_COLUMNS
from feedloom.scratch import create_scratch_folder, temporary_scratch
from feedloom.sinks.files import (
    read_parquet,
    write_split_by_key,
    write_parquet,
    write_text,
)
from feedloom.storage import Location

log = logging.getLogger(__name__)

DEFAULT_PARTITIONS = 8
DEFAULT_SLICE_DATES = (date(2019, 10, 1), date(2019, 10, 2))

# Every task holds one open file per slice, so limit the number of slices written in one pass.
_SLICES_PER_PASS = 8


@dataclass(frozen=True)
class MergeReport:
    """Row counts from a clean-and-merge run. The dictionaries are keyed by feed number."""

    lines_read: dict[int, int]
    lines_removed: dict[int, int]
    merged_records: int
    duplicates: int


@dataclass(frozen=True)
class MergeResult:
    records: DataFrame
    report: MergeReport


def slice_name(business_date: date) -> str:
    return f"slice_{business_date:%Y%m%d}"


def clean_and_merge(
    lines: DataFrame,
    output: Location,
    partitions: int = DEFAULT_PARTITIONS,
    slice_dates: Sequence[date] = DEFAULT_SLICE_DATES,
    resume: bool = False,
) -> MergeResult:
    """Clean, merge and deduplicate the feeds, and return the distinct records cast to the declared schema.

    Writes `rejects`, `merged` (text, including duplicates), `distinct` (in `partitions` files) and one text slice
    per date under `output`. `output` must not exist unless `resume` is set, which writes the outputs missing from
    an interrupted run on the same input. The input is scanned once, and the line text is shuffled once.
    """
    if output.exists() and not resume:
        raise FileExistsError(f"{output.path} exists")
    spark = lines.sparkSession

    def make_write_task(
        name: str, writer: Callable[[DataFrame, Location], object], rows: DataFrame
    ) -> Callable[[], object]:
        return lambda: (resume and (output / name).is_complete()) or writer(
            rows, output / name
        )

    with temporary_scratch():
        scratch_folder = create_scratch_folder(spark, "classified")
        classified = _write_classified_lines(_classify(lines), scratch_folder)
        isolated_session_df = read_parquet(
            Location(_session_with_partitions(spark, partitions), scratch_folder.path),
            classified.schema,
        )
        copy_counts = count_copies_per_feed(isolated_session_df.filter("is_record"))
        feed_counts, *_ = run_concurrently(
            spark,
            classified.groupBy("feed")
            .agg(F.count("*"), F.count_if("is_record"))
            .collect,
            make_write_task(
                "rejects",
                quarantine,
                feed_lines.rejected_lines(
                    classified.filter("is_data AND NOT is_record")
                ),
            ),
            make_write_task(
                "merged",
                _overwrite_text,
                classified.filter("is_record").select("raw_line"),
            ),
            make_write_task("distinct", write_parquet, copy_counts),
        )
    deduplicated = read_parquet(output / "distinct", copy_counts.schema)
    distinct_lines = deduplicated.select("raw_line")
    totals, written_count, _ = run_concurrently(
        spark,
        _compute_merge_totals(deduplicated).first,
        spark.read.text((output / "merged").path).count,
        lambda: _write_missing_slices(distinct_lines, output, slice_dates),
    )
    report = MergeReport(
        lines_read={1: 0, 2: 0}
        | {feed: line_count for feed, line_count, _ in feed_counts},
        lines_removed={1: 0, 2: 0}
        | {
            feed: line_count - valid_count
            for feed, line_count, valid_count in feed_counts
        },
        merged_records=written_count,
        duplicates=totals.duplicate_records,
    )
    log.info("cleaned and merged: %s", report)
    if {written_count, totals.merged_records} != {
        expected_count := sum(valid_count for *_, valid_count in feed_counts)
    }:
        raise CountMismatchError(
            f"of {expected_count} records, {written_count} were merged and {totals.merged_records} counted"
        )
    return MergeResult(feed_lines.cast_plain_records(distinct_lines), report)


def quarantine(rejects: DataFrame, target: Location) -> DataFrame:
    """Write rejected lines to Parquet, partitioned by feed and reason, and return the written rows."""
    return write_parquet(rejects, target, partition_by=["feed", "reason"])


def count_copies_per_feed(records: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct `raw_line`, in total and per feed."""
    return records.groupBy("raw_line").agg(
        F.count("*").alias("copies"),
        F.count_if(F.col("feed") == 1).alias("feed1_copies"),
        F.count_if(F.col("feed") == 2).alias("feed2_copies"),
    )


def reconcile_merge_counts(
    feed1: DataFrame, feed2: DataFrame, merged: DataFrame
) -> DataFrame:
    """Return one row comparing the `merged` row count with independent per-feed counts, plus the duplicate count."""
    feed1_count, feed2_count = (
        feed.agg(F.count("*")).scalar() for feed in (feed1, feed2)
    )
    totals = _compute_merge_totals(count_copies_per_feed(merged)).withColumns(
        {"feed1_records": feed1_count, "feed2_records": feed2_count}
    )
    counts_match = (
        F.col("merged_records") == F.col("feed1_records") + F.col("feed2_records")
    ).alias("counts_match")
    count_columns = ("feed1_records", "feed2_records", "merged_records")
    return totals.select(
        *count_columns, counts_match, "distinct_records", "duplicate_records"
    )


def write_date_slices(records: DataFrame, output: Location) -> DataFrame:
    """Write the distinct records as text, partitioned by business date, and return statistics per partition."""
    distinct_lines = records.select("raw_line").distinct()
    write_text(
        distinct_lines.select("raw_line", feed_lines.plain_business_date()),
        output,
        partition_by=["businessdate"],
    )
    customer_id = empty_to_null(
        get_plain_field(F.col("raw_line"), FEED_COLUMNS.index("custnum"))
    )
    # Spark's reader skips a byte order mark (BOM) at the start of a file. Count those from file size minus line bytes.
    files = F.collect_set(F.struct("_metadata.file_name", "_metadata.file_size"))
    total_file_bytes = F.aggregate(
        files, F.lit(0).cast("bigint"), lambda total, file: total + file["file_size"]
    )
    skipped_bom_count = (
        total_file_bytes - F.sum(F.octet_length("raw_line") + 1)
    ) / len(codecs.BOM_UTF8)
    grouped_by_date = read_date_slices(output).groupBy("businessdate")
    return grouped_by_date.agg(
        F.count("*").alias("records"),
        F.count_distinct(customer_id).alias("customers"),
        (F.sum(F.length("raw_line")) + skipped_bom_count.cast("bigint")).alias(
            "characters"
        ),
    )


def read_date_slices(source: Location) -> DataFrame:
    """Read `raw_line` and `businessdate` from the date slices. Filtering on the date prunes partitions.

    Like any Spark text read, this skips a byte order mark at the very start of a file.
    """
    if (source / "businessdate=*").count_matches():
        return source.spark.read.schema("raw_line string, businessdate date").text(
            source.path
        )
    return (
        source.spark.read.text(source.path)
        .toDF("raw_line")
        .withColumn("businessdate", F.lit(None).cast("date"))
    )


def _overwrite_text(rows: DataFrame, target: Location) -> None:
    write_text(rows, target, mode="overwrite")


def _classify(lines: DataFrame) -> DataFrame:
    classified = feed_lines.with_first_line(lines).withColumn(
        "is_data", feed_lines.is_data_line()
    )
    is_record = F.coalesce(
        F.col("is_data") & feed_lines.reject_reason().isNull(), F.lit(False)
    ).alias("is_record")
    return classified.select(
        "feed", "line_id", "file_name", "raw_line", "is_data", is_record
    )


def _write_classified_lines(classified: DataFrame, folder: Location) -> DataFrame:
    """Write the lines partitioned by `is_record`, so that rejects can be read without scanning valid records."""
    write_split_by_key(
        classified,
        "is_record",
        {flag: folder / f"is_record={flag}" for flag in ("true", "false")},
    )
    return read_parquet(folder, classified.schema)


def _write_missing_slices(
    lines: DataFrame, output: Location, slice_dates: Sequence[date]
) -> None:
    lines_with_date = with_computed_once(
        lines, "businessdate", feed_lines.plain_business_date()
    )
    missing_dates = [
        day for day in slice_dates if not (output / slice_name(day)).is_complete()
    ]
    for date_batch in batched(missing_dates, _SLICES_PER_PASS):
        targets = {day.isoformat(): output / slice_name(day) for day in date_batch}
        write_split_by_key(
            lines_with_date.filter(F.col("businessdate").isin(*date_batch)),
            "businessdate",
            targets,
            "text",
        )


def _session_with_partitions(spark: SparkSession, partitions: int) -> SparkSession:
    """Create a session with a fixed shuffle partition count, avoiding the second shuffle `repartition` would add."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def _compute_merge_totals(copy_counts: DataFrame) -> DataFrame:
    merged_count = F.coalesce(F.sum("copies"), F.lit(0))
    return copy_counts.agg(
        merged_count.alias("merged_records"),
        F.count("*").alias("distinct_records"),
        (merged_count - F.count("*")).alias("duplicate_records"),
    )
