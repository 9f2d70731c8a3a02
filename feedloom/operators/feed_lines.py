"""Parse the raw lines of feed files into records.

Lines have the columns `feed`, `line_id`, `file_name`, `delivered_at` and `raw_line`. Any line equal to its file's
first line is a header, regardless of position; all other non-blank lines are data lines. Data lines are parsed in
one of two ways:

* as *plain records*, by splitting on every comma and rejecting lines without exactly ten fields;
* as *CSV records*, by applying quoting rules. No line is rejected; missing or unparseable values become null.
"""

from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.casts import apply_schema, to_day
from feedloom.functions.delimited import (
    QUOTE,
    field_count,
    get_field_values,
    get_plain_field,
    split_csv,
    split_plain,
)
from feedloom.functions.text import is_blank
from feedloom.operators.joins import join_lookup
from feedloom.operators.projection import supports_filter_pushdown, with_computed_once
from feedloom.schemas import FEED_COLUMNS, FEED_RECORD

FILE_KEY = ("feed", "file_name")
FIELD_COUNT = len(FEED_COLUMNS)
TYPED_COLUMNS = ("issuerid", "issuerid2", "businessdate")

# Sort key for delivery order: the most recently delivered record sorts last.
DELIVERY_ORDER = ("delivered_at", "feed", "line_id")

# Feeds whose plain records must have at least one of the two issuer ids.
FEEDS_WITH_KEY_RULE = (2,)

_BOTH_KEYS_BLANK = r"^\s*+,\s*+,"
_MAX_LISTED_FILES = 5000


def first_lines(lines: DataFrame) -> DataFrame:
    """Return one row per file with its `first_line`, without sorting the lines.

    For tables, the first line ids (unique within a feed) are found without scanning the text column. Unless there are
    too many files, they are pushed down as a filter so that little else is read. Text files take a single pass.
    """
    if not supports_filter_pushdown(lines):
        # Adding collect_set makes Spark use hash-based instead of sort-based aggregation for the text column.
        feed = F.get(F.collect_set("feed"), 0).alias("of_feed")
        by_file = lines.groupBy(*FILE_KEY).agg(
            feed, F.min_by("raw_line", "line_id").alias("first_line")
        )
        return by_file.select(F.col("of_feed").alias("feed"), "file_name", "first_line")
    first_ids = (
        lines.groupBy(*FILE_KEY)
        .agg(F.min("line_id").alias("line_id"))
        .select("feed", "line_id")
    )
    id_rows = first_ids.take(_MAX_LISTED_FILES + 1)
    if len(id_rows) > _MAX_LISTED_FILES:
        headers = join_lookup(lines, first_ids, ["feed", "line_id"], "left_semi")
    else:
        by_feed = groupby(sorted(id_rows), key=attrgetter("feed"))
        exprs = (
            f"feed = {feed} AND line_id IN ({','.join(str(row.line_id) for row in ids)})"
            for feed, ids in by_feed
        )
        headers = lines.filter(" OR ".join(exprs) or "false")
    return headers.select(*FILE_KEY, F.col("raw_line").alias("first_line"))


def with_first_line(lines: DataFrame) -> DataFrame:
    """Add each file's `first_line` to its lines if the column is missing, without repartitioning by file."""
    return (
        lines
        if "first_line" in lines.columns
        else join_lookup(lines, first_lines(lines), FILE_KEY)
    )


def is_header_line() -> Column:
    return F.col("raw_line") == F.col("first_line")


def is_data_line() -> Column:
    return ~is_header_line() & ~is_blank(F.col("raw_line"))


def data_lines(lines: DataFrame) -> DataFrame:
    return with_first_line(lines).filter(is_data_line()).drop("first_line")


def reject_reason() -> Column:
    """Return the reason a data line is not a valid plain record, or null if it is valid."""
    line = F.col("raw_line")
    reasons = F.array(F.lit("too_few_fields"), F.lit(None), F.lit("too_many_fields"))
    field_count_reason = F.get(
        reasons, F.signum(field_count(line) - FIELD_COUNT).cast("int") + 1
    )
    has_blank_keys = F.col("feed").isin(*FEEDS_WITH_KEY_RULE) & line.rlike(
        _BOTH_KEYS_BLANK
    )
    return F.coalesce(field_count_reason, F.when(has_blank_keys, "blank_keys"))


def accepted_lines(df: DataFrame) -> DataFrame:
    """Return the data lines that are valid plain records."""
    return df.filter(reject_reason().isNull())


def rejected_lines(df: DataFrame) -> DataFrame:
    """Return the invalid data lines with their source, field count and reject reason."""
    with_reason = df.withColumns(
        {"field_count": field_count(F.col("raw_line")), "reason": reject_reason()}
    )
    return with_reason.filter(F.col("reason").isNotNull()).select(
        "feed", "line_id", "file_name", "raw_line", "field_count", "reason"
    )


def plain_records(lines: DataFrame) -> DataFrame:
    """Return the lines from all feeds that are valid plain records, including duplicates."""
    return accepted_lines(data_lines(lines))


def plain_business_date() -> Column:
    """Extract `businessdate` from a plain record without splitting the whole line."""
    return to_day(
        get_plain_field(F.col("raw_line"), FEED_COLUMNS.index("businessdate"))
    ).alias("businessdate")


def cast_plain_records(records: DataFrame) -> DataFrame:
    """Cast plain records to the feed schema. Unparseable ids and dates become null; strings are unchanged."""
    split_df = with_computed_once(records, "fields", split_plain(F.col("raw_line")))
    return split_df.select(
        *apply_schema(
            (F.get("fields", position) for position in range(FIELD_COUNT)), FEED_RECORD
        )
    )


def parse_csv(df: DataFrame, escape: str = QUOTE) -> DataFrame:
    """Replace `raw_line` with the feed columns and `malformed`, which flags an invalid field count, id or date."""
    split_df = with_computed_once(df, "fields", split_csv(F.col("raw_line"), escape))
    values = dict(
        zip(
            FEED_COLUMNS,
            get_field_values(F.col("fields"), range(FIELD_COUNT)),
            strict=True,
        )
    )
    malformed = F.size("fields") != FIELD_COUNT
    for name in TYPED_COLUMNS:
        malformed |= F.col(name).isNull() & values[name].isNotNull()
    typed_df = split_df.select("*", *apply_schema(values.values(), FEED_RECORD))
    return typed_df.withColumn("malformed", malformed).drop("raw_line", "fields")


def parse_csv_records(lines: DataFrame, escape: str = QUOTE) -> DataFrame:
    """Parse the data lines from all feeds as CSV records, keeping their source columns."""
    return parse_csv(data_lines(lines), escape)
