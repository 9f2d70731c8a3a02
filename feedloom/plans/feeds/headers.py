"""Detect schema drift in file headers and load files by column name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.casts import apply_schema
from feedloom.functions.delimited import QUOTE, get_field_values, split_csv, split_plain
from feedloom.functions.text import is_blank, lower_ascii, trim_white_space
from feedloom.operators import feed_lines
from feedloom.operators.feed_lines import FILE_KEY, FIELD_COUNT
from feedloom.operators.joins import join_lookup
from feedloom.operators.projection import with_computed_once
from feedloom.schemas import FEED_COLUMNS, FEED_RECORD


def check_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header status (`ok`, `reordered`, `changed` or `no_header`) and data line count."""
    files = (
        feed_lines.with_first_line(lines)
        .groupBy(*FILE_KEY, "first_line")
        .agg(F.count_if(feed_lines.is_data_line()).alias("data_lines"))
        .withColumn("names", _parse_header_names())
    )
    header_columns = F.col("names")
    declared_columns = F.lit(list(FEED_COLUMNS))
    status = (
        F.when(header_columns == declared_columns, "ok")
        .when(
            F.sort_array(header_columns) == F.sort_array(declared_columns), "reordered"
        )
        .when(~F.arrays_overlap(header_columns, declared_columns), "no_header")
        .otherwise("changed")
    )
    return files.select(
        *FILE_KEY,
        status.alias("status"),
        F.array_join(F.array_except(declared_columns, header_columns), ",").alias(
            "missing_columns"
        ),
        F.size(
            F.filter(
                header_columns, lambda name: ~F.array_contains(declared_columns, name)
            )
        ).alias("unknown_columns"),
        "data_lines",
    )


def load_by_column_name(lines: DataFrame, escape: str = QUOTE) -> DataFrame:
    """Parse CSV records, resolving columns by name from each file's header.

    If the first line contains no declared column name, it is treated as data and the file is read in schema order.
    """
    headers = feed_lines.first_lines(lines).withColumn("names", _parse_header_names())
    has_header = F.arrays_overlap("names", F.lit(list(FEED_COLUMNS)))
    header_positions = F.array(
        *((F.array_position("names", name) - 1).cast("int") for name in FEED_COLUMNS)
    )
    layouts = headers.select(
        *FILE_KEY,
        F.when(has_header, F.col("first_line")).alias("header"),
        F.when(has_header, header_positions)
        .otherwise(F.lit(list(range(FIELD_COUNT))))
        .alias("positions"),
    )
    line = F.col("raw_line")
    data_lines = join_lookup(lines, layouts, FILE_KEY).filter(
        ~is_blank(line) & ~line.eqNullSafe(F.col("header"))
    )
    parsed = with_computed_once(data_lines, "fields", split_csv(line, escape))
    values = get_field_values(
        F.col("fields"), (F.get("positions", index) for index in range(FIELD_COUNT))
    )
    return parsed.select("feed", "line_id", *apply_schema(values, FEED_RECORD))


def _parse_header_names() -> Column:
    return F.transform(split_plain(lower_ascii(F.col("first_line"))), trim_white_space)
