"""Data quality and reconciliation reports for feed deliveries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.casts import apply_schema, to_type
from feedloom.functions.delimited import (
    QUOTE,
    field_count,
    get_field_values,
    get_plain_field,
    split_csv,
)
from feedloom.functions.text import is_blank
from feedloom.operators import feed_lines
from feedloom.operators.feed_lines import (
    DELIVERY_ORDER,
    FILE_KEY,
    TYPED_COLUMNS,
    FIELD_COUNT,
)
from feedloom.operators.ordering import top_per_group
from feedloom.operators.projection import with_computed_once
from feedloom.plans.feeds.clean_merge import count_copies_per_feed
from feedloom.schemas import FEED_COLUMNS, FEED_RECORD


def compute_cleaning_metrics(lines: DataFrame) -> DataFrame:
    """Count the header, blank, rejected, blank-key and retained lines in each file."""
    line_class = (
        F.when(feed_lines.is_header_line(), "header")
        .when(is_blank(F.col("raw_line")), "blank")
        .otherwise(F.coalesce(feed_lines.reject_reason(), F.lit("kept")))
    )
    classified = with_computed_once(
        feed_lines.with_first_line(lines), "line_class", line_class
    )
    classes_by_metric = {
        "header_lines": ["header"],
        "blank_lines": ["blank"],
        "rejected_lines": ["too_few_fields", "too_many_fields"],
        "blank_key_lines": ["blank_keys"],
        "kept_lines": ["kept"],
    }
    count_exprs = (
        F.count_if(F.col("line_class").isin(classes)).alias(name)
        for name, classes in classes_by_metric.items()
    )
    file_metrics = classified.groupBy(*FILE_KEY).agg(
        F.count("*").alias("raw_lines"), *count_exprs
    )
    return file_metrics.withColumn(
        "removed_lines", F.col("raw_lines") - F.col("kept_lines")
    )


def preview_files(data_lines: DataFrame, count: int = 5) -> DataFrame:
    """Return the first `count` data lines of each file, along with the file's total data line count."""
    first_lines = top_per_group(data_lines, FILE_KEY, ["line_id"], count, "line_no")
    line_counts = data_lines.groupBy(*FILE_KEY).agg(F.count("*").alias("data_lines"))
    return first_lines.join(line_counts, list(FILE_KEY)).select(
        *FILE_KEY, "line_no", "line_id", "raw_line", "data_lines"
    )


def duplicate_records(records: DataFrame) -> DataFrame:
    """Return duplicated plain records with their per-feed counts, file count and first and last delivery times."""
    delivery_stats = records.groupBy("raw_line").agg(
        F.count_if(F.col("feed") == 1).alias("feed1_copies"),
        F.count_if(F.col("feed") == 2).alias("feed2_copies"),
        F.count_distinct(*FILE_KEY).alias("files"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    return delivery_stats.filter(F.col("feed1_copies") + F.col("feed2_copies") > 1)


def count_new_records_per_file(records: DataFrame) -> DataFrame:
    """Count the plain records first seen in each file. A redelivered file has no new records."""
    first_deliveries = records.groupBy("raw_line").agg(
        F.min(F.struct(*DELIVERY_ORDER, "file_name")).alias("first")
    )
    new_counts = first_deliveries.groupBy("first.feed", "first.file_name").agg(
        F.count("*").alias("new_records")
    )
    counts = (
        records.groupBy(*FILE_KEY)
        .agg(F.count("*").alias("records"))
        .join(new_counts, list(FILE_KEY), "left")
        .na.fill(0)
    )
    return counts.withColumn("new_share", F.col("new_records") / F.col("records"))


def reconcile_feeds(records: DataFrame) -> DataFrame:
    """Count distinct plain records found only in feed 1, only in feed 2 or in both, per business date."""
    in_feed1 = F.col("feed1_copies") > 0
    in_feed2 = F.col("feed2_copies") > 0
    by_date = count_copies_per_feed(records).groupBy(feed_lines.plain_business_date())
    return by_date.agg(
        F.count_if(~in_feed2).alias("only_feed1"),
        F.count_if(~in_feed1).alias("only_feed2"),
        F.count_if(in_feed1 & in_feed2).alias("in_both"),
    )


def find_cast_failures(records: DataFrame) -> DataFrame:
    """Return one row per non-blank field of a plain record that cannot be cast to its declared type."""
    failures = []
    for name in TYPED_COLUMNS:
        value = get_plain_field(F.col("raw_line"), FEED_COLUMNS.index(name))
        cast_failed = to_type(value, FEED_RECORD[name].dataType).isNull() & ~is_blank(
            value
        )
        failures.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.when(cast_failed, value).alias("raw_value"),
            )
        )
    return records.select("feed", "line_id", F.inline(F.array(*failures))).filter(
        F.col("raw_value").isNotNull()
    )


def recover_rejects(data_lines: DataFrame) -> DataFrame:
    """Reparse as CSV the lines that have too many fields only because a quoted field contains a comma."""
    line = F.col("raw_line")
    quoted_lines = data_lines.filter(line.contains(QUOTE)).withColumn(
        "plain_fields", field_count(line)
    )
    recoverable = quoted_lines.filter(
        (F.col("plain_fields") > FIELD_COUNT) & (F.size(split_csv(line)) == FIELD_COUNT)
    )
    return feed_lines.parse_csv(recoverable).select(
        "feed", "line_id", "plain_fields", *FEED_COLUMNS
    )


def recover_wrong_delimiter(
    data_lines: DataFrame, delimiters: str = ";|\t"
) -> DataFrame:
    """Parse lines with the wrong field count into typed records if one of `delimiters` yields the expected count."""
    line = F.col("raw_line")
    detected_delimiter = F.coalesce(
        *(
            F.when(field_count(line, delimiter) == FIELD_COUNT, delimiter)
            for delimiter in delimiters
        )
    )
    candidates = with_computed_once(
        data_lines.filter(field_count(line) != FIELD_COUNT),
        "delimiter",
        detected_delimiter,
    )
    fields = F.split(F.replace(line, "delimiter", F.lit("\n")), "\n", -1)
    split_lines = with_computed_once(
        candidates.filter(F.col("delimiter").isNotNull()), "fields", fields
    )
    typed_columns = apply_schema(
        get_field_values(F.col("fields"), range(FIELD_COUNT)), FEED_RECORD
    )
    return split_lines.select("feed", "line_id", "delimiter", *typed_columns)


def summarize_late_arrivals(records: DataFrame, allowed_lag_days: int = 1) -> DataFrame:
    """Summarize the lag between business date and delivery date of CSV records, per feed and delivery date."""
    delivery_date = F.col("delivered_at").cast("date").alias("delivery_date")
    counts_by_date = records.groupBy("feed", delivery_date, "businessdate").count()
    count = F.col("count")
    lag = F.datediff("delivery_date", "businessdate")
    lag_conditions = {
        "undated": lag.isNull(),
        "ahead": lag < 0,
        "late": lag > allowed_lag_days,
    }
    return counts_by_date.groupBy("feed", "delivery_date").agg(
        F.sum(count).alias("records"),
        *(
            F.sum(F.when(condition, count).otherwise(0)).alias(name)
            for name, condition in lag_conditions.items()
        ),
        F.count_if(lag_conditions["late"]).alias("late_dates"),
        F.max(lag).alias("max_lag_days"),
        (F.sum(lag * count) / F.sum(F.when(lag.isNotNull(), count))).alias(
            "avg_lag_days"
        ),
    )


def diff_business_days(records: DataFrame, old_day: date, new_day: date) -> DataFrame:
    """Return the customer-issuer pairs that were added, were removed or changed network between two business days."""
    key_columns = ["custnum", "issuerid"]
    snapshots = records.filter(F.col("businessdate").isin(old_day, new_day)).na.drop(
        subset=key_columns
    )
    version = F.struct(*DELIVERY_ORDER, "networkname", "networkurl")
    latest_versions = snapshots.groupBy(*key_columns).agg(
        F.max(F.when(F.col("businessdate") == old_day, version)).alias("old"),
        F.max(F.when(F.col("businessdate") == new_day, version)).alias("new"),
    )
    old, new = F.col("old"), F.col("new")
    same_network = old.networkname.eqNullSafe(
        new.networkname
    ) & old.networkurl.eqNullSafe(new.networkurl)
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~same_network, "changed")
    )
    return latest_versions.filter(change_kind.isNotNull()).select(
        *key_columns,
        change_kind.alias("change_kind"),
        old.networkname.alias("old_networkname"),
        new.networkname.alias("new_networkname"),
        old.networkurl.alias("old_networkurl"),
        new.networkurl.alias("new_networkurl"),
    )
