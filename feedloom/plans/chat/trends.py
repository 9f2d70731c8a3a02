"""Daily keyword trends. Occurrences are pre-aggregated per keyword and day to bound the size of every window."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedloom.functions.sketches import distinct_estimate, distinct_sketch
from feedloom.operators import chat_lines
from feedloom.operators.chat_lines import KEYWORD, OCCURANCE
from feedloom.sinks.files import read_parquet, overwrite_partitions
from feedloom.storage import Location

DAYS_PER_WEEK = 7


def detect_daily_spikes(
    lines: DataFrame, stopwords: DataFrame, min_count: int = 5, min_factor: int = 3
) -> DataFrame:
    """Find daily keyword counts of at least `min_count` and at least `min_factor` times the prior 7-day average.

    The first week of data is excluded because it has no complete baseline.
    """
    daily_counts = chat_lines.count_keywords(
        chat_lines.customer_keywords(lines, stopwords), _chat_date()
    )
    with_baseline = daily_counts.withColumn(
        "prior_week",
        F.zeroifnull(F.sum(OCCURANCE).over(_day_range_window(-DAYS_PER_WEEK, -1))),
    )
    first_day = lines.agg(F.min("received_at").cast("date")).scalar()
    count = F.col(OCCURANCE)
    is_spike = (count >= min_count) & (
        DAYS_PER_WEEK * count >= min_factor * F.col("prior_week")
    )
    return with_baseline.filter(
        is_spike & (F.datediff("chat_date", first_day) >= DAYS_PER_WEEK)
    )


def write_daily_summaries(
    lines: DataFrame, stopwords: DataFrame, target: Location
) -> DataFrame:
    """Write a count and a distinct-customer sketch per day and keyword, and return all stored summaries.

    `lines` must contain complete days, because each day's partition is overwritten.
    """
    by_day = chat_lines.customer_keywords(lines, stopwords).groupBy(
        _chat_date(), KEYWORD
    )
    summaries = by_day.agg(
        F.count("*").alias(OCCURANCE), distinct_sketch("id").alias("customers")
    )
    overwrite_partitions(summaries, target, ["chat_date"])
    return read_parquet(target, summaries.schema)


def estimate_weekly_reach(summaries: DataFrame) -> DataFrame:
    """Return occurrences and approximate distinct customers per keyword for the 7 days ending on each date."""
    week_window = _day_range_window(1 - DAYS_PER_WEEK, 0)
    weekly_summaries = summaries.select(
        "chat_date",
        KEYWORD,
        F.sum(OCCURANCE).over(week_window).alias("week_occurance"),
        F.hll_union_agg("customers").over(week_window).alias("approx_customers"),
    )
    return weekly_summaries.withColumn(
        "approx_customers", distinct_estimate(F.col("approx_customers"))
    )


def find_recurring_customer_keywords(
    lines: DataFrame, stopwords: DataFrame, min_days: int = 2
) -> DataFrame:
    """Find keywords a customer used on at least `min_days` days, which may indicate an unresolved issue."""
    by_customer = chat_lines.customer_keywords(lines, stopwords).groupBy("id", KEYWORD)
    keyword_stats = by_customer.agg(
        F.count_distinct(_chat_date()).alias("active_days"),
        F.count("*").alias(OCCURANCE),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return keyword_stats.filter(F.col("active_days") >= min_days)


def _chat_date() -> Column:
    return F.col("received_at").cast("date").alias("chat_date")


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-keyword range window between two inclusive calendar-day offsets from the current row."""
    return (
        Window.partitionBy(KEYWORD)
        .orderBy(F.unix_date("chat_date"))
        .rangeBetween(start_offset, end_offset)
    )
