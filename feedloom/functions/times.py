"""Date and TIMESTAMP_NTZ arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_and_month(date_col: Column | str) -> list[Column]:
    """Extract the `yr` and `mth` columns from a date."""
    return [F.year(date_col).alias("yr"), F.month(date_col).alias("mth")]


def minutes(count: int) -> Column:
    """Return an interval of `count` minutes that can be added to a timestamp."""
    return F.make_dt_interval(mins=F.lit(count))


def epoch_days_between(start: Column, end: Column) -> Column:
    """Return the epoch days from `start` to `end`, inclusive, as an array of strings."""
    return F.sequence(
        F.unix_date(start.cast("date")), F.unix_date(end.cast("date"))
    ).cast("array<string>")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds with microsecond precision."""
    return (end - start).cast("decimal(18, 6)")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.unix_micros(
        timestamp
    ) * F.expr("INTERVAL 1 MICROSECOND")
