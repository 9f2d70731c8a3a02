"""SQL views of the derived and joined feed records, and the market report that queries them."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import enrichment, feed_lines
from feedloom.sinks.catalog import drop_view, register_view

# SQL users depend on these view names.
DERIVED_VIEW = "insurederived"
JOINED_VIEW = "joinedview"

_MARKET_REPORT_SQL = f"""
WITH derived AS (
    SELECT yr, mth, marketcoverage, protocol, count(*) AS records, count(DISTINCT cleannetworkname) AS networks
    FROM {DERIVED_VIEW} GROUP BY ALL),
joined AS (
    SELECT yr, mth, marketcoverage, protocol,
           count(*) AS joined_rows, count(DISTINCT custnum) AS customers, avg(age) AS avgage
    FROM {JOINED_VIEW} GROUP BY ALL)
SELECT d.*, coalesce(joined_rows, 0) AS joined_rows, coalesce(customers, 0) AS customers, avgage
FROM derived d LEFT JOIN joined j
ON d.yr <=> j.yr AND d.mth <=> j.mth AND d.marketcoverage <=> j.marketcoverage AND d.protocol = j.protocol"""


def register_views(lines: DataFrame, master: DataFrame) -> None:
    """Create or replace two views: all CSV records with derived columns, and the records joined to the master file."""
    run_timestamp = enrichment.get_run_timestamp()
    staged = enrichment.stage(feed_lines.parse_csv_records(lines), run_timestamp)
    register_view(enrichment.with_derived_columns(staged, run_timestamp), DERIVED_VIEW)
    register_view(
        enrichment.enrich(staged, enrichment.CountedMaster.of(master), run_timestamp),
        JOINED_VIEW,
    )


def drop_views(spark: SparkSession) -> None:
    for name in (DERIVED_VIEW, JOINED_VIEW):
        drop_view(spark, name)


def build_market_report(spark: SparkSession) -> DataFrame:
    """Return record, network, joined row and customer counts, plus average age, per month, market and protocol."""
    return spark.sql(_MARKET_REPORT_SQL)
