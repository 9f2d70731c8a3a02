"""Column transformations for feed records, and enrichment with states and customers from the master file.

A record joins to every state line with its state code and every customer line with its customer number, so duplicate
master lines fan out the join. Each such combination is called a *match*.
"""

from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.concurrency import run_concurrently
from feedloom.functions.networks import clean_name, url_protocol
from feedloom.functions.times import year_and_month
from feedloom.operators import master_lines
from feedloom.operators.joins import join_lookup
from feedloom.schemas import FEED_COLUMNS
from feedloom.scratch import materialize

STAGED_NAMES = {"statecode": "stcd", "sourcename": "srcnm"}
KEPT_COLUMNS = tuple(name for name in FEED_COLUMNS if name != "dentalonlyplan")


class CountedMaster(NamedTuple):
    """The distinct states and customers of the master file, each with its line count."""

    states: DataFrame
    customers: DataFrame

    @classmethod
    def of(cls, master: DataFrame) -> "CountedMaster":
        by_state = master_lines.states(master).groupBy("statecode", "statedesc")
        by_customer = master_lines.customers(master).groupBy(
            F.col("custid").alias("custnum"), "profession", "age"
        )
        line_count = F.count("*")
        return cls(
            by_state.agg(line_count.alias("state_lines")),
            by_customer.agg(line_count.alias("customer_lines")),
        )

    def stored(self) -> "CountedMaster":
        """Materialize the counts, so a job that joins many deliveries to them computes them only once."""
        return CountedMaster(
            *run_concurrently(
                self.states.sparkSession, *(partial(materialize, df) for df in self)
            )
        )


def get_run_timestamp() -> datetime:
    """Return one timestamp for the whole run. `current_timestamp()` would differ between the run's outputs."""
    return datetime.now(UTC)


def stage(records: DataFrame, run_timestamp: datetime) -> DataFrame:
    """Rename and drop columns, concatenate the two issuer ids into a composite id, and add audit columns."""
    return records.select(
        *(F.col(name).alias(STAGED_NAMES.get(name, name)) for name in KEPT_COLUMNS),
        F.concat(
            F.col("issuerid").cast("string"), F.col("issuerid2").cast("string")
        ).alias("issueridcomposite"),
        *_audit_columns(run_timestamp, "sysdt", "systs"),
    )


def restore_column_names(staged: DataFrame) -> DataFrame:
    """Rename staged columns back to their names in the feed schema."""
    return staged.withColumnsRenamed(
        {staged_name: name for name, staged_name in STAGED_NAMES.items()}
    )


def with_derived_columns(staged: DataFrame, run_timestamp: datetime) -> DataFrame:
    """Add the derived columns that need no lookup to each staged record."""
    return staged.select("*", *_derived_columns(run_timestamp))


def curate(staged: DataFrame) -> DataFrame:
    """Drop staged rows that contain any null, and add the cleaned network name."""
    return staged.na.drop("any").withColumn(
        "networknametrimmed", clean_name("networkname")
    )


def enrich(
    staged: DataFrame, master: CountedMaster, run_timestamp: datetime
) -> DataFrame:
    """Return one row per match: the staged record, its derived columns, and its state and customer attributes.

    The joins use deduplicated master lines, and rows are replicated by their line counts afterwards.
    """
    with_state = join_lookup(
        staged, master.states.withColumnsRenamed(STAGED_NAMES), ["stcd"]
    )
    repeats = F.array_repeat(
        F.lit(True), (F.col("state_lines") * F.col("customer_lines")).cast("int")
    )
    matches = join_lookup(with_state, master.customers, ["custnum"]).withColumn(
        "repeat", F.explode_outer(repeats)
    )
    return matches.select(
        *staged.columns,
        *_derived_columns(run_timestamp),
        "statedesc",
        "age",
        "profession",
    )


def count_matches(records: DataFrame, master: CountedMaster) -> DataFrame:
    """Count `matches` per `custnum`, `statedesc`, `protocol`, `profession` and `age`.

    All three inputs are pre-aggregated and their counts multiplied, so individual matches are never materialized.
    Even the most frequent customer enters the customer join with only one row per state and protocol, avoiding skew.
    """
    projected = records.select(
        "statecode", "custnum", url_protocol(F.col("networkurl")).alias("protocol")
    )
    per_customer = (
        join_lookup(projected, master.states, ["statecode"])
        .groupBy("custnum", "statedesc", "protocol")
        .agg(F.sum("state_lines").alias("state_matches"))
    )
    match_count = (F.col("state_matches") * F.col("customer_lines")).alias("matches")
    return per_customer.join(master.customers, "custnum").select(
        "custnum", "statedesc", "protocol", "profession", "age", match_count
    )


def _derived_columns(run_timestamp: datetime) -> list[Column]:
    return [
        clean_name("networkname").alias("cleannetworkname"),
        *_audit_columns(run_timestamp, "curdt", "curts"),
        *year_and_month("businessdate"),
        url_protocol(F.col("networkurl")).alias("protocol"),
    ]


def _audit_columns(
    run_timestamp: datetime, date_col: str, timestamp_col: str
) -> list[Column]:
    timestamp = F.lit(run_timestamp.isoformat()).cast("timestamp_ltz")
    return [timestamp.cast("date").alias(date_col), timestamp.alias(timestamp_col)]
