"""Cleaning and analysis of the network names and URLs in the records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.networks import alnum_name, clean_name, url_protocol
from feedloom.functions.text import lower_ascii
from feedloom.functions.times import year_and_month
from feedloom.operators.one_edit import find_one_edit_pairs
from feedloom.operators.projection import with_computed_once
from feedloom.sinks.catalog import register_view

PROTOCOL_VIEW = "records_by_protocol"

_MONTHLY_PROTOCOL_COUNTS_SQL = """
    SELECT yr, mth, sourcename AS srcnm,
           count_if(protocol = 'http') AS http_records,
           count_if(protocol = 'https') AS https_records,
           count_if(protocol = 'noprotocol') AS noprotocol_records,
           count_if(protocol = 'https') / count(*) AS https_share
    FROM IDENTIFIER(:view)
    GROUP BY yr, mth, sourcename
"""


def clean_network_names(records: DataFrame) -> DataFrame:
    """Return the `clean_name` and `alnum_name` forms of each record's network name."""
    name = F.col("networkname")
    return records.select(
        "record_id",
        clean_name(name).alias("clean_name"),
        alnum_name(name).alias("alnum_name"),
    )


def register_protocol_view(
    records: DataFrame, view: str = PROTOCOL_VIEW, replace: bool = True
) -> None:
    """Register a temp view of the records with `yr`, `mth` and `protocol`. Drop it with `sinks.catalog.drop_view`."""
    protocol = url_protocol(F.col("networkurl")).alias("protocol")
    register_view(
        records.select("*", *year_and_month("businessdate"), protocol), view, replace
    )


def count_protocols_per_month(
    spark: SparkSession, view: str = PROTOCOL_VIEW
) -> DataFrame:
    """Count the view's HTTP, HTTPS and no-protocol records per month and source."""
    return spark.sql(_MONTHLY_PROTOCOL_COUNTS_SQL, {"view": view})


def build_network_directory(records: DataFrame) -> DataFrame:
    """Return one row per issuer and network, merging spellings that normalize to the same name."""
    group_keys = ["issuerid", "network"]
    latest_url = F.max(
        F.when(
            F.isnotnull("networkurl"),
            F.struct("businessdate", "record_id", "networkurl"),
        )
    )
    per_state = (
        records.filter(F.isnotnull("issuerid") & F.isnotnull("networkname"))
        .groupBy("issuerid", "networkname", "statecode")
        .agg(F.count("*").alias("records"), latest_url.alias("latest"))
    )
    # Grouping sets aggregate each network by spelling and by state in a single shuffle.
    breakdowns = (
        _with_normalized_network(per_state)
        .groupingSets(
            [[*group_keys, "networkname"], [*group_keys, "statecode"]],
            *group_keys,
            "networkname",
            "statecode"
        )
        .agg(F.sum("records").alias("records"), F.max("latest").alias("latest"))
    )
    is_spelling_row = F.isnotnull("networkname")
    most_frequent = F.min(
        F.when(is_spelling_row, F.struct(-F.col("records"), "networkname"))
    )
    return breakdowns.groupBy(*group_keys).agg(
        most_frequent["networkname"].alias("usual_name"),
        F.count("networkname").alias("spellings"),
        F.count("statecode").alias("states"),
        F.sum(F.when(is_spelling_row, F.col("records"))).alias("records"),
        F.max("latest")["networkurl"].alias("latest_url"),
    )


def find_near_matches(records: DataFrame) -> DataFrame:
    """Return all pairs of normalized names at edit distance 1, with the record count of each name."""
    spelling_counts = records.groupBy("networkname").count()
    name_counts = (
        _with_normalized_network(spelling_counts)
        .groupBy("network")
        .agg(F.sum("count").alias("records"))
    )
    return find_one_edit_pairs(name_counts, "network").select(
        F.col("lower.network").alias("name_a"),
        F.col("higher.network").alias("name_b"),
        F.col("lower.records").alias("records_a"),
        F.col("higher.records").alias("records_b"),
    )


def _with_normalized_network(counts: DataFrame) -> DataFrame:
    """Add the cleaned, lowercase name and drop empty names. Takes aggregated rows to avoid cleaning every record."""
    return with_computed_once(
        counts, "network", lower_ascii(clean_name("networkname"))
    ).filter(F.col("network") != "")
