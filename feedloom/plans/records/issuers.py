"""Issuer market share and reach per state, and families of linked issuer ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.sketches import distinct_estimate, distinct_sketch
from feedloom.functions.times import year_and_month
from feedloom.operators.components import connected_components
from feedloom.operators.joins import join_lookup
from feedloom.operators.master_lines import get_latest_states
from feedloom.operators.ordering import top_per_group
from feedloom.scratch import materialize


def top_issuers_per_state(
    records: DataFrame, master: DataFrame, count: int = 5
) -> DataFrame:
    """Return each known state's top issuers by customer count, with their share of the sum over all its issuers."""
    keys = ["statecode", "issuerid", "custnum"]
    issuer_customers = (
        records.select(*keys)
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in keys))
        .distinct()
    )
    per_issuer = issuer_customers.groupBy("statecode", "issuerid").agg(
        F.count("*").alias("customers")
    )
    per_state = per_issuer.groupBy("statecode").agg(
        F.sum("customers").alias("state_customers")
    )
    top_issuers = top_per_group(
        per_issuer, ["statecode"], [F.desc("customers"), "issuerid"], count
    )
    share = (F.col("customers") / F.col("state_customers")).alias("state_share")
    joined = top_issuers.join(per_state, "statecode").join(
        get_latest_states(master), "statecode"
    )
    return joined.select(
        "statecode", "statedesc", "seqno", "issuerid", "customers", share
    )


def estimate_state_reach(records: DataFrame) -> DataFrame:
    """Return the record count and approximate distinct counts of customers and network names per state and month."""
    sketches = records.groupBy("statecode", *year_and_month("businessdate")).agg(
        F.count("*").alias("records"),
        distinct_sketch("custnum").alias("approx_customers"),
        distinct_sketch("networkname").alias("approx_networks"),
    )
    sketch_columns = ("approx_customers", "approx_networks")
    return sketches.withColumns(
        {name: distinct_estimate(F.col(name)) for name in sketch_columns}
    )


def find_issuer_families(records: DataFrame) -> DataFrame:
    """Assign each issuer id to a family: its connected component in the graph of (`issuerid`, `issuerid2`) edges."""
    edges = materialize(
        records.groupBy("issuerid", "issuerid2").count(), "issuer_links"
    )
    endpoints = F.array(
        F.struct(F.col("issuerid"), F.col("count").alias("records")),
        F.struct(F.col("issuerid2").alias("issuerid"), F.lit(0).alias("records")),
    )
    issuers = (
        edges.select(F.inline(endpoints))
        .na.drop()
        .groupBy("issuerid")
        .agg(F.sum("records").alias("records"))
    )
    components = connected_components(edges.select("issuerid", "issuerid2"))
    members = issuers.join(
        components, F.col("issuerid") == F.col("node"), "left"
    ).select(
        "issuerid", "records", F.coalesce("component", "issuerid").alias("component")
    )
    totals = members.groupBy("component").agg(
        F.min("issuerid").alias("family_id"),
        F.count("*").alias("family_size"),
        F.sum("records").alias("family_records"),
    )
    return join_lookup(members.drop("records"), totals, ["component"]).drop("component")
