"""Data quality of the loaded records: profiling, drift, nulls and the rows that curation or enrichment would drop."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.text import is_blank
from feedloom.operators import master_lines
from feedloom.operators.enrichment import KEPT_COLUMNS
from feedloom.operators.joins import join_lookup
from feedloom.operators.ordering import running_max, with_running_aggregates
from feedloom.operators.sizing import materialize_if_needed
from feedloom.schemas import FEED_COLUMNS

# Columns whose value distribution should be stable across deliveries.
DRIFT_COLUMNS = tuple(name for name in FEED_COLUMNS if name != "businessdate")

# Columns that can be forward-filled from an earlier record with the same customer and issuer.
FILLABLE_COLUMNS = (
    "issuerid2",
    "statecode",
    "sourcename",
    "networkname",
    "networkurl",
    "marketcoverage",
)


def profile_columns(df: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Return exact statistics per column: null, blank and distinct counts, maximum length and most frequent value."""
    frequencies = _unpivot_columns(df, columns).groupBy("column_name", "value").count()
    # Add a zero null count per column so that every column appears even when the input is empty.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"),
        F.lit(None).alias("value"),
        F.lit(0).alias("count"),
    )
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    by_column = frequencies.unionByName(zero_counts).groupBy("column_name")
    return by_column.agg(
        F.sum(F.when(value.isNull(), count)).alias("null_rows"),
        F.sum(F.when(is_blank(value), count).otherwise(0)).alias("blank_rows"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_rows"),
    )


def compute_value_drift(
    stored: DataFrame, incoming: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure each column's distribution drift between stored and incoming rows. Null counts as a value.

    `distance` is the total variation distance, and `unseen_share` is the fraction of incoming rows with a new value.
    `most_shifted_value` is the value whose share changed the most, and `shift` is that signed change.
    """
    combined = (
        _unpivot_columns(stored, columns)
        .withColumn("is_new", F.lit(False))
        .unionByName(
            _unpivot_columns(incoming, columns).withColumn("is_new", F.lit(True))
        )
    )
    by_value = combined.groupBy("column_name", "value")
    counts = materialize_if_needed(
        by_value.agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    totals = counts.agg(
        F.struct(*((F.sum(side) / len(columns)).alias(side) for side in ("old", "new")))
    ).scalar()
    old_share, new_share = (F.try_divide(side, totals[side]) for side in ("old", "new"))
    shares = counts.withColumns(
        {"new_share": new_share, "shift": new_share - old_share}
    ).filter(F.isnotnull("shift"))
    largest_shift = F.min(F.struct(-F.abs("shift"), "value", "shift"))
    return shares.groupBy("column_name").agg(
        (F.sum(F.abs("shift")) / 2).alias("distance"),
        F.sum(F.when(F.col("old") == 0, F.col("new_share")).otherwise(0)).alias(
            "unseen_share"
        ),
        largest_shift["value"].alias("most_shifted_value"),
        largest_shift["shift"].alias("shift"),
    )


def count_null_patterns(records: DataFrame) -> DataFrame:
    """Count records per source and combination of nulls in the columns that curation requires."""
    missing_columns = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in KEPT_COLUMNS)
    ).alias("missing_columns")
    patterns = records.groupBy("sourcename", missing_columns).agg(
        F.count("*").alias("records")
    )
    # Nine columns allow at most 512 null patterns, which bounds the size of each window partition.
    source_total = F.sum("records").over(Window.partitionBy("sourcename"))
    return patterns.withColumn("source_share", F.col("records") / source_total)


def forward_fill(records: DataFrame) -> DataFrame:
    """Fill nulls in the fillable columns with the last preceding non-null value for the same customer and issuer.

    `filled_columns` lists the columns that were filled, and `complete` indicates whether the record would now pass
    curation. Records with a null customer, issuer or date are neither filled nor used to fill others.
    """
    partition_by = ["custnum", "issuerid"]
    order_by = ["businessdate", "record_id"]
    records = records.select("record_id", *FEED_COLUMNS)
    has_keys = (
        F.isnotnull("custnum") & F.isnotnull("issuerid") & F.isnotnull("businessdate")
    )
    candidates = {
        name: F.when(F.isnotnull(name), F.struct(*order_by, name))
        for name in FILLABLE_COLUMNS
    }
    aggregates = {
        f"lent_{name}": running_max(candidate) for name, candidate in candidates.items()
    }
    with_last_values = with_running_aggregates(
        records.filter(has_keys), partition_by, order_by, **aggregates
    )
    fill_values = {name: F.col(f"lent_{name}.{name}") for name in FILLABLE_COLUMNS}
    filled_columns = F.concat_ws(
        ",",
        *(
            F.when(F.isnull(name) & value.isNotNull(), name)
            for name, value in fill_values.items()
        ),
    )
    filled = with_last_values.unionByName(
        records.filter(~has_keys), allowMissingColumns=True
    ).withColumns(
        {"filled_columns": filled_columns}
        | {name: F.coalesce(name, value) for name, value in fill_values.items()}
    )
    is_complete = reduce(and_, map(F.isnotnull, KEPT_COLUMNS)).alias("complete")
    return filled.select(*records.columns, "filled_columns", is_complete)


def find_unmatched_records(records: DataFrame, master: DataFrame) -> DataFrame:
    """Return records whose state or customer join key is null (`missing`) or not in the master file (`unknown`)."""
    match_flag = F.lit(True)
    states = master_lines.states(master).select(
        "statecode", match_flag.alias("has_state")
    )
    customers = master_lines.customers(master).select(
        F.col("custid").alias("custnum"), match_flag.alias("has_customer")
    )
    keys = records.select("record_id", "statecode", "custnum")
    with_state = join_lookup(keys, states.distinct(), ["statecode"], "left")
    joined = join_lookup(with_state, customers.distinct(), ["custnum"], "left")
    return joined.filter(F.isnull("has_state") | F.isnull("has_customer")).select(
        *keys.columns,
        _match_status("statecode", "has_state").alias("state_status"),
        _match_status("custnum", "has_customer").alias("customer_status"),
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to `column_name` and string `value` rows, so that one scan and one shuffle cover all columns."""
    return df.select(*(F.col(name).cast("string") for name in columns)).unpivot(
        [], None, "column_name", "value"
    )


def _match_status(key_column: str, flag_column: str) -> Column:
    return (
        F.when(F.isnull(key_column), "missing")
        .when(F.col(flag_column), "ok")
        .otherwise("unknown")
    )
