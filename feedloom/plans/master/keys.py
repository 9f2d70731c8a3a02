"""Data quality checks on the join keys between records and the master file. Both sides are pre-aggregated by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.delimited import get_plain_field
from feedloom.functions.text import trim_white_space, upper_ascii
from feedloom.operators.master_lines import classify_line

_KEY_COLUMNS = ["kind", "master_key"]

# Matches the letter prefix, hyphen and leading zeros of a customer number, as in `C-0042`.
_NUMBER_PREFIX_PATTERN = r"^[A-Za-z]++-?+0*(?=[0-9]++\z)|^0+(?=[0-9]++\z)"


def find_duplicate_keys(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return the master file's duplicate customer ids and state codes, with the extra rows each adds to a join."""
    duplicates = (
        _extract_master_keys(lines)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("raw_line").alias("variants"),
        )
        .filter(F.col("line_count") > 1)
    )
    with_counts = duplicates.join(
        _count_records_per_key(records), _KEY_COLUMNS, "left"
    ).na.fill(0)
    return with_counts.withColumn(
        "extra_rows", F.col("records") * (F.col("line_count") - 1)
    )


def suggest_key_corrections(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return the state codes and customer numbers missing from the master file, with suggested corrections.

    State codes are trimmed and uppercased; customer numbers are trimmed and stripped of their prefix. `repaired_key`
    is null if the normalized key has no match either.
    """
    master_keys = _extract_master_keys(lines).select(*_KEY_COLUMNS).distinct()
    unmatched = (
        _count_records_per_key(records)
        .na.drop()
        .join(master_keys, _KEY_COLUMNS, "left_anti")
    )
    trimmed_key = trim_white_space(F.col("master_key"))
    normalized_key = F.when(
        F.col("kind") == "state", upper_ascii(trimmed_key)
    ).otherwise(F.regexp_replace(trimmed_key, _NUMBER_PREFIX_PATTERN, ""))
    candidates = unmatched.withColumns(
        {"written_key": F.col("master_key"), "master_key": normalized_key}
    )
    joined = candidates.join(
        master_keys.withColumn("repaired_key", F.col("master_key")),
        _KEY_COLUMNS,
        "left",
    )
    return joined.select("kind", "written_key", "repaired_key", "records")


def _extract_master_keys(lines: DataFrame) -> DataFrame:
    keyed = lines.select(
        classify_line().alias("kind"),
        get_plain_field(F.col("raw_line"), 0).alias("master_key"),
        "raw_line",
    )
    return keyed.filter((F.col("kind") != "reject") & (F.col("master_key") != ""))


def _count_records_per_key(records: DataFrame) -> DataFrame:
    keys = records.select(
        F.col("custnum").alias("customer"), F.col("statecode").alias("state")
    )
    return (
        keys.unpivot([], ["customer", "state"], *_KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS)
        .agg(F.count("*").alias("records"))
    )
