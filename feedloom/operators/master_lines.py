"""Parse customer and state records from the master file, identifying the record type by field count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.functions.casts import apply_schema
from feedloom.functions.delimited import field_count, get_field_values, split_plain
from feedloom.operators.ordering import latest_per_key
from feedloom.operators.projection import with_computed_once
from feedloom.schemas import CUSTOMER, STATE


def classify_line() -> Column:
    """Classify a line as `customer`, `state` or `reject` by its field count."""
    num_fields = field_count(F.col("raw_line"))
    return (
        F.when(num_fields == len(CUSTOMER), "customer")
        .when(num_fields == len(STATE), "state")
        .otherwise("reject")
    )


def parse_master_fields(fields: Column, schema: StructType) -> list[Column]:
    """Cast an array of fields to `schema`. Empty fields and non-integer ages become null."""
    return apply_schema(get_field_values(fields, range(len(schema))), schema)


def customers(lines: DataFrame) -> DataFrame:
    """Return all customer records with their `line_id`, including duplicates."""
    return _parse_lines_matching_schema(lines, CUSTOMER)


def states(lines: DataFrame) -> DataFrame:
    """Return all state records with their `line_id`, including duplicates."""
    return _parse_lines_matching_schema(lines, STATE)


def get_latest_customers(lines: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest record for each `custid`."""
    valid_customers = customers(lines).filter(F.col("custid").isNotNull())
    return latest_per_key(valid_customers, ["custid"], ["line_id"], columns).drop(
        "line_id"
    )


def get_latest_states(lines: DataFrame) -> DataFrame:
    """Return the latest `statedesc` for each `statecode`."""
    valid_states = states(lines).filter(F.col("statecode").isNotNull())
    return latest_per_key(valid_states, ["statecode"], ["line_id"], ["statedesc"]).drop(
        "line_id"
    )


def compute_fingerprint(lines: DataFrame, *update_dfs: DataFrame) -> str:
    """Fingerprint a load by its first `line_id` and a checksum of its updates, independent of file partitioning."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)").alias("hash")
    checksums = (df.select(row_hash).agg(F.sum("hash")).first()[0] for df in update_dfs)
    return ":".join(map(str, [lines.agg(F.min("line_id")).first()[0], *checksums]))


def _parse_lines_matching_schema(lines: DataFrame, schema: StructType) -> DataFrame:
    line = F.col("raw_line")
    split_df = with_computed_once(
        lines.filter(field_count(line) == len(schema)), "fields", split_plain(line)
    )
    return split_df.select("line_id", *parse_master_fields(F.col("fields"), schema))
