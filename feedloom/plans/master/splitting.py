"""Split the mixed-schema master file by record type, using either the field count or a null check."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.delimited import get_field_values, split_csv, split_plain
from feedloom.functions.text import is_blank
from feedloom.operators.master_lines import classify_line, parse_master_fields
from feedloom.operators.projection import with_computed_once
from feedloom.schemas import CUSTOMER, STATE
from feedloom.sinks.files import write_parquet
from feedloom.storage import Location


@dataclass(frozen=True)
class MasterParts:
    """The stored master lines, partitioned by `kind`. Each property reads only its own partition."""

    all_lines: DataFrame

    @property
    def customers(self) -> DataFrame:
        return self._part("customer", CUSTOMER.names)

    @property
    def states(self) -> DataFrame:
        return self._part("state", STATE.names)

    @property
    def rejects(self) -> DataFrame:
        return self._part("reject", ["rejected_line"])

    def _part(self, kind: str, columns: list[str]) -> DataFrame:
        return self.all_lines.filter(F.col("kind") == kind).select("line_id", *columns)


def split_by_field_count(lines: DataFrame, output: Location) -> MasterParts:
    """Write customers, states and rejects to separate partitions in a single pass over the file."""
    line, kind = F.col("raw_line"), F.col("kind")
    classified = lines.filter(~is_blank(line)).withColumn("kind", classify_line())
    with_fields = with_computed_once(classified, "fields", split_plain(line))
    parsed = with_fields.select(
        "line_id",
        kind,
        *parse_master_fields(F.when(kind == "customer", F.col("fields")), CUSTOMER),
        *parse_master_fields(F.when(kind == "state", F.col("fields")), STATE),
        F.when(kind == "reject", line).alias("rejected_line"),
    )
    return MasterParts(write_parquet(parsed, output, partition_by=["kind"]))


def split_by_null_column(lines: DataFrame) -> DataFrame:
    """Parse the file as five CSV columns and classify a row as a state if its third column is null.

    This handles quoted fields, but misclassifies a customer with no last name as a state. `suspect` flags rows whose
    field count does not match their `kind`.
    """
    line = F.col("raw_line")
    with_fields = with_computed_once(
        lines.filter(~is_blank(line)), "fields", split_csv(line)
    )
    values = get_field_values(F.col("fields"), range(len(CUSTOMER)))
    is_state = values[len(STATE)].isNull()
    return with_fields.select(
        "line_id",
        F.when(is_state, "state").otherwise("customer").alias("kind"),
        *(
            value.alias(f"field{position}")
            for position, value in enumerate(values, start=1)
        ),
        (
            F.size("fields") != F.when(is_state, len(STATE)).otherwise(len(CUSTOMER))
        ).alias("suspect"),
    )
