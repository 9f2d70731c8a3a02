"""Spark catalog helpers for temporary views and external tables."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.errors import InputError
from feedloom.sinks.files import rebalance_by_partition
from feedloom.storage import Location

log = logging.getLogger(__name__)


def register_view(df: DataFrame, name: str, replace: bool = True) -> None:
    """Register `df` as a temp view. Raises `AnalysisException` if the view exists and `replace` is false."""
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)


def drop_view(spark: SparkSession, name: str) -> bool:
    """Drop a temp view and return whether it existed. DataFrames derived from it remain usable."""
    return spark.catalog.dropTempView(name)


def declare_external_table(
    name: str,
    location: Location,
    schema: StructType,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Create an external table at `location` unless `name` already exists. Dropping the table keeps its files."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    location.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({schema.toDDL()}) USING {file_format} {partition_clause} "
        f"LOCATION {quote_location(location)}"
    )


def attach_partitioned_table(
    name: str,
    location: Location,
    schema: StructType,
    partition_by: str,
    file_format: str = "parquet",
) -> None:
    """Register `location` and its partitions as table `name`. Raises `InputError` if the table points elsewhere."""
    spark = location.spark
    if spark.catalog.tableExists(name):
        metadata = _describe(spark, name)
        if (
            "Location" not in metadata
            or Location(spark, metadata["Location"]).uri() != location.uri()
        ):
            raise InputError(
                f"the table {name} is kept in {metadata.get('Location')}, not in {location.path}"
            )
        spark.catalog.refreshTable(name)
    else:
        declare_external_table(name, location, schema, [partition_by], file_format)
        if (location / f"{partition_by}=*").count_matches():
            spark.catalog.recoverPartitions(name)


def point_table_at(name: str, location: Location, schema: StructType) -> None:
    """Point table `name` at a fully written Parquet folder, creating the table if needed. No files are deleted.

    An incompatible table is recreated. A managed table is renamed rather than dropped, to preserve its files.
    """
    spark = location.spark
    if not spark.catalog.tableExists(name):
        return declare_external_table(name, location, schema)
    metadata = _describe(spark, name)
    is_external = metadata.get("Type") == "EXTERNAL"
    is_plain_parquet = metadata.get("Provider") == "parquet" and not metadata.keys() & {
        "# Partition Information",
        "Num Buckets",
    }
    if (
        is_external
        and is_plain_parquet
        and spark.table(name).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(
            f"ALTER TABLE {quote_name(name)} SET LOCATION {quote_location(location)}"
        )
        return
    staging_name, backup_name = (
        f"{name}_{role}_{uuid.uuid4().hex[:8]}" for role in ("next", "before")
    )
    declare_external_table(staging_name, location, schema)
    if is_external:
        spark.sql(f"DROP TABLE {quote_name(name)}")
    else:
        spark.sql(f"ALTER TABLE {quote_name(name)} RENAME TO {quote_name(backup_name)}")
        log.warning("the managed table %s is now called %s", name, backup_name)
    spark.sql(f"ALTER TABLE {quote_name(staging_name)} RENAME TO {quote_name(name)}")


def append_to_external_table(
    df: DataFrame, name: str, location: Location, partition_by: Sequence[str] = ()
) -> None:
    """Append `df` to an external table, creating it if needed. Existing files are not modified."""
    rebalance_by_partition(df, partition_by).write.saveAsTable(
        name, "parquet", "append", list(partition_by), path=location.uri()
    )


def overwrite_table(
    df: DataFrame, name: str, location: Location | None = None
) -> DataFrame:
    """Overwrite a table and return it. The table is external if `location` is given."""
    options = {"path": location.uri()} if location else {}
    df.write.saveAsTable(name, "parquet", "overwrite", **options)
    return df.sparkSession.table(name)


def quote_name(name: str) -> str:
    """Quote `table` or `database.table` as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_location(location: Location) -> str:
    return "'" + location.uri().replace("\\", "\\\\").replace("'", "\\'") + "'"


def _describe(spark: SparkSession, name: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {quote_name(name)}").collect()
    }
