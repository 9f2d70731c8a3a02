"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feedloom.session import get_checkpoint_folder
from feedloom.storage import Location, OwnFolder

_temp_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "temporary_folders", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create an empty shared folder with a unique name that is also a valid table name."""
    folder = OwnFolder(
        Location(spark, get_checkpoint_folder(spark)) / f"{prefix}_{uuid.uuid4().hex}"
    )
    if (tracked_folders := _temp_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.location


def materialize(rows: DataFrame, prefix: str = "intermediate") -> DataFrame:
    """Write `rows` to a scratch folder as Parquet and read them back, truncating lineage to avoid recomputation."""
    return _store(rows, create_scratch_folder(rows.sparkSession, prefix))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], prefix: str = "result"
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate tables it created."""
    folder = create_scratch_folder(spark, prefix)
    with temporary_scratch():
        return _store(compute(), folder)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. Write results elsewhere before exiting."""
    folders: list[OwnFolder] = []
    token = _temp_folders.set(folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            folder.remove()


def _store(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
