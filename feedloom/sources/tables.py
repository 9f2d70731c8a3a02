"""Readers for Parquet table inputs."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom import schemas
from feedloom.sources.replay import replay_table
from feedloom.storage import Location

TABLE_SCHEMAS = {
    "insurance_feed1": schemas.FEED_LINE,
    "insurance_feed2": schemas.FEED_LINE,
    "insurance_records": schemas.LOADED_RECORD,
    "master_lines": schemas.MASTER_LINE,
    "chat_lines": schemas.CHAT_LINE,
    "chat_topic": schemas.TOPIC_RECORD,
    "chat_intents": schemas.CHAT_INTENT,
    "stopwords": schemas.STOPWORD,
    "stopword_edits": schemas.STOPWORD_EDIT,
}


def union_feeds(feed_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the feeds, adding a `feed` column that numbers them from 1."""
    numbered_dfs = (
        df.select(F.lit(feed).alias("feed"), "*")
        for feed, df in enumerate(feed_dfs, start=1)
    )
    return reduce(DataFrame.unionByName, numbered_dfs)


@dataclass(frozen=True)
class Tables:
    """A folder of input tables, each stored as a file or folder named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def feed_lines(self) -> DataFrame:
        return union_feeds(
            self._read(name) for name in ("insurance_feed1", "insurance_feed2")
        )

    def lines_of_feed(self, feed: int) -> DataFrame:
        return self._read(f"insurance_feed{feed}").select(
            F.lit(feed).alias("feed"), "*"
        )

    def records(self) -> DataFrame:
        return self._read("insurance_records")

    def master_lines(self) -> DataFrame:
        return self._read("master_lines")

    def chat_lines(self) -> DataFrame:
        return self._read("chat_lines")

    def chat_topic(self) -> DataFrame:
        return self._read("chat_topic")

    def chat_intents(self) -> DataFrame:
        return self._read("chat_intents")

    def stopwords(self) -> DataFrame:
        return self._read("stopwords")

    def stopword_edits(self) -> DataFrame:
        return self._read("stopword_edits")

    def stream(self, name: str, *columns: str) -> DataFrame:
        """Replay a table as a stream of several micro-batches, optionally selecting only `columns`."""
        schema = TABLE_SCHEMAS[name]
        return replay_table(
            self.location(name),
            StructType([schema[column] for column in columns or schema.names]),
        )

    def location(self, name: str) -> Location:
        return Location(self.spark, self.folder) / f"{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self.location(name).path
        )
