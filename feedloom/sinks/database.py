"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as `user` and `password`.

    `connections` limits concurrent write tasks so that a large cluster doesn't overload the database.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    def overwrite(self, df: DataFrame, table: str) -> None:
        df.write.option("numPartitions", self.connections).jdbc(
            self.url, table, "overwrite", dict(self.properties)
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=dict(self.properties))
