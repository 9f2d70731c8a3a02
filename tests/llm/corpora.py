"""Small synthetic test corpora and brute-force reference implementations."""

import os
import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "digest",
    "row",
    "key",
    "row_no",
    "size",
    "count",
    "score",
    "label",
    "node",
    "shard",
    "copies",
    "ids",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t"),
    (None, "a row without an id"),
    (9004, "a repeated row"),
    (9004, "a repeated row"),
    (9005, "one id with one text"),
    (9005, "and the same id with another"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], parts: int = 3, more: str = ""
) -> DataFrame:
    """Build a (doc_id, text, `more`) DataFrame, plus columns that collide with the operators' internal names."""
    df = make_df(spark, rows, f"doc_id bigint, text string{more and ', '}{more}")
    return df.repartition(parts).withColumns(
        {name: F.lit(name) for name in CLASHING_NAMES}
    )


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeioudlmnrst", k=rng.choice([2, 3, 5, 7])))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each node's connected component. `edges` are pairs of indices into `ids`."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "labels"):
            conn.read_parquet(os.path.join(data_dir, f"{name}.parquet")).create_view(
                name
            )
        return sort_rows(conn.sql(sql).fetchall())
