"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from feedloom import schemas
from feedloom.operators.feed_lines import parse_csv_records
from feedloom.sources.tables import TABLE_SCHEMAS, union_feeds
from tests.made_up_tables import HEADER

Query = Callable[[SparkSession, str], DataFrame]

NOON = datetime(2019, 10, 2, 12)
CLOCK_COLUMNS = {"systs": "sysdt", "curts": "curdt"}


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_record_line(**overrides: object) -> str:
    """Build a synthetic feed line from valid defaults and the given field overrides."""
    defaults = [
        "1",
        "2",
        "2019-10-01",
        "AX",
        "PORTAL",
        "Orla",
        "http://a.example",
        "7",
        "Single",
        "No",
    ]
    return ",".join(
        map(
            str,
            (
                dict(zip(schemas.FEED_COLUMNS, defaults, strict=True)) | overrides
            ).values(),
        )
    )


def make_feeds(
    spark: SparkSession,
    feed1: Sequence[str],
    feed2: Sequence[str] = (),
    file_name: str = "a.csv",
) -> DataFrame:
    """Build a DataFrame with one file per feed, each containing a header followed by the given lines."""
    files = (
        [(index, file_name, NOON, line) for index, line in enumerate([HEADER, *feed])]
        for feed in (feed1, feed2)
    )
    return union_feeds(make_df(spark, lines, schemas.FEED_LINE) for lines in files)


def make_loaded_records(spark: SparkSession, *lines: str) -> DataFrame:
    """Parse feed lines into loaded records, with record IDs starting at 1."""
    records = parse_csv_records(make_feeds(spark, lines)).withColumnsRenamed(
        {"line_id": "record_id", "delivered_at": "loaded_at"}
    )
    return records.select(*schemas.LOADED_RECORD.names)


def master(spark: SparkSession, *lines: str) -> DataFrame:
    return make_df(spark, enumerate(lines), schemas.MASTER_LINE)


def chats(spark: SparkSession, *lines: str) -> DataFrame:
    return make_df(
        spark,
        [(index, NOON, line) for index, line in enumerate(lines)],
        schemas.CHAT_LINE,
    )


def stopwords(spark: SparkSession, *words: str | None) -> DataFrame:
    return make_df(spark, [(word,) for word in words], schemas.STOPWORD)


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails every task that evaluates it."""
    return df.where(
        F.assert_true(F.spark_partition_id() < 0, "failed on purpose").isNull()
    )


def capture_writes(spark: SparkSession, monkeypatch) -> list[DataFrame]:
    """Patch `DataFrame.write` and return a list that records every DataFrame written afterwards."""
    written_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: written_dfs.append(df) or original_write(df)),
    )
    return written_dfs


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def list_data_files(data_dir: str) -> list[Path]:
    return sorted(Path(data_dir).rglob("part-*"))


def read_stored_lines(data_dir: str) -> list[str]:
    return sorted(
        line
        for file in list_data_files(data_dir)
        for line in file.read_text().splitlines()
    )


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    rows = (tuple(row) for row in result.select(*columns or result.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            table_path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(name)
        return pa.table(conn.sql(sql))


def make_sql_parity_check(
    query: Query, sql: str
) -> Callable[[SparkSession, str], None]:
    """Build a check that `query` and `sql` return the same schema and the same multiset of rows.

    Current timestamp and date columns are validated against the system clock instead.
    """

    def check_parity(spark: SparkSession, data_dir: str) -> None:
        start_ts = datetime.now(UTC)
        actual = query(spark, data_dir).toArrow()
        expected = run_sql(data_dir, sql)
        tz = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
        for ts_col in CLOCK_COLUMNS.keys() & actual.column_names:
            run_times = set(
                zip(
                    actual[ts_col].to_pylist(),
                    actual[CLOCK_COLUMNS[ts_col]].to_pylist(),
                )
            )
            assert len(run_times) <= 1
            assert all(
                start_ts <= ts <= datetime.now(UTC) and day == ts.astimezone(tz).date()
                for ts, day in run_times
            )
            actual = actual.drop_columns([ts_col, CLOCK_COLUMNS[ts_col]])
        assert _schema_string(actual) == _schema_string(expected), (
            _schema_string(actual),
            _schema_string(expected),
        )
        actual_rows = _row_multiset(actual)
        expected_rows = _row_multiset(expected)
        extra = list(actual_rows - expected_rows)
        missing = list(expected_rows - actual_rows)
        assert (
            not extra and not missing
        ), f"on {data_dir}: unexpected {extra[:3]}, missing {missing[:3]}"

    return check_parity


def assert_estimates_within_tolerance(
    estimate_exact_pairs: Iterable[tuple[int, int]],
) -> None:
    """Assert that at least 95% of estimates are within max(2, 5%) of the exact value, and all within max(3, 15%)."""
    errors = [
        (abs(estimate - exact), exact) for estimate, exact in estimate_exact_pairs
    ]
    assert all(
        error <= (max(3, 0.15 * exact) if exact else 0) for error, exact in errors
    )
    assert sum(error <= max(2, 0.05 * exact) for error, exact in errors) >= 0.95 * len(
        errors
    )


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _row_multiset(table: pa.Table) -> Counter:
    def normalize_value(value: object) -> object:
        if isinstance(value, float):
            return f"{value:.9e}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize_value, row.values())) for row in table.to_pylist()
    )
