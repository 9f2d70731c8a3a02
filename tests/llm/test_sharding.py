import random
import re
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedloom.errors import InputError
from feedloom.llm import queries
from feedloom.llm.sharding import (
    SlotMap,
    to_shard_records,
    with_positions,
    write_shards,
)
from tests.helpers import rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, fetch_sql_rows


def make_corpus(count: int) -> list[tuple]:
    rng = random.Random(1)
    return [(doc_id, random_text(rng, rng.randint(1, 30))) for doc_id in range(count)]


def assert_shards_balanced(assigned_df, num_shards: int, within: float):
    sizes = dict(rows_of(assigned_df.groupBy("shard").sum("size")))
    assert sizes == pytest.approx(
        dict.fromkeys(range(num_shards), sum(sizes.values()) / num_shards), rel=within
    )


def test_sample_shards_are_balanced_without_python_workers(spark, sample_dir, capsys):
    sharded_df = queries.shard_assignment(spark, sample_dir)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in fetch_sql_rows(
            sample_dir, "SELECT doc_id, text FROM documents"
        )
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert (
        rows_of(sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_shards_balanced(sharded_df, 16, within=0.005)
    counts = Counter(shard for (shard,) in rows_of(sharded_df, "shard"))
    assert rows_of(sharded_df, "shard", "slot") == [
        (shard, slot) for shard in counts for slot in range(counts[shard])
    ]
    assert len(set(rows_of(sharded_df, "text_crc32", "shard"))) == len(
        {text for _, text in texts}
    )
    sharded_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


def test_hot_key_is_spread_across_shards_and_file_order_matches_positions(
    as_if_large, output
):
    rows = [
        *make_corpus(2000),
        *((doc_id, "copy " * 20) for doc_id in range(2000, 3000)),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(as_if_large, rows)
    slot_map = SlotMap(output / "map")
    slot_map.rebalance(to_shard_records(docs), 8)
    positions_df = with_positions(slot_map.assign(to_shard_records(docs)))
    assert positions_df.count() == len(rows)
    assert_shards_balanced(positions_df, 8, within=0.01)
    write_shards(docs, slot_map, output / "shards")
    for shard in (0, 7):
        files = sorted(Path(output.path, "shards", f"shard={shard}").glob("*.parquet"))
        written_rows = [
            row for file in files for row in pq.read_table(file)["document"].to_pylist()
        ]
        offsets = accumulate(
            (len(row["text"] or "") + 1 for row in written_rows), initial=0
        )
        expected = [
            (position, row["doc_id"], offset)
            for (position, row), offset in zip(enumerate(written_rows), offsets)
        ]
        assert (
            rows_of(
                positions_df.where(f"shard = {shard}"),
                "position",
                "doc_id",
                "byte_offset",
            )
            == expected
        )
        assert {row["shard"] for row in written_rows} == {"shard"}


def test_rebalance_minimizes_data_movement_and_preserves_earlier_versions(
    spark, output
):
    records_df = to_shard_records(documents(spark, make_corpus(4000)))
    initial_version = SlotMap(output).rebalance(records_df, 4)
    initial_assignments = rows_of(SlotMap(output).assign(records_df))
    slot_map = SlotMap(output)
    assert slot_map.moves(initial_version, slot_map.rebalance(records_df, 4)).isEmpty()
    moves_df = slot_map.moves(initial_version, slot_map.rebalance(records_df, 5))
    assert_shards_balanced(slot_map.assign(records_df), 5, within=0.01)
    assert set(rows_of(moves_df, "to_shard")) == {(4,)}
    slot_map.rebalance(records_df, 3)
    assert_shards_balanced(slot_map.assign(records_df), 3, within=0.01)
    assert rows_of(slot_map.assign(records_df, initial_version)) == initial_assignments
    with pytest.raises(InputError, match="no map of 64 slots"):
        SlotMap(output, slots=64).assign(records_df)


def test_slot_map_built_from_empty_table_distributes_new_records(spark, output):
    slot_map = SlotMap(output)
    empty_df = to_shard_records(documents(spark, []))
    slot_map.rebalance(empty_df, 4)
    assert with_positions(slot_map.assign(empty_df)).collect() == []
    assert_shards_balanced(
        slot_map.assign(to_shard_records(documents(spark, make_corpus(4000)))),
        4,
        within=0.15,
    )
