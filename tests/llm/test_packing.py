import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedloom.llm import queries
from feedloom.llm.packing import assemble_sequences, best_fit_decreasing, pack
from tests.helpers import rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, fetch_sql_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def sequence_sizes(pieces) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    return list(sizes.values())


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_decreasing_matches_brute_force(case):
    window, lengths = case
    sequence_ids, offsets = best_fit_decreasing(np.array(lengths, int), window)
    free_space = defaultdict(lambda: window)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        best_fit = min(
            (space for space in free_space.values() if space >= lengths[i]),
            default=window,
        )
        assert free_space[sequence_ids[i]] == best_fit == window - offsets[i]
        free_space[sequence_ids[i]] -= lengths[i]


def test_sample_is_fully_packed_with_little_padding(spark, sample_dir, ids_of):
    packed_df = queries.packed_sequences(spark, sample_dir)
    tokenized_docs = [
        (doc_id, ids_of(text))
        for doc_id, text in fetch_sql_rows(
            sample_dir, "SELECT doc_id, text FROM documents"
        )
    ]
    assert rows_of(
        packed_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    ) == [
        (
            doc_id,
            start,
            min(2048, len(ids) - start),
            zlib.crc32(ids[start : start + 2048]),
            len(ids),
        )
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 2048)
    ]
    sizes = sequence_sizes(packed_df.collect())
    assert max(sizes) == 2048 and np.mean(sizes) > 0.99 * 2048


def test_documents_can_be_reconstructed_from_pieces(spark, ids_of):
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, random_text(rng, rng.choice([3, 20, 200]))) for n in range(200)),
        (-1, random_text(rng, 450_000)),
    ]
    pieces = pack(
        documents(spark, rows),
        queries.tokenizer_path(),
        100,
        1,
        tokens_held_at_once=1000,
    ).collect()
    parts_by_row = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        parts_by_row[piece.row_no, piece.doc_id].append(piece.ids)
    actual = Counter(
        (doc_id, b"".join(parts)) for (_, doc_id), parts in parts_by_row.items()
    )
    assert actual == Counter((doc_id, ids_of(text).tobytes()) for doc_id, text in rows)
    assert max(sequence_sizes(pieces)) == 100


@pytest.mark.parametrize(
    ("texts", "padding"), [(["a b", ""], []), (["a b c", ""], [9] * 11)]
)
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, ids_of, texts, padding
):
    pieces_df = pack(
        documents(spark, enumerate(texts), parts=1), queries.tokenizer_path(), 16, 1
    )
    (sequence,) = assemble_sequences(pieces_df, 16, pad_id=9).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *ids_of(texts[0]),
        1,
        *padding,
    ]
    assert sequence.piece_offsets == [0, sequence.n_tokens - 1]


def test_sequences_are_stable_across_actions_with_nondeterministic_input_order(spark):
    rng = random.Random(1)
    docs = documents(
        spark, ((doc_id, random_text(rng, 5)) for doc_id in range(100)), parts=1
    )
    random_order_df = docs.sortWithinPartitions(
        F.expr("reflect('java.lang.Math', 'random')")
    )
    sequences_df = assemble_sequences(
        pack(random_order_df, queries.tokenizer_path(), 64, 1), 64, pad_id=9
    )
    assert rows_of(sequences_df, "sequence_id", "ids") == rows_of(
        sequences_df, "sequence_id", "ids"
    )


def test_empty_table(spark):
    assert pack(documents(spark, []), queries.tokenizer_path(), 8, 1).collect() == []
