"""Pack documents into training sequences using best-fit decreasing.

Documents longer than the context window are first split into window-sized pieces. The remaining pieces are assigned,
longest first, to the open sequence with the tightest fit, which a segment tree over the remaining capacities finds in
O(log(window)) time (Ding et al., "Fewer truncations improve language modeling", 2024). Documents that fit in one
window are never split.

Each task packs its own partition, a few thousand windows at a time. This is enough to eliminate almost all padding
without shuffling texts or tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_bytes,
    pack_lists,
    concat_ranges,
    row_slices,
    unpack_lists,
)
from feedloom.llm.bpe import ByteBpe, load_bpe
from feedloom.llm.documents import valid_utf8_text
from feedloom.llm.tasks import map_bounded_batches, broadcast_with_code
from feedloom.operators.sizing import estimate_input_bytes
from feedloom.scratch import materialize

MAX_BUFFERED_TOKENS = 4_000_000

_PIECE_SCHEMA = (
    "doc_id bigint, row_no bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "ids binary"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_TOKENS_PER_BATCH = 500_000
_MIN_BYTES_PER_TASK = 4 * 1024 * 1024
_IDS_PER_TASK = 2**33


class OpenBinIndex:
    """Segment tree that indexes partially filled sequences by remaining capacity."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest_room = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(window)]

    def add(self, sequence_id: int, capacity: int) -> None:
        self._sequences[capacity].append(sequence_id)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` tokens and return its id and capacity, or None if none fits."""
        if self._largest_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest_room[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._sequences[capacity].pop()
        self._refresh(capacity)
        return sequence_id, capacity

    def _refresh(self, capacity: int) -> None:
        tree = self._largest_room
        node = self._leaves + capacity
        tree[node] = capacity if self._sequences[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence id and offset of each piece of 1 to `window` tokens. Ties keep input order."""
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_bins, num_sequences = OpenBinIndex(window), 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, capacity = open_bins.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences += capacity == window
        sequence_ids[piece], offsets[piece] = sequence_id, window - capacity
        if capacity > length:
            open_bins.add(sequence_id, capacity - length)
    return sequence_ids, offsets


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    window: int,
    eos_id: int,
    tokens_held_at_once: int = MAX_BUFFERED_TOKENS,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and pack the tokens into sequences of at most `window` tokens.

    Returns one row per piece. `ids` (little-endian uint32) contains `length` of the document's `doc_tokens` tokens,
    beginning at `start`. The piece is placed at `offset` in sequence `sequence_id`. Sequence ids are unique but not
    consecutive. A null or empty text produces only `eos_id`. Rows with a null or duplicate `doc_id` are all packed
    and can be distinguished by `row_no`.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    bpe = broadcast_with_code(docs.sparkSession, load_bpe(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row_no = next_sequence_id = TaskContext.get().partitionId() * _IDS_PER_TASK
        for tokenized in _tokenize_batches(
            batches, bpe.value, eos_id, tokens_held_at_once
        ):
            for pieces in _pack_pieces(
                tokenized, window, next_row_no, next_sequence_id
            ):
                yield pieces
            next_row_no = next_row_no + tokenized.num_rows
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1

    input_df = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text())
    # Each task leaves a partially filled sequence, so limit the number of partitions for small inputs.
    max_partitions = min(
        estimate_input_bytes(docs) // _MIN_BYTES_PER_TASK + 1, 2**31 - 1
    )
    return map_bounded_batches(
        input_df.coalesce(max_partitions), pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `n_tokens`, `piece_offsets` and `ids`.

    `piece_offsets` marks the attention boundaries. `ids` is padded to `window` with `pad_id` unless the token count
    is already a power of two.
    """
    # A retried task may read its rows in a different order and pack them differently. Materialize the pieces so that
    # the shuffle cannot mix output from both attempts, which would drop some pieces and duplicate others.
    pieces = materialize(
        pieces.select("sequence_id", "offset", "length", "ids"), "pieces"
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(window - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)),
        padding,
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        ids.alias("ids"),
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], bpe: ByteBpe, eos_id: int, flush_threshold: int
) -> Iterator[pa.RecordBatch]:
    """Yield tokenized (`doc_id`, `ids`) batches, flushing the buffer once it reaches `flush_threshold` tokens."""
    buffer, buffered_tokens = [], 0
    for batch in batches:
        ids, offsets = bpe.encode(batch["text"])
        ids_with_eos = np.insert(ids.astype(_TOKEN_ID_DTYPE), offsets[1:], eos_id)
        id_lists = pack_lists(ids_with_eos, offsets + np.arange(len(offsets)))
        buffer.append(pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists}))
        buffered_tokens += len(ids_with_eos)
        if buffered_tokens >= flush_threshold:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_tokens = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_pieces(
    docs: pa.RecordBatch, window: int, first_row_no: int, first_sequence_id: int
) -> Iterator[pa.RecordBatch]:
    """Split and pack `docs`, yielding batches of pieces ordered by sequence id and offset."""
    ids, doc_offsets = unpack_lists(docs["ids"])
    doc_tokens = np.diff(doc_offsets)
    piece_counts = -(-doc_tokens // window)
    rows = offsets_to_row_indices(lengths_to_offsets(piece_counts))
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
    lengths = np.minimum(doc_tokens[rows] - starts, window)
    sequence_ids, offsets = best_fit_decreasing(lengths, window)
    order = np.lexsort((offsets, sequence_ids))
    for batch_slice in row_slices(
        lengths_to_offsets(lengths[order]), _MAX_TOKENS_PER_BATCH
    ):
        indices = order[batch_slice]
        tokens = ids[
            concat_ranges(
                doc_offsets[rows[indices]] + starts[indices], lengths[indices]
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(rows[indices]),
                "row_no": first_row_no + rows[indices],
                "start": starts[indices],
                "length": lengths[indices],
                "doc_tokens": doc_tokens[rows[indices]],
                "sequence_id": first_sequence_id + sequence_ids[indices],
                "offset": offsets[indices],
                "ids": pack_bytes(
                    tokens,
                    lengths_to_offsets(lengths[indices]) * _TOKEN_ID_DTYPE.itemsize,
                ).cast(pa.binary()),
            }
        )
