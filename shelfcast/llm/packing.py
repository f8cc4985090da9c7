"""Pack tokenised documents into training sequences by Karmarkar-Karp multiway differencing.

Documents are split into pieces, which are hash-partitioned into shards of bounded size. Each
shard is bin-packed into context windows of near-equal length, starting from the minimum possible
count and adding windows until none exceeds capacity. Token ids are shuffled only once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import (
    limit_arrow_batch_size,
    estimate_shard_count,
    iter_chunks,
    to_utf8_bytes,
)
from shelfcast.llm.tokens import Encoder, TokenizerConfig

CHUNK_BYTES = 2 << 20
CHUNKS_PER_GROUP = 16
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PACKED_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame,
    tokenizer_config: TokenizerConfig,
    *,
    capacity: int = 2048,
    max_piece: int = 512,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenise every row and pack all tokens into sequences of at most `capacity` tokens.

    A document first fills whole sequences. The remainder stays one piece if it has at most
    `max_piece` tokens and is split otherwise: short pieces pack tighter, long ones keep more context.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens`, `ids` (little-endian unsigned 32-bit), `sequence_id` and `offset` in the sequence.
    Sequence ids are unique but not consecutive. A null or empty text yields only the end token.
    Duplicate rows are each packed, null ids are preserved, and other columns are ignored. The
    result does not depend on the order or partitioning of the rows.
    """
    if min(capacity, max_piece) < 1:
        raise ValueError("capacity and max_piece must be at least 1")

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunks in batched(_rechunk_batches(batches), CHUNKS_PER_GROUP):
            encoder = encoder or Encoder(tokenizer_config)
            for chunk, (ids, token_counts) in zip(
                chunks, encoder.encode([chunk["text"] for chunk in chunks])
            ):
                yield _split_into_pieces(
                    chunk["doc_id"], ids, token_counts, capacity, max_piece
                )
        pa.default_memory_pool().release_unused()

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, tokenizer_config.id_type)

    texts = limit_arrow_batch_size(documents).select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    shard = F.pmod(
        F.xxhash64("doc_id", "start", "ids"),
        F.lit(estimate_shard_count(documents, shard_bytes)),
    )
    pieces = texts.mapInArrow(encode_and_split, _PIECE_SCHEMA).withColumn(
        "shard", shard
    )
    return pieces.groupBy("shard").applyInArrow(pack_shard, _PACKED_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into rows of `sequence_id`, `n_tokens`, `piece_offsets` and `input_ids`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """

    @F.arrow_udf("array<int>")
    def concat_and_pad(sequences: pa.Array) -> pa.Array:
        rows = (np.frombuffer(b"".join(parts.as_py()), "<i4") for parts in sequences)
        return pa.array(
            [_pad_sequence(ids, capacity, pad_id) for ids in rows], pa.list_(pa.int32())
        )

    pieces_by_sequence = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
    )
    return pieces_by_sequence.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("piece_offsets"),
        concat_and_pad("parts.ids").alias("input_ids"),
    )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack `lengths`, each at most `capacity`, into balanced windows and return the indices in each."""
    full_windows = [
        [index] for index, length in enumerate(lengths) if length == capacity
    ]
    items = {index: length for index, length in enumerate(lengths) if length < capacity}
    windows, n_windows, excess = [], 0, sum(items.values())
    while excess:
        n_windows += -(-excess // capacity)
        windows = _partition_by_differencing(items, n_windows)
        excess = sum(max(load - capacity, 0) for load, _ in windows)
    return full_windows + [members for _, members in windows]


def _partition_by_differencing(
    items: dict[int, int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into `n_windows` (load, members) pairs by the largest differencing method.

    Each item starts as a partial partition. The two with the largest load difference are merged,
    pairing the most loaded windows with the least loaded, until one partition remains. A partition
    is stored as a heap of its non-empty windows.
    """
    queue = [
        (-length, index, length, [(length, [index])]) for index, length in items.items()
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, partition_id, max_load, windows = heapq.heappop(queue)
        _, _, other_max_load, other_windows = heapq.heappop(queue)
        max_load = max(max_load, other_max_load)
        if len(other_windows) > len(windows):
            windows, other_windows = other_windows, windows
        other_windows.sort(reverse=True)
        for position in range(n_windows - len(windows), len(other_windows)):
            load, members = heapq.heappop(windows)
            other_load, other_members = other_windows[position]
            other_windows[position] = (load + other_load, members + other_members)
            max_load = max(max_load, load + other_load)
        for window in other_windows:
            heapq.heappush(windows, window)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(queue, (min_load - max_load, partition_id, max_load, windows))
    return queue[0][3]


def _rechunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `CHUNK_BYTES`, regardless of the input batch size."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        *full_chunks, last_chunk = (
            rows[chunk] for chunk in iter_chunks(rows["text"], CHUNK_BYTES)
        )
        pending = [last_chunk]
        yield from full_chunks
    yield from pending


def _piece_lengths(n_tokens: int, capacity: int, max_piece: int) -> list[int]:
    n_full, remainder = divmod(n_tokens, capacity)
    n_parts = -(-remainder // max_piece)
    return [capacity] * n_full + [
        (remainder + part) // n_parts for part in range(n_parts)
    ]


def _serialize_pieces(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.array(
        [piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])],
        pa.binary(),
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    token_counts: np.ndarray,
    capacity: int,
    max_piece: int,
) -> pa.RecordBatch:
    lengths_by_doc = [
        _piece_lengths(count, capacity, max_piece) for count in token_counts.tolist()
    ]
    lengths = np.concatenate(lengths_by_doc)
    doc_indices = np.repeat(
        np.arange(len(lengths_by_doc)),
        [len(piece_lengths) for piece_lengths in lengths_by_doc],
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": np.cumsum(lengths)
            - lengths
            - (np.cumsum(token_counts) - token_counts)[doc_indices],
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": _serialize_pieces(ids, lengths),
        }
    )


def _pack_shard(shard: pa.Table, capacity: int, id_type: np.dtype) -> pa.Table:
    pieces = shard.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    lengths = pieces["length"].to_numpy()
    sequence_ids, offsets = np.empty((2, len(pieces)), np.int64)
    first_id = shard["shard"][0].as_py() << 32
    for sequence_id, piece_indices in enumerate(
        pack_windows(lengths.tolist(), capacity), first_id
    ):
        piece_indices.sort()
        sequence_ids[piece_indices] = sequence_id
        offsets[piece_indices] = (
            np.cumsum(lengths[piece_indices]) - lengths[piece_indices]
        )
    ids = np.frombuffer(b"".join(pieces["ids"].to_pylist()), id_type).astype("<u4")
    packed_columns = {
        "ids": _serialize_pieces(ids, lengths),
        "sequence_id": sequence_ids,
        "offset": offsets,
    }
    return pa.table(
        {name: pieces[name] for name in ("doc_id", "start", "length", "doc_tokens")}
        | packed_columns
    )


def _pad_sequence(ids: np.ndarray, capacity: int, pad_id: int) -> np.ndarray:
    return (
        ids
        if len(ids).bit_count() == 1
        else np.pad(ids, (0, capacity - len(ids)), constant_values=pad_id)
    )
