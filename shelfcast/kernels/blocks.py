"""Lossless column compression for models that make many passes over the same rows."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

ROWS_PER_BLOCK = 150_000
# Spark SQL type of a packed (dictionary-encoded and compressed) column.
PACKED_COLUMN_TYPE = "struct<codes: binary, levels: binary>"


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine `batches` into tables of roughly `ROWS_PER_BLOCK` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def find_run_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the indices of rows whose `keys` differ from the previous row. Nulls compare equal."""
    codes = [batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys]
    return np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))


def as_lists(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], name: str
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows by `keys` and collect the column `name` into a list per group.

    Only the last group of a batch is buffered, since it may continue in the next batch.
    """

    def collect_groups(rows: pa.RecordBatch, offsets: Sequence[int]) -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows[name])
        return rows.select(keys).take(offsets[:-1]).append_column(name, lists)

    buffer = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffer, batch])
        starts = find_run_starts(rows, keys)
        buffer = [rows.slice(starts[-1])]
        if len(starts) > 1:
            yield collect_groups(rows, starts)
    for rows in buffer:
        yield collect_groups(rows, [0, len(rows)])


def lists_to_column_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list position, using NaN for null.

    Spark transfers one list per row to Python several times faster than the same values as columns.
    """
    parts = [
        chunk.flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), -1).T
        for chunk in lists.chunks
        if len(chunk)
    ]
    return np.concatenate(parts, axis=1, out=np.empty((len(parts[0]), len(lists))))


def compress(values: np.ndarray) -> bytes:
    """Compress `values` with zstd and prefix the result with the uncompressed size in bytes."""
    return values.nbytes.to_bytes(8) + pa.compress(values.ravel(), "zstd", asbytes=True)


def decompress(data: bytes, dtype: np.dtype | type = float) -> np.ndarray:
    """Decompress the output of `compress` into a flat array."""
    return np.frombuffer(
        pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8]), "zstd"), dtype
    )


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a column of doubles into distinct values (levels) and per-row indices (codes)."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    return encoded.dictionary.to_numpy(), codes


def pack_encoded(levels: np.ndarray, codes: np.ndarray) -> dict[str, bytes]:
    """Compress the dictionary-encoded column `levels[codes]`. Unused levels are allowed."""
    return {"codes": compress(codes), "levels": compress(levels)}


def pack(values: np.ndarray) -> dict[str, bytes]:
    """Dictionary-encode and compress a column of doubles."""
    return pack_encoded(*encode(values))


def unpack(packed: Mapping[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a packed column into levels and codes. Its values are `levels[codes]`."""
    levels = decompress(packed["levels"])
    return levels, decompress(packed["codes"], np.min_scalar_type(len(levels)))


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield the rows of `batches` as lists of Python values, copying only one row at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield [value.as_py() for value in row]
