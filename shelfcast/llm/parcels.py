"""Shuffle large numbers of small integer records as compressed payloads rather than as rows.

A Spark row costs tens of bytes and about a microsecond. A payload (the `parcel` column) holds all
records that a task sends to one destination, in a columnar layout. Each column is split into byte
planes, so the unused high bytes compress to almost nothing.

Partitioning directly into millions of buckets would leave one record in each payload. Instead,
records are radix-partitioned over multiple hops, each narrowing the bucket range of a payload.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from shelfcast.llm.text import iter_runs

FAN_OUT = 8192
# A `held` payload belongs to the next exchange and passes through the current one without being unpacked.
PAYLOAD_SCHEMA = "bucket long, parcel array<binary>, held boolean"


@dataclass(frozen=True)
class Exchange:
    """Shuffles records into `n_buckets` in the fewest hops that limit each sender to `fan_out` payloads."""

    n_buckets: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError(f"fan_out must be at least 2, not {self.fan_out}")

    @property
    def spans(self) -> list[int]:
        """The number of consecutive buckets that a payload covers at each hop. The last is 1."""
        n_hops = next(n for n in count(1) if self.fan_out**n >= self.n_buckets)
        radix = min(math.ceil(self.n_buckets ** (1 / n_hops)), self.fan_out)
        return [radix**n for n in reversed(range(n_hops))]

    def deal(self, hashes: np.ndarray, columns: Sequence[np.ndarray]) -> pa.Table:
        """Partition 64-bit integer records into first-hop payloads. Equal `hashes` reach the same bucket.

        The first column is delta-encoded, so it compresses best in ascending order.
        """
        buckets = (hashes % self.n_buckets).view(np.int64)
        return _pack_payloads(
            buckets, columns, self.spans[0], sender=int(buckets.sum())
        )

    def deliver(self, payloads: DataFrame) -> GroupedData:
        """Shuffle the payloads from `deal` through all hops and group them by destination bucket."""
        for span, next_span in pairwise(self.spans):
            payloads = payloads.groupBy("bucket").applyInArrow(
                _make_repacker(span, next_span), PAYLOAD_SCHEMA
            )
        return payloads.groupBy("bucket")


def set_held_flag(payloads: pa.Table, *, held: bool) -> pa.Table:
    """Set `held` to defer `payloads` to the next exchange, or clear it to release them."""
    return payloads.select(["bucket", "parcel"]).append_column(
        "held", pa.repeat(held, len(payloads))
    )


def append_held_payloads(payloads: pa.Table, incoming: pa.Table) -> pa.Table:
    """Return `payloads` with the held payloads from `incoming` appended."""
    return pa.concat_tables(
        [payloads, incoming.filter(incoming["held"]).cast(payloads.schema)]
    )


def unpack_records(payloads: pa.Table, n_columns: int) -> list[np.ndarray]:
    """Decode the payloads that are not held into one array per column."""
    decompressor = zstandard.ZstdDecompressor()
    columns = [[np.empty(0, np.int64)] for _ in range(n_columns)]
    for payload in _released_payloads(payloads):
        for index, compressed in enumerate(payload.as_py()):
            planes = np.frombuffer(
                decompressor.decompress(compressed), np.uint8
            ).reshape(8, -1)
            values = np.stack(planes, axis=1).view(np.int64).ravel()
            columns[index].append(values if index else np.cumsum(values))
    return [np.concatenate(parts) for parts in columns]


def _released_payloads(payloads: pa.Table) -> pa.ChunkedArray:
    return payloads["parcel"].filter(~payloads["held"].to_numpy())


def _pack_payloads(
    buckets: np.ndarray, columns: Sequence[np.ndarray], span: int, sender: int
) -> pa.Table:
    """Build one payload per range of `span` buckets.

    If `span` exceeds 1, each record's offset in the range is appended as the last column. Senders
    are spread across the range, so an intermediate bucket holds no more data than a final one.
    """
    if span > 1:
        buckets, bucket_offsets = np.divmod(buckets, span)
        columns = [*columns, bucket_offsets]
    compressor = zstandard.ZstdCompressor(level=1)
    sort_indices = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    destinations, payloads = [], []
    for run in iter_runs(buckets[sort_indices]):
        first, *others = (column[sort_indices[run]] for column in columns)
        planes = (
            values.view(np.uint8).reshape(-1, 8).T
            for values in (np.diff(first, prepend=0), *others)
        )
        destinations.append(buckets[sort_indices[run.start]] * span + sender % span)
        payloads.append(
            [compressor.compress(np.ascontiguousarray(plane)) for plane in planes]
        )
    packed = {
        "bucket": pa.array(destinations, pa.int64()),
        "parcel": pa.array(payloads, pa.list_(pa.binary())),
    }
    return set_held_flag(pa.table(packed), held=False)


def _make_repacker(span: int, next_span: int) -> Callable[[pa.Table], pa.Table]:
    def repack(incoming: pa.Table) -> pa.Table:
        if not len(payloads := _released_payloads(incoming)):
            return incoming
        *columns, bucket_offsets = unpack_records(incoming, n_columns=len(payloads[0]))
        bucket = incoming["bucket"][0].as_py()
        return append_held_payloads(
            _pack_payloads(
                bucket - bucket % span + bucket_offsets,
                columns,
                next_span,
                sender=bucket,
            ),
            incoming,
        )

    return repack
