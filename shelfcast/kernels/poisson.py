"""Per-partition aggregation of the Poisson regression loss."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfcast.kernels.blocks import (
    PACKED_COLUMN_TYPE,
    lists_to_column_matrix,
    iter_blocks,
    coalesce_batches,
    pack,
    unpack,
)

BLOCK_SCHEMA = (
    f"n_rows long, sold double, record double, columns array<{PACKED_COLUMN_TYPE}>"
)


def pack_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into `BLOCK_SCHEMA` blocks. `inputs` contains the units sold, then the model features."""
    for table in coalesce_batches(batches):
        values = lists_to_column_matrix(table["inputs"])
        sales = values[0]
        columns = list(map(pack, values))
        yield pa.record_batch(
            {
                "n_rows": [len(table)],
                "sold": [sales.sum()],
                "record": [sales.max()],
                "columns": [columns],
            }
        )


def add_up_loss(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the loss, gradient and Hessian at `weights`, flattened into a `total` column indexed by `cell`."""
    totals = np.zeros(1 + len(weights) + len(weights) ** 2)
    for (columns,) in iter_blocks(batches):
        values = np.array(
            [levels.take(codes) for levels, codes in map(unpack, columns)]
        )
        sales, features = values[0], values[1:]
        # An oversized optimizer step overflows and is then rejected based on its loss.
        with np.errstate(over="ignore", invalid="ignore"):
            linear_predictor = weights @ features
            expected = np.exp(linear_predictor)
            loss, hessian = (expected - sales * linear_predictor).sum(), (
                features * expected
            ) @ features.T
            totals += np.concatenate(
                [[loss], features @ (expected - sales), hessian.ravel()]
            )
    yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})
