"""Tests that the exchange routes every record to its bucket, regardless of the number of shuffle hops."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.parcels import (
    PAYLOAD_SCHEMA,
    Exchange,
    unpack_records,
    set_held_flag,
)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), *[st.integers(-(2**63), 2**63 - 1)] * 2)))
def test_records_round_trip_through_payloads(records):
    buckets, *columns = np.array(records, np.int64).reshape(-1, 3).T
    unpacked = unpack_records(Exchange(4).deal(buckets, columns), n_columns=2)
    assert list(zip(*unpacked)) == [
        record[1:] for record in sorted(records, key=lambda record: record[0])
    ]


@pytest.mark.parametrize(
    ("n_buckets", "n_hops"), [(1, 1), (8192, 1), (8193, 2), (17_000_000, 2), (2**39, 3)]
)
def test_payload_count_is_bounded_by_fan_out_for_any_bucket_count(n_buckets, n_hops):
    exchange = Exchange(n_buckets)
    hashes = np.random.default_rng(0).integers(2**62, size=50_000)
    payloads = exchange.deal(hashes, [hashes])
    assert len(exchange.spans) == n_hops and len(payloads) <= exchange.fan_out


def test_three_hop_exchange_delivers_records_once_and_skips_held_payloads(spark):
    exchange = Exchange(50, fan_out=4)
    values = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, size=2000)
    payload_tables = [
        exchange.deal(batch, [batch, ~batch])
        for batch in np.split(values, [0, 1, 700, 1500])
    ]
    payloads_df = spark.createDataFrame(
        pa.concat_tables(
            [*payload_tables, set_held_flag(payload_tables[2], held=True)]
        ),
        PAYLOAD_SCHEMA,
    )

    def unpack(bucket_payloads: pa.Table) -> pa.Table:
        value, complement = unpack_records(bucket_payloads, n_columns=2)
        return pa.table(
            {
                "bucket": pa.repeat(bucket_payloads["bucket"][0], len(value)),
                "a": value,
                "b": complement,
            }
        )

    result_rows = (
        exchange.deliver(payloads_df)
        .applyInArrow(unpack, "bucket long, a long, b long")
        .collect()
    )
    assert sorted(map(tuple, result_rows)) == sorted(
        (value % 50, value, ~value) for value in values.tolist()
    )


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        Exchange(10, fan_out=1)
