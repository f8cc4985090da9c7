"""Tests that sequence packing places every token exactly once and that differencing keeps padding low."""

import os
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import jobs
from shelfcast.llm.packing import assemble_sequences, pack_windows, pack_documents
from shelfcast.llm.tokens import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_random_text


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        jobs.END_OF_DOCUMENT_ID,
    ]


@pytest.fixture(scope="module", params=[True, False], ids=["by word", "whole"])
def encoder(request):
    return Encoder(replace(jobs.load_word_tokenizer_config(), by_word=request.param))


EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    " ",
    "́",
    "'s",
    "'",
    "Σ",
    "İ",
    *"aÉßµ.,7",
    "<|endoftext|>",
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_tokenizer_ids(encoder, ids_of, texts):
    batches = [texts, texts[::-1]]
    encoded = encoder.encode([pa.array(batch).cast(pa.binary()) for batch in batches])
    for batch, (ids, counts) in zip(batches, encoded, strict=True):
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == list(map(ids_of, batch))


def test_differencing_matches_known_example_and_adds_window_when_over_capacity():
    lengths = [8, 7, 6, 5, 4]
    windows = [
        sorted(lengths[i] for i in window) for window in pack_windows(lengths, 16)
    ]
    assert sorted(windows) == [[4, 5, 7], [6, 8]]
    assert len(pack_windows(lengths, 15)) == 3


@settings(deadline=None)
@given(st.lists(st.integers(1, 32)))
def test_windows_contain_each_item_once_and_respect_capacity(lengths):
    windows = pack_windows(lengths, 32)
    assert sorted(index for window in windows for index in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[index] for index in window) <= 32 for window in windows)


def test_padding_stays_below_one_percent():
    lengths = random.Random(1).choices(range(1, 513), k=3000)
    assert sum(lengths) > 0.99 * 2048 * len(pack_windows(lengths, 2048))


def test_documents_round_trip_through_chunks_and_sequences(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        make_random_text(1, 3000),
        *(make_random_text(n, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    documents = make_documents(spark, rows, ["shard", "ids", "length"])

    def pack(df):
        return pack_documents(
            df,
            jobs.load_word_tokenizer_config(),
            capacity=64,
            max_piece=20,
            shard_bytes=5000,
        )

    chunks = pack(documents).collect()
    sequences = defaultdict(list)
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (chunk.offset, chunk.length) == (
            len(sequences[chunk.sequence_id]),
            len(ids),
        )
        sequences[chunk.sequence_id] += ids
        token_counts.update(
            (chunk.doc_id, chunk.doc_tokens, *token)
            for token in enumerate(ids, chunk.start)
        )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert max(map(len, sequences.values())) == 64

    assembled = assemble_sequences(pack(documents.coalesce(1)), capacity=64).collect()
    assert {row.sequence_id: row.input_ids for row in assembled} == {
        sequence_id: ids if len(ids).bit_count() == 1 else ids + [0] * (64 - len(ids))
        for sequence_id, ids in sequences.items()
    }
