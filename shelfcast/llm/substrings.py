"""Deduplicate substrings across documents by compacting a word-level de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, and a document is
a walk along these edges.

1. Group edges by hash. An edge that occurs in several documents is a repeat, identified by its
   origin: the (document, position) of an occurrence in an earlier document.
2. Compact repeated edges into paths. A path continues through a node while the document and its
   origin follow the same outgoing edge, and ends where they diverge. Tasks compact short segments,
   which are then joined on their shared endpoints to form maximal paths.
3. Verify each path: the origin span and the span to remove must have the same SHA-256 digest, so
   an edge hash collision can never remove a word. A collision can cause a missed repeat, with a
   probability of about 1e-11 per window that does not grow with corpus size.

There is one edge per word, so edges are shuffled as packed columns rather than as rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfcast.llm.parcels import (
    FAN_OUT,
    PAYLOAD_SCHEMA,
    Exchange,
    unpack_records,
    set_held_flag,
    append_held_payloads,
)
from shelfcast.llm.text import (
    HASH_MULTIPLIER,
    estimate_shard_count,
    iter_chunks,
    to_utf8_bytes,
)
from shelfcast.operators.frames import broadcast_if_small
from shelfcast.runtime import materialize, materialize_and_clean_shuffle

BUCKET_BYTES = 6 << 20
EDGE_HASH_BITS = 56
EDGES_PER_SEGMENT = 256
SPANS_PER_ROW = 10_000
_BUCKET_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)
_WORD_AND_WHITESPACE_PATTERN = re.compile(rb"\S+\s*")
_FRAGMENT_COLUMNS = ("doc_id", "origin_id", "shift", "entry", "exit")
_ORIGIN_SPAN_COLUMNS = ("origin_start", "n_words")


def remove_repeated_spans(
    documents: DataFrame,
    *,
    window_words: int = 13,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller `doc_id`.

    Returns all rows and columns, with repeats removed from `text`, and `n_words` and `n_removed`
    added or replaced. Windows are matched against the original input, and repeats within a single
    document are kept. Retained words keep their trailing whitespace. A text with nothing to remove
    is unchanged, even if it is null, empty or shorter than a window. Duplicate rows get identical
    results. Rows with a null id are excluded from matching. If different texts share an id, some
    of their repeats may be missed.
    """
    paths = find_repeated_paths(
        documents, window_words=window_words, bucket_bytes=bucket_bytes, fan_out=fan_out
    )
    return remove_verified_paths(documents, paths)


def find_repeated_paths(
    documents: DataFrame,
    *,
    window_words: int = 13,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the unverified maximal paths that each document shares with an earlier one.

    Each row is a candidate match of `n_words` words between `doc_id` at word offset `start` and
    `origin_id` at `origin_start`. A task processes the edges of about `bucket_bytes` of text at a
    time and sends them to at most `fan_out` other tasks. With the defaults, edges need one shuffle
    round for up to 50 GB of text, and two for up to 400 TB.
    """
    exchange = Exchange(estimate_shard_count(documents, bucket_bytes), fan_out)

    def match_edges(bucket: pa.Table) -> pa.Table:
        return _match_bucket(bucket, exchange)

    docs_with_id = documents.where("doc_id IS NOT NULL")
    edges = docs_with_id.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).mapInArrow(
        partial(_partition_edges, window_words, exchange, bucket_bytes), PAYLOAD_SCHEMA
    )
    repeats = exchange.deliver(edges).applyInArrow(match_edges, PAYLOAD_SCHEMA)
    schema = ", ".join(f"{name} long" for name in _FRAGMENT_COLUMNS)
    fragments = materialize_and_clean_shuffle(
        exchange.deliver(repeats).applyInArrow(_compact_segments, schema)
    )
    return materialize_and_clean_shuffle(_join_fragments(fragments, window_words))


def remove_verified_paths(documents: DataFrame, paths: DataFrame) -> DataFrame:
    """Remove each span in `paths` whose SHA-256 digest matches that of its origin span."""
    # Both left joins use the full row struct, so Spark shuffles the texts once and reuses the exchange.
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    digests = _origins_with_spans(rows, paths).mapInArrow(
        _hash_origin_spans,
        "origin_id long, origin_start long, n_words long, digest binary",
    )
    candidates = paths.join(digests, ["origin_id", *_ORIGIN_SPAN_COLUMNS])
    spans = _collect_span_sets(
        candidates.groupBy("doc_id"), "start", "n_words", "digest"
    )
    with_spans = rows.join(spans, "doc_id", "left").select("row", "spans")
    schema = with_spans.selectExpr(
        "row", "0L AS n_words", "0L AS n_removed"
    ).schema.toNullable()
    deduplicated = with_spans.mapInArrow(_remove_spans_from_batches, schema)
    row_with_counts = (
        F.col("row")
        .withField("n_words", F.col("n_words"))
        .withField("n_removed", F.col("n_removed"))
    )
    return deduplicated.select(row_with_counts.alias("row")).select("row.*")


def _extract_edges(
    texts: Sequence[bytes], doc_ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, document id, position and independent partition hash of each `k`-word window."""
    hashes_by_doc = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    n_words = np.array([len(doc_hashes) for doc_hashes in hashes_by_doc])
    n_edges = np.maximum(n_words - k + 1, 0)
    position = np.arange(n_edges.sum()) - np.repeat(
        np.cumsum(n_edges) - n_edges, n_edges
    )
    window_starts = position + np.repeat(np.cumsum(n_words) - n_words, n_edges)
    word_hashes = np.concatenate(hashes_by_doc)

    def hash_windows(multiplier: np.uint64) -> np.ndarray:
        hashes = np.zeros(max(len(word_hashes) - k + 1, 0), np.uint64)
        for offset in range(k):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= multiplier
        return (hashes[window_starts] >> np.uint64(64 - EDGE_HASH_BITS)).view(np.int64)

    return (
        hash_windows(HASH_MULTIPLIER),
        np.repeat(doc_ids, n_edges),
        position,
        hash_windows(_BUCKET_MULTIPLIER),
    )


def _find_repeats(
    edge_hash: np.ndarray, doc_id: np.ndarray, position: np.ndarray, exchange: Exchange
) -> tuple[np.ndarray, pa.Table]:
    """Return indices of edges seen in an earlier document, and their matches partitioned by segment."""
    order = np.argsort(edge_hash)
    adjacent_duplicates = np.flatnonzero(np.diff(edge_hash[order]) == 0)
    is_shared = np.zeros(len(edge_hash), bool)
    is_shared[order[adjacent_duplicates]] = is_shared[
        order[adjacent_duplicates + 1]
    ] = True
    shared = np.flatnonzero(is_shared)
    shared = shared[np.lexsort((position[shared], doc_id[shared]))]
    _, first_indices, group_ids = np.unique(
        edge_hash[shared], return_index=True, return_inverse=True
    )
    origin = shared[first_indices[group_ids]]
    is_repeat = doc_id[origin] < doc_id[shared]
    repeats = shared[is_repeat]
    origin = origin[is_repeat]

    segment_key = doc_id[repeats] * 1_000_003 + position[repeats] // EDGES_PER_SEGMENT
    columns = [
        doc_id[repeats],
        position[repeats],
        doc_id[origin],
        position[origin] - position[repeats],
    ]
    return repeats, exchange.deal(
        segment_key.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(24), columns
    )


def _partition_edges(
    k: int, exchange: Exchange, slab_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition edges into buckets, matching repeats within each chunk map-side to reduce skew."""
    for batch in batches:
        for chunk in iter_chunks(batch["text"], slab_bytes):
            rows = batch[chunk].sort_by("doc_id")
            edge_hash, doc_id, position, bucket_key = _extract_edges(
                rows["text"].to_pylist(), rows["doc_id"].to_numpy(), k
            )
            repeats, matches = _find_repeats(edge_hash, doc_id, position, exchange)
            bucket_key, *columns = (
                np.delete(column, repeats)
                for column in (bucket_key, doc_id, position, edge_hash)
            )
            yield from set_held_flag(matches, held=True).to_batches()
            yield from exchange.deal(bucket_key, columns).to_batches()


def _match_bucket(bucket: pa.Table, exchange: Exchange) -> pa.Table:
    doc_id, position, edge_hash = unpack_records(bucket, n_columns=3)
    _, matches = _find_repeats(edge_hash, doc_id, position, exchange)
    return set_held_flag(append_held_payloads(matches, bucket), held=False)


def _compact_segments(bucket: pa.Table) -> pa.Table:
    """Merge consecutive edges with consecutive origins into fragments with entry and exit nodes."""
    doc_id, position, origin_id, shift = unpack_records(bucket, n_columns=4)
    order = np.lexsort((position, shift, origin_id, doc_id))
    path_keys = np.stack([doc_id[order], origin_id[order], shift[order]])
    position = position[order]
    is_boundary = (np.diff(path_keys) != 0).any(axis=0) | (np.diff(position) > 1)
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    return pa.table(
        [
            *(key[is_first] for key in path_keys),
            position[is_first],
            position[is_last] + 1,
        ],
        _FRAGMENT_COLUMNS,
    )


def _join_fragments(fragments: DataFrame, k: int) -> DataFrame:
    """Join fragments into maximal paths. A node that is both an entry and an exit is interior to a
    path; the remaining nodes are endpoints, which are paired in position order."""
    path_keys = ["doc_id", "origin_id", "shift"]
    outgoing = fragments.selectExpr(*path_keys, "entry AS node", "true AS is_left")
    incoming = fragments.selectExpr(*path_keys, "exit AS node", "true AS is_entered")
    endpoints = outgoing.join(incoming, [*path_keys, "node"], "full").where(
        "is_left IS NULL OR is_entered IS NULL"
    )
    paired = endpoints.withColumn(
        "last_node", F.lead("node").over(Window.partitionBy(*path_keys).orderBy("node"))
    )
    return paired.where("is_left").selectExpr(
        "doc_id",
        "node AS start",
        f"last_node - node + {k - 1} AS n_words",
        "origin_id",
        "node + shift AS origin_start",
    )


def _collect_span_sets(spans: GroupedData, *fields: str) -> DataFrame:
    return spans.agg(F.collect_set(F.struct(*fields)).alias("spans"))


def _origins_with_spans(rows: DataFrame, paths: DataFrame) -> DataFrame:
    """Pair each origin `row` with the `spans` that `paths` reference, up to about `SPANS_PER_ROW` per row.

    An origin with many near-duplicates is a hot key. Its spans are salted and its text is
    replicated for each salt value, so no single task has to collect or hash all of them.
    """
    spans = paths.selectExpr("origin_id AS doc_id", *_ORIGIN_SPAN_COLUMNS).distinct()
    salt_counts = spans.groupBy("doc_id").agg(
        F.ceil(F.count("*") / SPANS_PER_ROW).alias("n_parts")
    )
    hot_keys = broadcast_if_small(materialize(salt_counts.where("n_parts > 1")))

    unsalted_spans = _collect_span_sets(
        spans.join(hot_keys, "doc_id", "anti").groupBy("doc_id"), *_ORIGIN_SPAN_COLUMNS
    )
    unsalted = rows.join(unsalted_spans, "doc_id", "left").selectExpr(
        "if(spans IS NULL, NULL, row) AS row", "spans"
    )

    salt = F.pmod(F.xxhash64(*_ORIGIN_SPAN_COLUMNS), F.col("n_parts")).alias("part")
    salted_spans = _collect_span_sets(
        spans.join(hot_keys, "doc_id").groupBy("doc_id", salt), *_ORIGIN_SPAN_COLUMNS
    )
    replicated = rows.join(hot_keys, "doc_id").selectExpr(
        "*", "explode(sequence(0, n_parts - 1)) AS part"
    )
    return unsalted.union(
        replicated.join(salted_spans.hint("merge"), ["doc_id", "part"]).select(
            "row", "spans"
        )
    )


def _hash_span(words: Sequence[bytes], start: int, n_words: int) -> bytes:
    return hashlib.sha256(b" ".join(words[start : start + n_words])).digest()


def _hash_origin_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        origins = batch.drop_null()
        texts = origins["row"].field("text").cast(pa.large_binary())
        digest_rows = []
        for doc_id, text, spans in zip(
            origins["row"].field("doc_id").to_pylist(), texts, origins["spans"]
        ):
            words = (text.as_py() or b"").split()
            for span in spans.as_py():
                start = span["origin_start"]
                n_words = span["n_words"]
                if start + n_words <= len(words):
                    digest_rows.append(
                        {
                            "origin_id": doc_id,
                            **span,
                            "digest": _hash_span(words, start, n_words),
                        }
                    )
        if digest_rows:
            yield pa.RecordBatch.from_pylist(digest_rows)


def _remove_text_spans(
    text: bytes | None, spans: list[dict] | None
) -> tuple[bytes | None, int, int]:
    words = (text or b"").split()
    keep_mask = np.ones(len(words), bool)
    for span in spans or ():
        if _hash_span(words, span["start"], span["n_words"]) == span["digest"]:
            keep_mask[span["start"] : span["start"] + span["n_words"]] = False
    if not keep_mask.all():
        text = b"".join(
            compress(_WORD_AND_WHITESPACE_PATTERN.findall(text), keep_mask.tolist())
        ).rstrip()
    return text, len(words), len(words) - int(keep_mask.sum())


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rows = batch["row"]
        texts = rows.field("text").cast(pa.large_binary())
        results = (
            _remove_text_spans(text.as_py(), spans.as_py())
            for text, spans in zip(texts, batch["spans"])
        )
        cleaned_texts, n_words, n_removed = zip(*results)
        fields = rows.flatten()
        index = rows.type.get_field_index("text")
        fields[index] = pa.array(cleaned_texts, pa.large_binary()).cast(
            fields[index].type, safe=False
        )
        row = pa.StructArray.from_arrays(fields, fields=list(rows.type))
        yield pa.record_batch(
            {"row": row, "n_words": pa.array(n_words), "n_removed": pa.array(n_removed)}
        )
