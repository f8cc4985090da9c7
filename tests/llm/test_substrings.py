"""Tests for substring deduplication against a brute-force reference that indexes every window."""

import random
from collections import Counter

import pytest

from shelfcast.llm import substrings
from shelfcast.llm.substrings import (
    remove_verified_paths,
    remove_repeated_spans,
    find_repeated_paths,
)
from tests.builders import frame, rows_to_dict
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_random_text, words_of


def reference_substring_dedup(rows, k):
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - k + 1):
            if (
                first_doc_by_window.setdefault(tuple(words[start : start + k]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(start, start + k))
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                *(w for i, w in enumerate(words) if i not in removed_positions),
            )
        )
    return results


@pytest.mark.parametrize(
    ("k", "bucket_bytes", "fan_out"),
    [(13, 6 << 20, 8192), (4, 2000, 8192), (4, 2000, 8)],
)
def test_span_removal_matches_reference(spark, k, bucket_bytes, fan_out):
    rng = random.Random(1)
    passage = make_random_text(1, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{make_random_text(n, n)}\n{passage}\t{make_random_text(-n - 50, 5)}"
            for n in range(2, 40)
        ),
        *(" ".join(rng.choices("aaab", k=60)) for _ in range(40)),
        make_random_text(99, 20_000),
        make_random_text(99, 19_000),
        f"{make_random_text(98, 30)} " * 2,
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    rows += rows[::7]
    documents = make_documents(
        spark, [*rows, (None, passage)], ["n_words", "row", "spans"]
    )
    deduped = remove_repeated_spans(
        documents, window_words=k, bucket_bytes=bucket_bytes, fan_out=fan_out
    )
    deduped = deduped.collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, *words_of(row.text)) for row in deduped
    ) == Counter([*reference_substring_dedup(rows, k), (None, 60, 0, *passage.split())])
    assert all(
        row.spans == "clash" and (row.n_removed or row.text in (*texts, passage))
        for row in deduped
    )


def test_repeated_paths_are_maximal_and_end_where_documents_diverge(spark):
    words = make_random_text(1, 1000).split()
    documents = make_documents(
        spark,
        [
            (1, " ".join(words)),
            (2, " ".join(["new", *words[:700], "edit", *words[701:]])),
        ],
    )
    paths = rows_to_dict(
        find_repeated_paths(documents), "doc_id start", "n_words origin_id origin_start"
    )
    assert paths == {(2, 1): (700, 1, 0), (2, 702): (299, 1, 701)}


def test_path_not_matching_origin_is_not_removed(spark):
    documents = make_documents(spark, [(1, "a b c"), (2, "x\n\ny a b z"), (3, "a B c")])
    schema = "doc_id long, start long, n_words long, origin_id long, origin_start long"
    deduped = remove_verified_paths(
        documents, frame(spark, schema, [(2, 2, 2, 1, 0), (3, 0, 3, 1, 0)])
    )
    assert rows_to_dict(deduped, "doc_id", "text") == {
        1: "a b c",
        2: "x\n\ny z",
        3: "a B c",
    }


def test_spans_of_heavily_duplicated_origin_are_verified_in_batches(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SPANS_PER_ROW", 5)
    words = make_random_text(1, 100).split()
    near_duplicates = [
        " ".join([*words[:n], f"edit{n}", *words[n + 1 :]]) for n in range(100)
    ]
    rows = list(
        enumerate(
            [
                " ".join(words),
                *near_duplicates,
                make_random_text(2, 30),
                make_random_text(2, 20),
            ]
        )
    )
    deduped = remove_repeated_spans(
        make_documents(spark, rows, ["part", "n_parts"])
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, *words_of(row.text)) for row in deduped
    ]
    assert sorted(actual) == reference_substring_dedup(rows, 13)
