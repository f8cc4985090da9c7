"""Tests that threshold-based top-k search matches brute-force scoring of all pairs."""

import random

import pytest

from shelfcast.llm.search import quantize, top_k
from tests.builders import frame, rows_to_dict
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(query_ids, vectors, k):
    ranks = {}
    for query_id in query_ids:
        scores = {
            vec_id: min(
                max(sum(a * b for a, b in zip(vectors[query_id], vector)), -(2**63)),
                2**63 - 1,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_hits = sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
        ranks |= {(query_id, rank): hit for rank, hit in enumerate(top_hits, 1)}
    return ranks


@pytest.mark.parametrize(("n_lists", "block_size"), [(2, 8192), (5, 40)])
def test_top_k_matches_reference_with_ties_duplicates_and_edge_cases(
    spark, n_lists, block_size
):
    rng = random.Random(1)
    vectors = {
        n: [rng.randint(-4, 4) for _ in range(12)] if n % 3 else [2] * 12
        for n in range(300)
    }
    vectors |= {300: [0] * 12, 310: [], 311: [9, 9]}
    edge_case_rows = [
        (1, vectors[1]),
        (2, [-9] * 12),
        (320, None),
        (330, [1, None]),
        (None, [4] * 12),
    ]
    df = with_conflicting_columns(
        frame(spark, SCHEMA, [*vectors.items(), *edge_case_rows]),
        ["cutoff", "score", "row_block"],
    )
    result_df = top_k(
        df.where("vec_id % 10 = 0"), df, 5, n_lists=n_lists, block_size=block_size
    )
    assert rows_to_dict(result_df, "query_id rank", "vec_id score") == reference_top_k(
        range(0, 320, 10), vectors, 5
    )


def test_large_scores_are_exact_and_all_neighbors_are_returned_when_fewer_than_k(spark):
    vectors = {
        0: [2**30 + 1, 1],
        1: [2**30 + 1, 2],
        2: [2**30 + 1, 3],
        3: [2**62, 0],
        4: [-(2**62), 0],
    }
    df = frame(spark, SCHEMA, list(vectors.items()))
    assert rows_to_dict(
        top_k(df, df), "query_id rank", "vec_id score"
    ) == reference_top_k(vectors, vectors, 10)


def test_quantize_floors_values_and_returns_null_for_non_finite_input(spark):
    vectors = [[0.5, -0.0001], None, [1.0, None], [float("nan")], [float("-inf")]]
    result_df = frame(
        spark, "n int, x array<float>", list(enumerate(vectors))
    ).withColumn("x", quantize("x"))
    assert rows_to_dict(result_df, "n", "x") == {
        0: [512, -1],
        1: None,
        2: None,
        3: None,
        4: None,
    }
