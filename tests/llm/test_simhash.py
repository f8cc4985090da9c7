"""Tests that SimHash clusters match brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import xxhash

from shelfcast.llm import simhash
from shelfcast.llm.components import connected_components
from tests.builders import frame, rows_to_dict
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    find_component_roots,
    words_of,
)


def reference_simhash(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, radius=3):
    similar_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= radius
    )
    return find_component_roots(fingerprints, similar_pairs)


def test_fingerprints_and_clusters_match_reference_with_duplicates_and_edge_cases(
    spark,
):
    long_text = make_random_text(1, 20_000)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                long_text.upper() + " more",
                make_random_text(2, 300),
                "two words",
            ]
        ),
        (3, "one"),
    ]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    clusters = reference_clusters(fingerprints)
    result_df = simhash.cluster_near_duplicates(
        make_documents(spark, [*rows, (None, "one")], ["fingerprint", "root"])
    )
    actual_unsigned = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in result_df.collect()
    )
    assert actual_unsigned == Counter(
        [
            *((doc_id, fingerprints[doc_id], clusters[doc_id]) for doc_id, _ in rows),
            (None, fingerprints[3], 3),
        ]
    )
    assert (clusters[2], clusters[8], clusters[9], clusters[10]) == (0, 7, 9, 4)


def test_small_tiles_find_all_pairs_at_max_hamming_distance(spark):
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    while len(fingerprints) < 500:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        )
    signed_rows = [
        (n, value - (value >> 63 << 64)) for n, value in enumerate(fingerprints)
    ]
    result_df = simhash.cluster_fingerprints(
        frame(spark, "doc_id long, fingerprint long", signed_rows), 3, tile_size=1
    )
    assert rows_to_dict(result_df, "doc_id", "component_id") == reference_clusters(
        dict(enumerate(fingerprints))
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(100, 400)),
        (7, 7),
        (None, 100),
        (500, 100),
    ]
    actual = rows_to_dict(
        connected_components(frame(spark, "a long, b long", edges)), "node", "component"
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
