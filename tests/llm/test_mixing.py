"""Tests for data mixing: hand-computed source targets and sampling properties."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from tests.builders import frame
from tests.llm.corpus import make_random_text, with_conflicting_columns

SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_budget_and_takes_full_epochs_first(spark):
    sources = ["B"] * 10 + ["a"] * 100 + ["é"] * 90 + [None] * 99
    rows = [(n, source, make_random_text(n, 10)) for n, source in enumerate(sources)]
    rows += [rows[-1], (None, "a", None), (900, "a", "")]
    documents = with_conflicting_columns(
        frame(spark, SCHEMA, rows), ["size", "weight", "copies", "row"]
    )
    plan = plan_mix(documents, cyclic_weights([5, 2, 1]))
    plan_rows = plan.collect()

    # Of the 4500-word budget, B and null are capped at twice their size; the other two split the rest 2:1.
    targets = {"B": 200, None: 2000, "a": 2300 * 2 / 3, "é": 2300 / 3}
    assert len(plan_rows) == len(rows)
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    for source, expected_copies in {
        "B": {2},
        None: {2},
        "a": {1, 2},
        "é": {0, 1},
    }.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert {row.copies for row in source_rows} == expected_copies
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 5

    assert Counter(
        plan_mix(documents.coalesce(1), cyclic_weights([5, 2, 1])).collect()
    ) == Counter(plan_rows)
    mixed_df = apply_mix(documents, plan)
    assert mixed_df.columns == documents.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )


def test_sampling_is_weighted_by_quality(spark):
    rows = [
        *((n, "web", "word") for n in range(3000)),
        (-1, "unwanted", make_random_text(1, 27_000)),
    ]
    quality = F.expr("array(4D, 1D, double('nan'))[pmod(doc_id, 3)]")
    plan = plan_mix(
        frame(spark, SCHEMA, rows),
        named_weights({"web": 1}),
        quality=quality,
        budget_share=0.01,
    )
    sample_counts = Counter(
        row.doc_id % 3 for row in plan.where("copies > 0").collect()
    )
    assert (
        sample_counts.total() == 300
        and not sample_counts[2]
        and 2.5 < sample_counts[0] / sample_counts[1] < 5.5
    )
