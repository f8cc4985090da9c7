"""Tests for the toxicity classifier, using texts with synthetic toxic words."""

import numpy as np
import pytest

from shelfcast.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.builders import frame, rows_to_dict
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_random_text

TOXIC_WORDS = ["zwoxyfjord", "quaxvyczek"]


def labelled(spark):
    texts = [
        make_random_text(n, 40) + f" {TOXIC_WORDS[n % 2]}" * (n % 5 == 0)
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(303)),
        (5, 0),
        (6, None),
        (None, 1),
        (999, 1),
    ]
    rows = [*enumerate([*texts, TOXIC_WORDS[0], None, ""]), (7, texts[7])]
    return make_documents(spark, rows, ["toxic", "key"]), frame(
        spark, "doc_id long, toxic int", labels
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(*labelled(spark))


def test_classifies_unseen_texts_and_misspellings(spark, model):
    clean_texts = [make_random_text(n, 40) for n in range(1000, 1050)]
    toxic_texts = [
        f"{make_random_text(7, 20)} {word}"
        for word in (*TOXIC_WORDS, "ZWOXYFJORDS!", "quaaxvyczek", "zwoxyfj0rd")
    ]
    toxic_texts.append(make_random_text(8, 30_000) + f" {TOXIC_WORDS[0]}" * 1000)
    scored_df = score_toxicity(
        make_documents(spark, enumerate(clean_texts + toxic_texts)), model
    )
    assert rows_to_dict(scored_df, "doc_id", "predicted") == dict(
        enumerate([0] * len(clean_texts) + [1] * len(toxic_texts))
    )


def test_edge_case_and_duplicate_rows_are_non_toxic_and_preserve_columns(spark, model):
    documents_df = make_documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")],
        ["score", "predicted"],
    )
    scores = [
        (row.text, row.score) for row in score_toxicity(documents_df, model).collect()
    ]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and len(set(scores)) == len(
        EDGE_CASE_TEXTS
    )
    assert all(0 <= score < 0.3 for _, score in scores)
    assert [row.score for row in drop_toxic(documents_df, model).collect()] == [
        "clash"
    ] * len(scores)


def test_model_is_independent_of_partitioning(spark, model):
    documents_df, labels_df = labelled(spark)
    np.testing.assert_array_equal(
        fit_toxicity_model(documents_df.coalesce(1), labels_df).embeddings,
        model.embeddings,
    )


def test_training_respects_max_examples(spark):
    single_example_model = fit_toxicity_model(
        *labelled(spark), ToxicitySettings(max_examples=1)
    )
    assert not single_example_model.embeddings.any()
