"""Tests for Kneser-Ney models of synthetic languages, against the reference recursion and on unseen texts."""

import math
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm.language import (
    ALPHABET_SIZE,
    LanguageSettings,
    fit_language_models,
    identify_languages,
)
from tests.builders import frame, rows_to_dict
from tests.llm.corpus import make_documents, make_random_text, with_conflicting_columns

ALPHABETS = {"north": "aaakkrrtsn", "south": "aaoollmmsn", "east": "抹茶𠀀語文"}


def labelled(spark, rows):
    return with_conflicting_columns(
        frame(spark, "lang string, text string", rows), ["gram", "n"]
    )


def corpus(spark):
    rows = [
        (lang, make_random_text(n, 30, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(400)
    ]
    return labelled(spark, [*rows, (None, "zzz"), ("north", None), ("mute", "123")])


def test_identifies_unseen_texts_and_rejects_outliers(spark):
    models = fit_language_models(corpus(spark))
    expected_by_text = {
        make_random_text(n, 60, alphabet): (lang, False)
        for lang, alphabet in ALPHABETS.items()
        for n in (1000, 1001)
    }
    long_text = (
        make_random_text(1, 20, ALPHABETS["north"])
        + " "
        + make_random_text(2, 300_000, ALPHABETS["south"]).upper()
    )
    expected_by_text[long_text] = ("south", False)
    expected_by_text["kart zyx qwv jjj"] = ("north", True)
    expected_by_text |= dict.fromkeys([None, "", "12 ... 🍋"], ("und", True))
    documents = make_documents(
        spark,
        [*enumerate(expected_by_text)] * 2,
        ["lang", "score", "cross_entropy", "lang_pred"],
    )
    result_df = identify_languages(documents, models).distinct()
    assert rows_to_dict(result_df, "text", "lang_pred rejected") == expected_by_text
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in result_df.collect()
    )


def test_probabilities_match_kneser_ney_recursion(spark):
    models = fit_language_models(
        labelled(spark, [("only", "Abra, cadabra!")] * 2), LanguageSettings(order=3)
    )
    padded = "  abra cadabra "
    counts = {3: Counter([padded[i : i + 3] for i in range(len(padded) - 2)] * 2)}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        n1, n2 = (list(ngram_counts.values()).count(n) + 1 for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        lower_order_prob = compute_probability(ngram[1:])
        if not context_counts:
            return lower_order_prob
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        ) / sum(context_counts)

    bits = [-math.log2(compute_probability("  brax cab "[i : i + 3])) for i in range(9)]
    assert models.cross_entropies([b"", b"brax cab"])[1, 0] == pytest.approx(
        np.mean(bits)
    )


def test_pruned_model_respects_max_ngrams_and_stays_normalized(spark):
    models = fit_language_models(corpus(spark), LanguageSettings(max_ngrams=600))
    assert (
        0
        < sum(
            len(level.discounted.hashes) for levels in models.levels for level in levels
        )
        <= 600
    )
    ngrams = np.array(
        [[*map(ord, " aa"), code_point] for code_point in range(ALPHABET_SIZE)],
        np.uint32,
    )
    assert models.probabilities(ngrams).sum(axis=1)[1:] == pytest.approx(1)
