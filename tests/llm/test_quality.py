"""Tests for document metrics against a Python reference, and for host blocking on synthetic hosts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from shelfcast.llm.quality import evaluate_document_quality, compute_document_metrics
from tests.builders import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    with_conflicting_columns,
    words_of,
)


def measures_of(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_without_python_udfs_or_shuffle(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n", "#\t", " \n"], k=n)) for n in range(80)
    ]
    text_at_threshold = (
        f"{make_random_text(1, 5)} {make_random_text(2, 40)} {make_random_text(1, 5)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        text_at_threshold,
        f"{make_random_text(3, 50_000)} {make_random_text(3, 7)}",
    ]
    metrics_df = compute_document_metrics(
        make_documents(spark, enumerate(texts), ["words", "lines", "host"]), F.lit("a")
    )
    assert {row.doc_id: row[2:] for row in metrics_df.collect()} == dict(
        enumerate(map(measures_of, texts))
    )
    assert measures_of(text_at_threshold)[-2:] == (10, False)
    query = compute_document_metrics(
        spark.range(1).selectExpr("id doc_id", "string(id) text"), F.lit("a")
    )
    assert not any(
        operator in query._jdf.queryExecution().toString()
        for operator in ("Python", "Exchange")
    )


def test_blocks_host_only_with_sufficient_evidence(spark):
    host_counts = {f"fine{n}": (2, 38) for n in range(20)} | {
        "farm": (90, 10),
        "tiny": (2, 1),
        None: (30, 1),
    }
    rows = [
        (1, text, host)
        for host, (n_failed, n_passed) in host_counts.items()
        for text in ["x"] * n_failed + [make_random_text(1, 20)] * n_passed
    ]
    documents = with_conflicting_columns(
        frame(spark, "doc_id long, text string, site string", rows),
        ["kept", "host_rate"],
    )
    result_rows = evaluate_document_quality(documents, F.col("site")).collect()
    assert len(result_rows) == len(rows)
    assert Counter(row.host for row in result_rows if row.kept) == {
        h: n for h, (_, n) in host_counts.items() if h != "farm"
    }
    rates = {row.host: row.host_rate for row in result_rows}
    assert (
        0.05 < rates["fine0"] < rates["tiny"] < 0.5 < rates["farm"] < 0.9
        and rates[None] is None
    )
