"""End-to-end tests for the corpus jobs and pipeline on full and empty tables."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfcast.llm import jobs, jobs_sql
from tests.builders import frame
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text, with_conflicting_columns

EXPECTED_SQL = {
    jobs.warc_round_trip: jobs_sql.ARCHIVED_PAGES_SQL,
    jobs.nearest_vectors: jobs_sql.NEAREST_VECTORS_SQL,
    jobs.substring_dedup: jobs_sql.KEPT_WORDS_SQL,
}
STANDALONE_JOBS = [
    jobs.host_quality,
    jobs.warc_round_trip,
    jobs.nearest_vectors,
    jobs.url_verdicts,
    jobs.document_languages,
]


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def held_out(result_df, data_dir, label_table):
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(pd.read_parquet(f"{data_dir}/{label_table}.parquet"))
        .query("held_out")
    )


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(sample_dir, EXPECTED_SQL[job]))


@pytest.mark.parametrize(
    "job", [*STANDALONE_JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_toxicity_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    predictions = held_out(
        jobs.toxicity_scores(spark, sample_dir), sample_dir, "labels"
    )
    assert (predictions.predicted == predictions.toxic).mean() > 0.93
    assert predictions.query("toxic == 1").predicted.mean() > 0.75


def test_language_identification_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = held_out(
        jobs.document_languages(spark, sample_dir), sample_dir, "documents"
    )
    assert (predictions.lang_pred == predictions.lang).mean() > 0.98


def test_pipeline_stages_handle_edge_cases_and_preserve_columns(spark, tmp_path):
    # The toxic word is made up for this test.
    passage = make_random_text(500, 60)
    toxic_suffix = " zwoxyfjord" * 3
    texts = [make_random_text(n, 50) + toxic_suffix * (n % 4 == 0) for n in range(80)]
    texts += [
        passage,
        passage.upper(),
        f"{make_random_text(501, 70)}\n{passage}",
        make_random_text(500, 20),
        make_random_text(502, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, [None, "web"][n % 2], len(text or "")) for n, text in enumerate(texts)
    ]
    documents = frame(
        spark,
        "doc_id long, text string, source string, n_chars long",
        [*rows, *rows[:9], (None,) * 4],
    )
    documents = with_conflicting_columns(
        documents, ["score", "component_id", "n_removed", "others", "copies", "ids"]
    )
    pd.DataFrame({"doc_id": range(80), "toxic": [1, 0, 0, 0] * 20}).to_parquet(
        tmp_path / "labels.parquet"
    )

    results, columns = {}, documents.columns
    for name, stage in corpus_pipeline.STAGES:
        assert documents.columns == columns
        stage(spark, documents, str(tmp_path)).write.parquet(str(tmp_path / name))
        documents, results[name] = spark.read.parquet(
            str(tmp_path / name)
        ), pd.read_parquet(tmp_path / name)

    non_toxic_ids = set(range(len(texts))) - set(range(0, 80, 4))
    assert set(results["toxicity"].doc_id.dropna()) == non_toxic_ids
    assert sorted(results["simhash_near_dedup"].doc_id) == sorted(
        non_toxic_ids - {81, 86, 87}
    )
    deduped = results["substring_dedup"].set_index("doc_id")
    assert set(deduped.index) == non_toxic_ids - {81, 83, 86, 87}
    assert (deduped.text[80], deduped.text[82], deduped.n_chars[82]) == (
        passage,
        make_random_text(501, 70),
        len(make_random_text(501, 70)),
    )
    assert results["mixing"].doc_id.value_counts().max() == 2
    np.testing.assert_array_equal(
        np.sort(results["packing"].query("start == 0").doc_id),
        np.sort(results["mixing"].doc_id),
    )
