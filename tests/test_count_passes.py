"""Tests that the count model trains on packed row blocks."""

import pytest

from shelfcast.operators import counts


def test_fits_all_rows_from_packed_blocks(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = counts.materialize
    monkeypatch.setattr(
        counts,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    feature_exprs = (
        f"id % {n + 3} AS {name}" for n, name in enumerate(counts.COUNT_MODEL_FEATURES)
    )
    sales_expr = "id % 3 + id div 100000 + 9 * int(id = 5) AS sales"
    training_df = spark.range(0, 300_000, 1, 1).selectExpr(sales_expr, *feature_exprs)
    predictions_df = counts.fit_count_model(training_df).predict(training_df, ["sales"])
    predicted_total, actual_total = predictions_df.selectExpr(
        "sum(predictions)", "sum(sales)"
    ).first()
    assert predicted_total == pytest.approx(actual_total, rel=1e-6)
    assert [df.count() for df in materialized_dfs] == [2]
