"""Tests that approximate aggregates stay within their stated error bounds."""

from shelfcast.plans.demand import approx_items_sold
from shelfcast.plans.demand_sql import EXACT_ITEMS_SOLD_SQL
from tests.compare import assert_same_rows, connect, run_sql


def test_approx_items_sold_is_within_five_percent_or_two_items(spark, compared_dir):
    estimated = approx_items_sold(spark, compared_dir).toArrow()
    exact = run_sql(compared_dir, EXACT_ITEMS_SOLD_SQL)
    assert_same_rows(
        estimated.drop_columns("n_items_sold"), exact.drop_columns("n_items_sold")
    )
    joined_pdf = estimated.to_pandas().merge(
        exact.to_pandas(), on=["level", "key1", "key2", "wm_yr_wk"]
    )
    assert joined_pdf.n_items_sold_x.min() >= 1
    assert (
        (joined_pdf.n_items_sold_x - joined_pdf.n_items_sold_y).abs()
        <= (0.05 * joined_pdf.n_items_sold_y).clip(2)
    ).all()
