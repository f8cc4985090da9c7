"""A global Poisson regression of expected sales across all stores.

Sales levels are log-transformed, so the model is multiplicative: its predictions scale with the
series and are never negative.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.functions.arrays import array_of
from shelfcast.kernels.poisson import BLOCK_SCHEMA, add_up_loss, pack_terms
from shelfcast.operators.frames import summarize
from shelfcast.operators.models import ExpressionModel
from shelfcast.runtime import materialize


def _log_level(*means: str) -> str:
    """Return SQL for the log of the first non-null mean, offset to stay finite for near-zero sales."""
    return f"ln(greatest(coalesce({', '.join(means)}, 1D), 0D) + 0.05D)"


# Fallback order, from most recent to most general, so that a new series or store still gets a level.
_LEVEL_FEATURES = (
    "rolling_mean_dayofweek",
    "rolling_mean_7_28",
    "rolling_mean_28_90",
    "avg_snap",
    "avg_item_state",
    "avg_dept_state",
)
_TERMS = {
    "intercept": "1D",
    "weekday_level": _log_level(*_LEVEL_FEATURES),
    "recent_level": _log_level(*_LEVEL_FEATURES[1:]),
    "quarter_level": _log_level(*_LEVEL_FEATURES[2:]),
    "usual_level": _log_level(*_LEVEL_FEATURES[3:]),
    "discount": "tanh(coalesce(price_mean, 0D))",
    "price_cut": "tanh(coalesce(price_last_week, 0D))",
    "benefit_day": "coalesce(double(snap), 0D)",
    "friday": "double(dayofweek <=> 4)",
    "weekend": "coalesce(double(dayofweek >= 5), 0D)",
}
COUNT_MODEL_FEATURES = (
    *_LEVEL_FEATURES,
    "price_mean",
    "price_last_week",
    "snap",
    "dayofweek",
)


@dataclass(frozen=True)
class CountModel:
    """Fitted weights per term. Predictions are capped at `record`, the maximum daily sales seen in any series."""

    weights: Mapping[str, float]
    record: float
    features: tuple[str, ...] = COUNT_MODEL_FEATURES

    def predict(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """See `Model.predict`."""
        linear_predictor = " + ".join(
            f"{weight!r}D * {_TERMS[name]}" for name, weight in self.weights.items()
        )
        return ExpressionModel(
            f"least(exp({linear_predictor}), {self.record!r}D)", self.features
        ).predict(rows, keep)


def fit_count_model(
    rows: DataFrame, ridge: float = 1e-5, tolerance: float = 1e-8, max_passes: int = 200
) -> CountModel:
    """Fit the model to all `rows`, weighted equally. Negative sales (returns) are clipped to 0.

    Each pass computes the loss, gradient and Hessian in one aggregation. A Newton step that fails
    to reduce the loss is halved, so the fit converges even with extreme outliers such as bulk orders;
    MLlib's solver has no such safeguard.
    """
    terms = rows.selectExpr(
        f"{array_of(['greatest(sales, 0D)', *_TERMS.values()])} AS inputs"
    )
    blocks = materialize(terms.mapInArrow(pack_terms, BLOCK_SCHEMA))
    total_sales, n_rows, max_sales = blocks.selectExpr(
        "sum(sold)", "sum(n_rows)", "max(record)"
    ).first()
    if not total_sales:
        return CountModel({"intercept": 0.0}, record=0.0)
    term_names = list(_TERMS)
    mean_sales = total_sales / n_rows
    penalty = np.diag([0.0] + [ridge] * (len(term_names) - 1))

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        partial_sums = blocks.select("columns").mapInArrow(
            partial(add_up_loss, weights), "cell long, total double"
        )
        totals = [
            total
            for _, total in sorted(
                summarize(partial_sums, ["cell"], {"total": "sum(total)"}).collect()
            )
        ]
        (loss,), gradient, flat_hessian = np.split(
            np.array(totals) / total_sales, [1, len(term_names) + 1]
        )
        hessian = flat_hessian.reshape(penalty.shape)
        return (
            loss + weights @ penalty @ weights / 2,
            gradient + penalty @ weights,
            hessian + penalty,
        )

    best_weights = np.array([math.log(mean_sales)] + [0.0] * (len(term_names) - 1))
    best_loss = math.inf
    step = np.zeros_like(best_weights)
    for _ in range(max_passes):
        loss, gradient, hessian = evaluate_objective(best_weights + step)
        if not loss < best_loss:
            step /= 2
            continue
        best_weights = best_weights + step
        best_loss = loss
        step = -np.linalg.solve(hessian, gradient)
        if -gradient @ step < tolerance:
            return CountModel(
                dict(zip(term_names, (best_weights + step).tolist())), max_sales
            )
    raise ArithmeticError(f"The count model did not converge in {max_passes} passes")
