"""Forecast monthly units as a smoothed per-product level times a seasonal factor shared by all products."""

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import quantity_sum
from ledgerloom.workspace import materialize_with_metric

# Monthly decay factors for exponential smoothing. One is selected by backtesting.
DECAY_CANDIDATES = (0.6, 0.75, 0.85, 0.92)
# Ridge penalty, expressed as extra months with no seasonality. It dampens the seasonal factors of a short history.
SEASON_RIDGE_MONTHS = 1
# A product's history starts with a sale, which biases new products upward. Prepending zero-sales months offsets this.
WARMUP_MONTHS = 3


def fit_seasonal_factors(history: DataFrame) -> np.ndarray:
    """Fit an annual sinusoid and a trend to total monthly units, and return 12 factors indexed by ``step`` modulo 12."""
    totals = sorted(history.groupBy("step").agg(quantity_sum("units")).collect())
    steps, units = np.array(totals, dtype=float).reshape(-1, 2).T
    fourier_terms = np.column_stack(
        [np.sin(np.arange(12) * np.pi / 6), np.cos(np.arange(12) * np.pi / 6)]
    )
    design_matrix = np.column_stack(
        [fourier_terms[steps.astype(int) % 12], np.ones_like(steps), steps]
    )
    weights = np.sqrt(units * len(units) / (units.sum() or 1))
    ridge = np.sqrt(SEASON_RIDGE_MONTHS) * np.eye(2, 4)
    coefficients = np.linalg.lstsq(
        np.vstack([design_matrix * weights[:, None], ridge]),
        [*np.log1p(units) * weights, 0, 0],
    )[0]
    return np.exp(np.clip(fourier_terms @ coefficients[:2], -1, 1))


def _double_array_sql(values: np.ndarray) -> str:
    return f"CAST(split('{' '.join(f'{value:.9f}' for value in values)}', ' ') AS array<double>)"


def _smoothed_level(
    origin: int, decay: float, seasonal_factors: np.ndarray, history_months: int
) -> Column:
    """Build an aggregate for a product's exponentially smoothed, deseasonalized units in the steps before ``origin``.

    ``history_months`` is the length of the full history.
    """
    lags = np.arange(history_months + WARMUP_MONTHS)
    exposure = np.cumsum(decay**lags * seasonal_factors[(origin - 1 - lags) % 12])
    weighted_units = quantity_sum(
        F.expr(f"IF(step < {origin}, units * pow({decay}, {origin} - 1 - step), 0)")
    )
    lifetime_sql = f"greatest(1, {origin} - min(step) + {WARMUP_MONTHS})"
    return weighted_units / F.expr(
        f"element_at({_double_array_sql(exposure)}, {lifetime_sql})"
    )


def choose_decay(
    history: DataFrame, seasonal_factors: np.ndarray, history_months: int, horizon: int
) -> float:
    """Return the decay with the lowest squared error in a backtest on the last ``horizon`` months of history."""
    holdout_units = quantity_sum(F.expr(f"IF(step >= {-horizon}, units, 0)"))
    exposure = float(seasonal_factors[np.arange(-horizon, 0) % 12].sum())
    errors = [
        _smoothed_level(-horizon, decay, seasonal_factors, history_months) * exposure
        - holdout_units
        for decay in DECAY_CANDIDATES
    ]
    per_product = history.groupBy("product_id").agg(
        *[error.alias(f"_{n}") for n, error in enumerate(errors)]
    )
    squared_errors = per_product.agg(
        *[quantity_sum(F.pow(f"_{n}", 2)) for n in range(len(DECAY_CANDIDATES))]
    ).first()
    return DECAY_CANDIDATES[int(np.argmin(squared_errors))]


def forecast_demand(
    lines: DataFrame, first_month: datetime.date, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` months from ``first_month`` for every product bought before it, alongside actual units.

    Purchases from ``first_month`` onward do not affect the forecasts.
    """
    start_sql = f"DATE '{first_month.replace(day=1)}'"
    purchase_lines = lines.filter(
        "product_id IS NOT NULL AND day IS NOT NULL AND item_quantity > 0"
    )
    by_step = purchase_lines.groupBy(
        "product_id",
        F.expr(
            f"CAST(months_between(trunc(day, 'month'), {start_sql}) AS INT) AS step"
        ),
    )
    monthly, history_months = materialize_with_metric(
        by_step.agg(quantity_sum("item_quantity").alias("units")),
        "greatest(-min(step), 0)",
    )
    history = monthly.filter("step < 0")
    seasonal_factors = fit_seasonal_factors(history)
    actual_units = [
        quantity_sum(F.expr(f"IF(step = {step}, units, 0)")) for step in range(horizon)
    ]
    products = monthly.groupBy("product_id").agg(
        F.expr("min(step) < 0 AS known"),
        _smoothed_level(
            0,
            choose_decay(history, seasonal_factors, history_months, horizon),
            seasonal_factors,
            history_months,
        ).alias("level"),
        F.array(*actual_units).alias("actual"),
    )
    return (
        products.filter("known")
        .selectExpr("*", "posexplode(actual) AS (step, actual_units)")
        .selectExpr(
            "product_id",
            f"add_months({start_sql}, step) AS month",
            "actual_units",
            f"level * {_double_array_sql(seasonal_factors)}[step % 12] AS forecast_units",
        )
    )
