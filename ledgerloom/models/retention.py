"""Predict which customers will buy again."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.logistic import fit_probability
from ledgerloom.workspace import materialize

FEATURES = (
    "ln(recency)",
    "ln(tenure)",
    "ln(visits)",
    "log1p(last_quarter)",
    "log1p(last_half_year)",
    "log1p(last_year)",
    # Expected number of visits since the last one, based on the customer's historical visit rate.
    "log1p(recency * visits / (tenure - recency + 90))",
)


def _build_customer_snapshot(
    visits: DataFrame, as_of: datetime.date, horizon_days: int
) -> DataFrame:
    """Build customer features from visits before ``as_of``, labeled by whether they bought within ``horizon_days``."""
    visit_ages = visits.selectExpr(
        "customer_id", f"datediff(DATE '{as_of}', day) AS age"
    )
    return (
        visit_ages.groupBy("customer_id")
        .agg(
            F.expr("min(age) FILTER (WHERE age > 0) AS recency"),
            F.expr("max(age) AS tenure"),
            F.expr("count_if(age > 0) AS visits"),
            F.expr("count_if(age BETWEEN 1 AND 90) AS last_quarter"),
            F.expr("count_if(age BETWEEN 1 AND 180) AS last_half_year"),
            F.expr("count_if(age BETWEEN 1 AND 365) AS last_year"),
            F.expr(f"bool_or(age BETWEEN {1 - horizon_days} AND 0) AS returned"),
        )
        .filter("visits > 0")
    )


def predict_repeat_purchase(
    lines: DataFrame, as_of: datetime.date, horizon_days: int = 90
) -> DataFrame:
    """Return each existing customer's ``probability`` of buying in the ``horizon_days`` from ``as_of``, and the outcome.

    The model is trained on a snapshot from ``horizon_days`` earlier with outcomes before ``as_of``, so no future data
    leaks in. Without that history, the probability is derived from the customer's visit rate over the last year.
    """
    purchase_lines = lines.filter(
        "customer_id IS NOT NULL AND day IS NOT NULL AND item_quantity > 0"
    )
    visits = materialize(purchase_lines.select("customer_id", "day").distinct())
    probability = fit_probability(
        _build_customer_snapshot(
            visits, as_of - datetime.timedelta(horizon_days), horizon_days
        ),
        FEATURES,
        "returned",
    )
    if probability is None:
        probability = F.expr(f"1 - exp(-last_year * {horizon_days} / 365)")
    return _build_customer_snapshot(visits, as_of, horizon_days).select(
        "customer_id", "returned", probability.alias("probability")
    )
