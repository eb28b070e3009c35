"""Tests for the models: holdout accuracy, data leakage, reproducibility and very small inputs."""

import datetime
import random

import numpy as np
import pytest

from ledgerloom.models.demand import fit_seasonal_factors
from ledgerloom.models.recommendations import recommend_products
from ledgerloom.models.segments import segment_customers
from ledgerloom.plans.sales.jobs import customer_rfm
from tests.support import make_df, select, table, values

PURCHASES_FROM_CLAUSE = "FROM @lines WHERE item_quantity > 0 AND day IS NOT NULL"

# Ground-truth columns returned alongside the predictions.
OUTCOME_COLUMNS = ("actual_category", "actual_units", "returned")


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def test_seasonal_amplitude_increases_smoothly_with_history_length(spark):
    def fit_amplitude(months: int) -> float:
        units = [
            (step, float(100 * np.exp(0.5 * np.sin(step * np.pi / 6))))
            for step in range(-months, 0)
        ]
        return np.log(
            fit_seasonal_factors(make_df(spark, "step int, units double", *units))
        ).max()

    amp_0m, amp_1m, amp_17m, amp_18m, amp_300m = map(fit_amplitude, (0, 1, 17, 18, 300))
    assert amp_0m == pytest.approx(amp_1m, abs=1e-9) == 0
    assert (
        0.4 < amp_17m < amp_18m + 0.02 < amp_300m + 0.02 < 0.52
        and amp_18m - amp_17m < 0.02
    )


@pytest.mark.parametrize("different", [1, 5, 400])
def test_identical_customers_get_same_segment_regardless_of_partitioning(
    spark, different
):
    rfm_df = spark.range(1200).selectExpr(
        "3 AS recency_days", f"id % {different} AS frequency", "-1D AS monetary"
    )
    segments = [
        set(values(segment_customers(rfm_df.repartition(n)), "frequency", "segment"))
        for n in (1, 7)
    ]
    assert segments[0] == segments[1] and len(segments[0]) == different
    assert {segment for _, segment in segments[0]} == set(range(min(different, 5)))


def test_recommendations_are_ranked_by_customer_purchase_history(spark):
    baskets = {
        "painter": ["paint"],
        "mason": ["brick"],
        "everything": ["paint", "brush", "brick", "mortar"],
    }
    baskets |= {
        f"{basket[0]} {n}": basket
        for basket in (["paint", "brush"], ["brick", "mortar"])
        for n in range(20)
    }
    rows = [
        (customer, customer, product, 1.0)
        for customer, products in baskets.items()
        for product in products
    ]
    lines_df = make_df(
        spark,
        "invoice_id string, customer_id string, product_id string, item_quantity double",
        *rows,
    )
    recommendations_df = recommend_products(lines_df)
    assert values(
        recommendations_df.filter("customer_id IN ('painter', 'mason', 'everything')")
    ) == [
        *[("mason", 1, "mortar"), ("mason", 2, "paint"), ("mason", 3, "brush")],
        *[("painter", 1, "brush"), ("painter", 2, "brick"), ("painter", 3, "mortar")],
    ]
