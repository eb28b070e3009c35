"""Recommend products based on invoice co-occurrence and overall popularity.

Each product in a basket is paired only with the basket's lead product, its best seller. Each purchase is therefore
one observation, and the training cost per purchase is independent of basket size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import quantity_sum
from ledgerloom.operators.keyed import lookup_join
from ledgerloom.operators.ordered import (
    assign_range_blocks,
    add_window_measures,
    sum_before,
)
from ledgerloom.workspace import materialize, materialize_with_metric, run_concurrently

MIN_BASKETS = 3
# Two products are related if one appears in at least this share of the other's baskets, in excess of chance.
MIN_AFFINITY = 0.05
# Pseudo-count added to each product's basket count, so a few co-occurrences cannot inflate a rare product's affinity.
SHRINKAGE = 10
AFFINITY_WEIGHT = 0.5


def compute_product_affinities(purchases: DataFrame) -> DataFrame:
    """Return each ``owned`` product's related products, with their above-chance co-occurrence rate as ``affinity``."""
    items = purchases.select("invoice_id", "product_id").distinct()
    basket_counts = items.groupBy("product_id").agg(F.expr("count(1) AS baskets"))
    items = materialize(
        lookup_join(items, basket_counts, ["product_id"]).selectExpr(
            "invoice_id", "struct(baskets, product_id) AS item"
        )
    )
    leads, total_baskets = materialize_with_metric(
        items.groupBy("invoice_id").agg(F.expr("max(item) AS lead")), "count(1)"
    )
    pair_counts = (
        lookup_join(items, leads, ["invoice_id"])
        .filter("item != lead")
        .groupBy("item", "lead")
        .count()
    )
    excess_counts = pair_counts.filter(f"count >= {MIN_BASKETS}").selectExpr(
        "stack(2, item, lead, lead, item) AS (owned, other)",
        f"count - item.baskets / {max(total_baskets, 1)} * lead.baskets AS excess",
    )
    affinities = excess_counts.selectExpr(
        "owned.product_id AS owned",
        "other.product_id",
        f"excess / (owned.baskets + {SHRINKAGE}) AS affinity",
    )
    return materialize(affinities.filter(f"affinity >= {MIN_AFFINITY}"))


def compute_product_popularity(customer_products: DataFrame) -> DataFrame:
    """Return each product's ``reach`` (the share of customers who bought it) and its zero-based ``rank`` by reach."""
    total_customers = customer_products.select("customer_id").distinct().count()
    order = [F.desc("buyers"), "product_id"]
    buyer_counts = assign_range_blocks(
        customer_products.groupBy("product_id").agg(F.expr("count(1) AS buyers")),
        *order,
    )
    ranked = add_window_measures(buyer_counts, [], order, rank=sum_before(F.lit(1)))
    return materialize(
        ranked.selectExpr(
            "product_id", "rank", f"buyers / {max(total_customers, 1)} AS reach"
        )
    )


def recommend_products(lines: DataFrame, top_k: int = 10) -> DataFrame:
    """Rank, for each customer with purchases, the ``top_k`` products that others have bought and they have not.

    A product's score is its reach plus its weighted affinities to the customer's purchases. The top products must be
    related to those purchases or among the ``top_k`` most popular ones the customer has not bought. Scoring only these
    candidates gives an exact ranking whose cost scales with purchases rather than customers times products.
    """
    purchase_lines = lines.filter(
        "customer_id IS NOT NULL AND product_id IS NOT NULL AND item_quantity > 0"
    )
    purchases = materialize(
        purchase_lines.select(
            "invoice_id", "customer_id", "product_id", "item_quantity"
        )
    )
    customer_products = purchases.select("customer_id", "product_id").distinct()
    affinities, popularity = run_concurrently(
        lines.sparkSession,
        lambda: compute_product_affinities(purchases),
        lambda: compute_product_popularity(customer_products),
    )

    affinity_candidates = lookup_join(
        customer_products.toDF("customer_id", "owned"),
        lookup_join(affinities, popularity, ["product_id"]),
        ["owned"],
        "inner",
    )
    candidate_ranks = (
        customer_products.groupBy("customer_id")
        .agg(F.expr(f"count(1) + {top_k} - 1 AS last"))
        .selectExpr("*", "explode(sequence(0, last, 1000)) AS chunk")
        .selectExpr(
            "customer_id", "explode(sequence(chunk, least(chunk + 999, last))) AS rank"
        )
    )
    popularity_candidates = lookup_join(candidate_ranks, popularity, ["rank"], "inner")
    candidates = (
        affinity_candidates.selectExpr(
            "customer_id", "product_id", "reach", "affinity", "true AS is_new"
        )
        .union(
            popularity_candidates.selectExpr(
                "customer_id", "product_id", "reach", "0D", "true"
            )
        )
        .union(
            customer_products.selectExpr(
                "customer_id", "product_id", "0D", "0D", "false"
            )
        )
    )
    scored = candidates.groupBy("customer_id", "product_id").agg(
        (F.max("reach") + AFFINITY_WEIGHT * quantity_sum("affinity")).alias("score"),
        F.expr("every(is_new) AS is_new"),
    )
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    )
    ranked = scored.filter("is_new").select(
        "customer_id", position.alias("position"), "product_id"
    )
    return ranked.filter(f"position <= {top_k}")
