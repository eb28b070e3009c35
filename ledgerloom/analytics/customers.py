"""Customer RFM (recency, frequency, monetary) scoring and cohort retention."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.numbers import MONEY_TYPE, money_sum
from ledgerloom.operators.ordered import (
    assign_range_blocks,
    add_window_measures,
    sum_before,
)
from ledgerloom.workspace import materialize_with_metric

# The metric behind each score. Recency is negated so that higher is always better.
_RFM_SCORE_EXPRESSIONS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def compute_rfm_metrics(lines_df: DataFrame, as_of: datetime.date) -> DataFrame:
    """Compute each customer's recency in days, invoice count and exact spend from lines dated before ``as_of``."""
    history_df = lines_df.filter(f"customer_id IS NOT NULL AND day < DATE '{as_of}'")
    return history_df.groupBy("customer_id").agg(
        F.expr(f"datediff(DATE '{as_of}', max(day)) AS recency_days"),
        F.expr("count(DISTINCT invoice_id) AS frequency"),
        money_sum("item_total").alias("monetary"),
    )


def compute_rfm_scores(
    lines_df: DataFrame, as_of: datetime.date, num_grades: int = 5
) -> DataFrame:
    """Score each :func:`compute_rfm_metrics` metric from 1 up, by the fraction of customers ranked strictly lower.

    Only distinct metric values are ranked, which gives the exact lower threshold of each grade. Customers are then
    scored against those few thresholds, avoiding a sort or join of the customer rows.
    """
    rfm_df, customer_count = materialize_with_metric(
        compute_rfm_metrics(lines_df, as_of), "greatest(count(1), 1)"
    )
    stack_args = ", ".join(
        f"'{score}', CAST({metric_expr} AS {MONEY_TYPE})"
        for score, metric_expr in _RFM_SCORE_EXPRESSIONS.items()
    )
    value_counts_df = (
        rfm_df.selectExpr(
            f"stack({len(_RFM_SCORE_EXPRESSIONS)}, {stack_args}) AS (score, merit)"
        )
        .groupBy("score", "merit")
        .count()
    )
    ranked_df = add_window_measures(
        assign_range_blocks(value_counts_df, "score", "merit"),
        ["score"],
        ["merit"],
        worse=sum_before("count"),
    )
    by_grade = ranked_df.groupBy(
        "score", F.expr(f"1 + {num_grades} * worse DIV {customer_count} AS grade")
    )
    grade_exprs = {score: ["1", "1"] for score in _RFM_SCORE_EXPRESSIONS}
    for score, grade, threshold in by_grade.agg(F.min("merit")).collect():
        grade_exprs[score].append(
            f"IF({_RFM_SCORE_EXPRESSIONS[score]} >= {threshold}, {grade}, 1)"
        )
    scored_df = rfm_df.selectExpr(
        "*",
        *[
            f"greatest({', '.join(grade_exprs[score])}) AS {score}"
            for score in _RFM_SCORE_EXPRESSIONS
        ],
    )
    return scored_df.withColumn("monetary", F.expr("double(monetary)"))


def compute_cohort_retention(lines_df: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each cohort, defined by month of first purchase.

    In both windows, each partition holds at most one row per calendar month.
    """
    purchases_df = lines_df.filter(
        "customer_id IS NOT NULL AND day IS NOT NULL AND item_quantity > 0"
    )
    customer_months_df = purchases_df.select(
        "customer_id", month_start("day").alias("month")
    ).distinct()
    activity_df = (
        customer_months_df.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort",
            F.expr("CAST(months_between(month, cohort) AS INT) AS months_since"),
        )
        .agg(F.expr("count(1) AS active_customers"))
    )
    cohorts_df = activity_df.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
    )
    return cohorts_df.selectExpr("*", "active_customers / cohort_size AS retention")
