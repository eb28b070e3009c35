"""Detect schema drift by finding the JSON paths and types in raw records and the month each first appears."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import variants
from ledgerloom.functions.dates import month_start
from ledgerloom.operators.documents import decode
from ledgerloom.operators.keyed import lookup_join
from ledgerloom.workspace import materialize, materialize_with_metric

# Number of nesting levels traversed per pass. Deeper documents need additional passes.
LEVELS_PER_PASS = 6

_CHILD_NODES_EXPR = """flatten(transform(pending, node -> CASE node.kind
    WHEN 'object' THEN transform(
        map_entries(CAST(node.value AS map<string, variant>)),
        member -> struct(concat(node.path, '.', member.key) AS path, member.value AS value))
    WHEN 'array' THEN transform(
        CAST(node.value AS array<variant>), element -> struct(concat(node.path, '[]') AS path, element AS value))
    ELSE array() END))"""


def _traverse_next_level(traversal: DataFrame) -> DataFrame:
    """Append the path and JSON type of each ``pending`` node to ``seen``, then replace the nodes with their children."""
    typed_nodes = F.transform(
        "pending",
        lambda node: node.withField("kind", variants.json_type(node["value"])),
    )
    return traversal.withColumn("pending", typed_nodes).selectExpr(
        "entity",
        "month",
        "concat(seen, transform(pending, node -> struct(node.path AS path, node.kind AS kind))) AS seen",
        f"{_CHILD_NODES_EXPR} AS pending",
    )


def _count_traversed_paths(traversal: DataFrame) -> DataFrame:
    stack_expr = "stack(2, seen, false, array_distinct(seen), true) AS (listed, once)"
    path_lists = traversal.filter("size(pending) = 0").selectExpr(
        "entity", "month", stack_expr
    )
    return path_lists.selectExpr("entity", "month", "once", "inline(listed)")


def schema_drift(records: DataFrame) -> DataFrame:
    """Count values and records by ``entity``, month of ``fetched_at``, path and JSON type.

    ``is_new`` flags the first month a path and type appear, unless that is the entity's first month. Each document
    is fully traversed breadth-first within its own row, so only counts are shuffled.
    """
    traversal = (
        decode(records, "doc")
        .filter("record IS NOT NULL")
        .select(
            "entity",
            month_start(F.expr("CAST(fetched_at AS DATE)")).alias("month"),
            F.array().cast("array<struct<path: string, kind: string>>").alias("seen"),
            F.expr("array(struct('$' AS path, record AS value)) AS pending"),
        )
    )
    pass_results, has_pending = [], True
    while has_pending:
        for _ in range(LEVELS_PER_PASS):
            traversal = _traverse_next_level(traversal)
        traversal, has_pending = materialize_with_metric(
            traversal, "bool_or(size(pending) > 0)"
        )
        pass_results.append(_count_traversed_paths(traversal))
        traversal = traversal.filter("size(pending) > 0")

    grouped = reduce(DataFrame.union, pass_results).groupBy(
        "entity", "month", "path", "kind"
    )
    counts = materialize(
        grouped.agg(
            F.expr("count_if(NOT once) AS occurrences"),
            F.expr("count_if(once) AS records"),
        )
    )
    start_months = counts.groupBy("entity").agg(F.expr("min(month) AS entity_start"))
    first_seen = F.min("month").over(Window.partitionBy("entity", "path", "kind"))
    with_first_seen = lookup_join(counts, start_months, ["entity"]).withColumn(
        "first_seen", first_seen
    )
    return with_first_seen.selectExpr(
        *counts.columns, "month = first_seen AND month > entity_start AS is_new"
    )
