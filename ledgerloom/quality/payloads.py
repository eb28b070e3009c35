"""Raw record audits: schema validation and values lost to type coercion during flattening."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from ledgerloom.functions import evaluate_once, variants
from ledgerloom.operators.documents import get_passthrough_columns, decode
from ledgerloom.operators.invoices import explode_invoice_items
from ledgerloom.schemas import DOUBLE, TEXT, layout
from ledgerloom.sources.target import Target
from ledgerloom.workspace import cached, run_concurrently

VIOLATIONS = "violations"

# Schema of a standard invoice record with line items.
INVOICE_SCHEMA = layout(
    id=TEXT,
    document_number=TEXT,
    number=DOUBLE,
    date=TEXT,
    created_at=TEXT,
    state=TEXT,
    status=TEXT,
    reference_number=TEXT,
    document_type=TEXT,
    observations=TEXT,
    customer=layout(id=TEXT, name=TEXT, email=TEXT, phone=TEXT),
    seller=layout(name=TEXT),
    warehouse=layout(name=TEXT),
    items=ArrayType(
        layout(
            id=TEXT,
            code=TEXT,
            description=TEXT,
            quantity=DOUBLE,
            total=DOUBLE,
            discount=DOUBLE,
            price=layout(value=DOUBLE),
            taxes=ArrayType(layout(value=DOUBLE)),
        )
    ),
)

_JSON_TYPES = {
    StructType: "object",
    ArrayType: "array",
    StringType: "string",
    NumericType: "number",
    BooleanType: "boolean",
}


def _json_type(data_type: DataType) -> str:
    return next(
        name
        for spark_type, name in _JSON_TYPES.items()
        if isinstance(data_type, spark_type)
    )


def _container_schema(data_type: DataType) -> str:
    """Build a DDL schema that preserves structs and arrays and types every leaf as ``variant``."""
    if isinstance(data_type, StructType):
        return (
            "struct<"
            + ", ".join(
                f"`{field.name}`: {_container_schema(field.dataType)}"
                for field in data_type
            )
            + ">"
        )
    return (
        f"array<{_container_schema(data_type.elementType)}>"
        if isinstance(data_type, ArrayType)
        else "variant"
    )


def _build_violation(path: Column, expected_type: str, actual_type: Column) -> Column:
    return F.struct(
        path.alias("path"),
        F.lit(expected_type).alias("expected"),
        actual_type.alias("found"),
    )


def _find_violations(value: Column, path: Column, data_type: DataType) -> list[Column]:
    """Recursively check a ``value`` from the ``skeleton`` column and return violation arrays, with nulls for valid values.

    A container of the wrong type is null in ``skeleton``, so its children are not checked. The raw record is only
    read to determine the actual type of a null container.
    """
    expected_type = _json_type(data_type)
    nested_violations = []
    if isinstance(data_type, StructType):
        for field in data_type:
            nested_violations += _find_violations(
                value[field.name],
                F.concat(path, F.lit(f".{field.name}")),
                field.dataType,
            )
    elif isinstance(data_type, ArrayType):

        def check_element(element: Column, index: Column) -> Column:
            return F.concat(
                *_find_violations(
                    element,
                    F.format_string("%s[%d]", path, index),
                    data_type.elementType,
                )
            )

        nested_violations = [
            F.coalesce(F.flatten(F.transform(value, check_element)), F.array())
        ]
    actual_type = variants.json_type(
        F.when(F.isnull(value), variants.get_path("record", path))
        if nested_violations
        else value
    )
    return [
        F.array(
            F.when(
                ~actual_type.isin(expected_type, "null"),
                _build_violation(path, expected_type, actual_type),
            )
        ),
        *nested_violations,
    ]


def with_violations(records: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``violations`` array of JSON type mismatches and, for valid records, a ``typed`` struct.

    Missing, null and undeclared fields are allowed. The record itself must be a JSON object.
    """
    parsed = decode(records, "doc").withColumn(
        "skeleton",
        evaluate_once(variants.try_cast("record", _container_schema(schema))),
    )
    root_violation = _build_violation(
        F.lit("$"), "object", F.coalesce(variants.json_type("record"), F.lit("invalid"))
    )
    field_violations = F.array_compact(
        F.concat(*_find_violations(F.col("skeleton"), F.lit("$"), schema))
    )
    validated = parsed.withColumn(
        "violations",
        F.when(F.isnull("skeleton"), F.array(root_violation)).otherwise(
            field_violations
        ),
    )
    typed = F.when(
        F.expr("size(violations) = 0"),
        variants.try_cast("record", schema.simpleString()),
    )
    return validated.select(
        *get_passthrough_columns(records), "violations", typed.alias("typed")
    )


def validate_records(records: DataFrame, schema: StructType, target: Target) -> None:
    """Write records that match ``schema`` to a typed nested table, and validation errors to ``violations``."""
    passthrough_columns = get_passthrough_columns(records)
    with cached(
        with_violations(records, schema)
    ) as validated, target.begin() as change:
        valid_count, violation_count = run_concurrently(
            target.spark,
            lambda: change.overwrite(
                validated.filter("typed IS NOT NULL").selectExpr(
                    *passthrough_columns, "typed.*"
                )
            ),
            lambda: change.overwrite(
                validated.selectExpr(*passthrough_columns, "inline(violations)"),
                VIOLATIONS,
            ),
        )
        change.report(records_typed=valid_count, violations=violation_count)


def coercion_losses(invoice_records: DataFrame) -> DataFrame:
    """Count raw invoice item amounts by column and JSON type, along with those lost to coercion during flattening.

    An amount is ``lost`` if its raw value is truthy but its flattened value is 0 or null.
    """
    raw_amounts = {
        "item_quantity": F.expr("item.quantity"),
        "item_total": F.expr("item.total"),
        "item_discount": F.expr("item.discount"),
        "item_tax": F.expr("get(item.taxes, 0).value"),
        "item_price": F.when(
            variants.is_object("item.price"), variants.get_path("item.price", "$.value")
        ).otherwise(F.expr("item.price")),
    }
    stack_args = [
        arg
        for name, value in raw_amounts.items()
        for arg in (F.lit(name), value, F.expr(name))
    ]
    amounts = (
        explode_invoice_items(invoice_records)
        .filter("item_pos >= 0")
        .select(
            F.stack(F.lit(len(raw_amounts)), *stack_args).alias(
                "column_name", "raw", "flat"
            )
        )
    )
    return amounts.groupBy(
        "column_name",
        F.coalesce(variants.json_type("raw"), F.lit("missing")).alias("kind"),
    ).agg(
        F.expr("count(1) AS occurrences"),
        F.count_if(F.expr("coalesce(flat, 0) = 0") & variants.truthy("raw")).alias(
            "lost"
        ),
    )
