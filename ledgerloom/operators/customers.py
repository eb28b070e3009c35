"""Validate, flatten and clean customer records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import variants
from ledgerloom.operators import cleaning
from ledgerloom.operators.documents import get_passthrough_columns, decode
from ledgerloom.schemas import CUSTOMERS

RECORD_SCHEMA = """struct<
    id: string, type: string, identification: string, email: string,
    name: variant, active: variant, vat_responsible: variant,
    id_type: variant, address: variant, city: variant, phones: variant, fiscal_responsibilities: variant>"""


def _first_element_error(name: str) -> Column:
    first_element = variants.get_path(f"record.{name}", "$[0]")
    return F.when(
        ~variants.is_object(first_element) & variants.truthy(first_element),
        f"bad_{name}",
    )


def _parent_error(name: str) -> Column:
    return F.when(
        F.isnotnull(f"record.{name}") & ~variants.is_object(f"record.{name}"),
        f"bad_{name}",
    )


def _validation_errors() -> dict[str, Column]:
    """Map each validated field to an expression for its rejection reason, which is null if the field is valid."""
    return {
        **{
            name: _first_element_error(name)
            for name in ("phones", "fiscal_responsibilities")
        },
        **{name: _parent_error(name) for name in ("id_type", "address", "city")},
    }


def check_customers(records: DataFrame) -> DataFrame:
    """Parse ``doc`` into ``record`` and add a rejection ``reason``, which is null for valid records.

    The first phone and the first fiscal responsibility must be objects unless they are falsy. ``id_type``,
    ``address`` and ``city`` must be objects if present. Already validated records are returned unchanged.
    """
    if "record" in records.columns:
        return records
    reason = F.coalesce(
        F.when(F.isnull("record"), "not_object"), *_validation_errors().values()
    )
    return decode(records, "doc", RECORD_SCHEMA).withColumn("reason", reason)


def customer_fields(records: DataFrame) -> DataFrame:
    """Extract the staging columns from each valid record, without cleaning the ID or the two flags."""
    passthrough_columns = get_passthrough_columns(records)
    fields_df = (
        check_customers(records)
        .filter("reason IS NULL")
        .selectExpr(
            *passthrough_columns,
            "record.id AS customer_id",
            "record.type AS customer_type",
            "record.identification AS customer_identification",
            "record.name AS customer_name",
            "record.active AS customer_active",
            "record.vat_responsible AS customer_vat_responsible",
            "try_variant_get(record.id_type, '$.name', 'string') AS customer_id_type_name",
            "try_variant_get(record.address, '$.address', 'string') AS customer_address",
            "try_variant_get(record.city, '$.city_name', 'string') AS customer_city_name",
            "try_variant_get(record.city, '$.state_name', 'string') AS customer_state_name",
            "record.email AS customer_email",
            "record.phones",
            "record.fiscal_responsibilities",
        )
    )
    first_element_fields = {
        "customer_phone_number": ("phones", "number"),
        "customer_fiscal_responsibility_name": ("fiscal_responsibilities", "name"),
    }
    return (
        fields_df.transform(cleaning.first_elements, first_element_fields)
        .transform(cleaning.join_names, ["customer_name"])
        .selectExpr(*passthrough_columns, *CUSTOMERS.names)
    )


def clean_customers(df: DataFrame) -> DataFrame:
    """Prepare flattened customers for staging by casting the ID to string and both flags to non-null booleans."""
    coerced_df = cleaning.coerce_flags(
        df, ["customer_active", "customer_vat_responsible"]
    )
    return cleaning.string_keys(coerced_df, ["customer_id"])


def flatten_customers(records: DataFrame) -> DataFrame:
    """Flatten valid records into the passthrough columns followed by the 13 staging columns, without a shuffle."""
    return clean_customers(customer_fields(records))


def recover_customers(rejects: DataFrame) -> DataFrame:
    """Recover rejected records by setting their invalid fields to null and flattening the result."""
    repaired_record = F.col("record")
    for name, error in _validation_errors().items():
        repaired_record = repaired_record.withField(
            name, F.when(F.isnull(error), F.col(f"record.{name}"))
        )
    reason = F.when(F.isnull("record"), F.col("reason"))
    return flatten_customers(
        check_customers(rejects).withColumns(
            {"record": repaired_record, "reason": reason}
        )
    )
