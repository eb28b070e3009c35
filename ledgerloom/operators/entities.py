"""Definitions and staging configuration for the three source entities."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.operators.customers import (
    check_customers,
    flatten_customers,
    recover_customers,
)
from ledgerloom.operators.documents import select_rejects
from ledgerloom.operators.invoices import check_invoices, invoice_lines, recover_lines
from ledgerloom.operators.products import (
    check_products,
    flatten_products,
    recover_products,
)


@dataclass(frozen=True)
class Entity:
    """Staging configuration for a source entity.

    ``key`` identifies a record.
    Loads skip rows whose ``load_keys`` already exist in the target, or append all rows if ``load_keys`` is empty.
    ``recover`` returns the rows that ``flatten`` omitted from malformed records.
    ``details`` defines the columns that flattening adds beyond those in ``layout``.
    """

    name: str
    record_table: str
    staging_table: str
    layout: StructType
    key: str
    load_keys: tuple[str, ...]
    check: Callable[[DataFrame], DataFrame]
    flatten: Callable[[DataFrame], DataFrame]
    recover: Callable[[DataFrame], DataFrame]
    details: StructType = field(default_factory=StructType)


CUSTOMERS = Entity(
    name="customers",
    record_table="customer_records",
    staging_table="stg_customers",
    layout=schemas.CUSTOMERS,
    key="customer_id",
    load_keys=("customer_id",),
    check=check_customers,
    flatten=flatten_customers,
    recover=recover_customers,
)

PRODUCTS = Entity(
    name="products",
    record_table="product_records",
    staging_table="stg_products",
    layout=schemas.PRODUCTS,
    key="product_id",
    load_keys=("product_id",),
    check=check_products,
    flatten=flatten_products,
    recover=recover_products,
)

INVOICES = Entity(
    name="invoices",
    record_table="invoice_records",
    staging_table="stg_invoices",
    layout=schemas.INVOICE_LINES,
    key="invoice_id",
    load_keys=(),
    check=check_invoices,
    flatten=invoice_lines,
    recover=recover_lines,
    details=schemas.layout(item_pos=schemas.INT, source_id=schemas.TEXT),
)

UNSEEN_INVOICE_LINES = replace(INVOICES, load_keys=("invoice_id", "item_id"))

ENTITIES = (CUSTOMERS, PRODUCTS, INVOICES)


def union_entities(
    entities: Iterable[Entity], build_df: Callable[[Entity], DataFrame]
) -> DataFrame:
    """Union the results of ``build_df`` for each entity, with the entity name in a leading ``entity`` column."""
    entity_dfs = [
        build_df(entity).select(F.lit(entity.name).alias("entity"), "*")
        for entity in entities
    ]
    return reduce(DataFrame.unionByName, entity_dfs)


def get_rejected_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per malformed record, with its lineage, rejection reason and raw document."""
    return select_rejects(entity.check(records))
