"""Schemas for the landing and staging tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def layout(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


FETCH_LOG = layout(
    run_id=TEXT,
    entity=TEXT,
    page=INT,
    attempt=INT,
    status=INT,
    body=TEXT,
    fetched_at=TIMESTAMP_NTZ,
)

# When each logged attempt reached storage. An attempt may have zero or more landing records.
FETCH_LANDINGS = layout(
    landing_id=LONG,
    run_id=TEXT,
    entity=TEXT,
    page=INT,
    attempt=INT,
    landed_at=TIMESTAMP_NTZ,
)

PAYMENT_RESPONSES = layout(
    response_id=LONG, fetched_at=TIMESTAMP_NTZ, status=INT, body=TEXT
)

RECORDS = layout(
    record_id=LONG, run_id=TEXT, page=INT, pos=INT, fetched_at=TIMESTAMP_NTZ, doc=TEXT
)

# Columns stored for a malformed record in addition to its lineage.
REJECT_DETAILS = layout(reason=TEXT, item_pos=INT, doc=TEXT)

CUSTOMERS = layout(
    customer_id=TEXT,
    customer_type=TEXT,
    customer_identification=TEXT,
    customer_name=TEXT,
    customer_active=BOOLEAN,
    customer_vat_responsible=BOOLEAN,
    customer_id_type_name=TEXT,
    customer_fiscal_responsibility_name=TEXT,
    customer_address=TEXT,
    customer_city_name=TEXT,
    customer_state_name=TEXT,
    customer_phone_number=TEXT,
    customer_email=TEXT,
)

PRODUCTS = layout(
    product_id=TEXT,
    product_code=TEXT,
    product_name=TEXT,
    product_price=DOUBLE,
    product_cost=DOUBLE,
    product_stock=LONG,
    product_status=BOOLEAN,
    category_name=TEXT,
    product_type=TEXT,
    tax_classification=TEXT,
    tax_included=INT,
    unit_label=TEXT,
    brand=TEXT,
    created_date=TEXT,
    last_updated=TEXT,
    has_stock_control=INT,
    warehouse_count=LONG,
)

INVOICE_LINES = layout(
    invoice_id=TEXT,
    item_id=TEXT,
    invoice_number=TEXT,
    invoice_date=TEXT,
    status=TEXT,
    created_date=TEXT,
    customer_id=TEXT,
    customer_name=TEXT,
    customer_email=TEXT,
    customer_phone=TEXT,
    seller_name=TEXT,
    warehouse_name=TEXT,
    product_id=TEXT,
    item_description=TEXT,
    item_quantity=DOUBLE,
    item_price=DOUBLE,
    item_total=DOUBLE,
    item_tax=DOUBLE,
    item_discount=DOUBLE,
    reference_number=TEXT,
    document_type=TEXT,
    notes=TEXT,
)

# Accounts entered manually at the point of sale, without normalization.
CUSTOMER_ACCOUNTS = layout(
    account_id=LONG,
    customer_name=TEXT,
    customer_address=TEXT,
    customer_city_name=TEXT,
    checked_identification=TEXT,
    opened_at=TIMESTAMP_NTZ,
)

TABLES = {
    "fetch_log": FETCH_LOG,
    "fetch_landings": FETCH_LANDINGS,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "payment_responses": PAYMENT_RESPONSES,
    "customer_records": RECORDS,
    "product_records": RECORDS,
    "invoice_records": RECORDS,
    "stg_customers": layout(CUSTOMERS, loaded_at=TIMESTAMP_NTZ),
    "stg_products": layout(PRODUCTS, loaded_at=TIMESTAMP_NTZ),
    "stg_invoices": layout(INVOICE_LINES, loaded_at=TIMESTAMP_NTZ),
}

# Sentinel values used in staging for a missing customer or product id and a missing item id, respectively.
MISSING_KEY = "None"
MISSING_ITEM_ID = "0"
