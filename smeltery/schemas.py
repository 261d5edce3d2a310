"""Table names and explicit schemas for the source extracts, change feeds and silver tables.

Schemas are never inferred. The sources do not enforce key or NOT NULL constraints, so every column
is nullable.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

MAX_TEXT_LENGTH = 50

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_FEED = "crm_cust_delta"
PRODUCT_FEED = "crm_prd_delta"
SALES_FEED = "crm_sales_delta"
CSV_LINES = "extract_lines"

LOADED_AT = "dwh_create_date"
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema`, overriding the types of existing `columns` and appending new ones."""
    return schema_of(**{field.name: field.dataType for field in schema} | columns)


BRONZE = {
    CUSTOMERS: schema_of(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: schema_of(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: schema_of(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: schema_of(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: schema_of(cid=TEXT, cntry=TEXT),
    CATEGORIES: schema_of(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

_CLEANSED = BRONZE | {
    PRODUCTS: schema_of(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: extend_schema(
        BRONZE[SALES],
        **dict.fromkeys(SALES_DATES, DATE),
        sls_sales=BIGINT,
        sls_price=BIGINT
    ),
}

SILVER = {
    name: extend_schema(schema, dwh_create_date=TIMESTAMP)
    for name, schema in _CLEANSED.items()
}

FACT = schema_of(
    order_number=TEXT,
    product_key=BIGINT,
    customer_key=BIGINT,
    order_date=DATE,
    shipping_date=DATE,
    due_date=DATE,
    sales_amount=BIGINT,
    quantity=INT,
    price=BIGINT,
)

EXTRACTS = BRONZE | {
    CUSTOMER_FEED: extend_schema(BRONZE[CUSTOMERS], extracted_at=TIMESTAMP),
    PRODUCT_FEED: extend_schema(BRONZE[PRODUCTS], extracted_at=TIMESTAMP),
    SALES_FEED: extend_schema(BRONZE[SALES], extracted_at=TIMESTAMP),
    CSV_LINES: schema_of(file_path=TEXT, line_no=BIGINT, line_text=TEXT),
}
