"""Names and schemas of the CRM and ERP tables. Columns are in source file order and are all nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_DELTA = "crm_cust_delta"
PRODUCT_DELTA = "crm_prd_delta"
SALES_DELTA = "crm_sales_delta"

CSV_ARCHIVE = "csv_extract_lines"
TSV_ARCHIVE = "tsv_extract_lines"

LOAD_TIME = "dwh_create_date"
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DATE = DateType()
_DATETIME = TimestampNTZType()
_MONEY = DecimalType(10, 2)


def _build_schema(base: StructType | None = None, **columns: DataType) -> StructType:
    """Build a schema from ``base``, overriding types or appending fields from ``columns``."""
    base_types = {field.name: field.dataType for field in base or []}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_types | columns).items()
        ]
    )


BRONZE = {
    CUSTOMERS: _build_schema(
        cst_id=_BIGINT,
        cst_key=_TEXT,
        cst_firstname=_TEXT,
        cst_lastname=_TEXT,
        cst_marital_status=_TEXT,
        cst_gndr=_TEXT,
        cst_create_date=_DATE,
    ),
    PRODUCTS: _build_schema(
        prd_id=_BIGINT,
        prd_key=_TEXT,
        prd_nm=_TEXT,
        prd_cost=_INT,
        prd_line=_TEXT,
        prd_start_dt=_DATETIME,
        prd_end_dt=_DATETIME,
    ),
    SALES: _build_schema(
        sls_ord_num=_TEXT,
        sls_prd_key=_TEXT,
        sls_cust_id=_BIGINT,
        sls_order_dt=_INT,
        sls_ship_dt=_INT,
        sls_due_dt=_INT,
        sls_sales=_MONEY,
        sls_quantity=_INT,
        sls_price=_MONEY,
    ),
    DEMOGRAPHICS: _build_schema(cid=_TEXT, bdate=_DATE, gen=_TEXT),
    LOCATIONS: _build_schema(cid=_TEXT, cntry=_TEXT),
    CATEGORIES: _build_schema(id=_TEXT, cat=_TEXT, subcat=_TEXT, maintenance=_TEXT),
}

# Sales can also arrive with date-typed or string dates, or with integer amounts.
SALES_WITH_DATES = _build_schema(BRONZE[SALES], **dict.fromkeys(SALES_DATES, _DATE))
SALES_WITH_TEXT_DATES = _build_schema(
    BRONZE[SALES], **dict.fromkeys(SALES_DATES, _TEXT)
)
SALES_WITH_INT_AMOUNTS = _build_schema(BRONZE[SALES], sls_sales=_INT, sls_price=_INT)

ARCHIVE = _build_schema(
    file_name=_TEXT, line_no=_BIGINT, extract_name=_TEXT, line_text=_TEXT
)

SOURCES = {
    **BRONZE,
    CUSTOMER_DELTA: BRONZE[CUSTOMERS],
    PRODUCT_DELTA: BRONZE[PRODUCTS],
    SALES_DELTA: SALES_WITH_TEXT_DATES,
    CSV_ARCHIVE: ARCHIVE,
    TSV_ARCHIVE: ARCHIVE,
}

_CLEANED = BRONZE | {
    PRODUCTS: _build_schema(
        prd_id=_BIGINT,
        cat_id=_TEXT,
        prd_key=_TEXT,
        prd_nm=_TEXT,
        prd_cost=_INT,
        prd_line=_TEXT,
        prd_start_dt=_DATE,
        prd_end_dt=_DATE,
    ),
    SALES: _build_schema(
        BRONZE[SALES],
        sls_sales=_BIGINT,
        sls_price=_BIGINT,
        **dict.fromkeys(SALES_DATES, _DATE)
    ),
}

SILVER = {
    table: _build_schema(schema, **{LOAD_TIME: _DATETIME})
    for table, schema in _CLEANED.items()
}
