"""The gold layer: a star schema of a customer dimension, a product dimension and the sales fact table.

Surrogate keys run from 1 to N and shift when members are added, so a fact table is only valid with the dimensions
that it was built from. Each builder accepts a ``names`` mapping to rename output columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsmelt import schemas
from starsmelt.concurrency import run_concurrently
from starsmelt.layout import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from starsmelt.operators.cleansing import coalesce_sources, rename_columns
from starsmelt.operators.joins import (
    KeyLookup,
    enrich,
    enrich_from_sources,
    resolve_keys,
)
from starsmelt.operators.ordering import add_surrogate_keys
from starsmelt.operators.rows import get_current_versions
from starsmelt.operators.skew import fits_broadcast
from starsmelt.scratch import materialize
from starsmelt.sources.folder import TableReader
from starsmelt.sources.load_log import LoadRun
from starsmelt.sources.warehouse import Warehouse

# The business name of each source column, in the column order of the published tables.
CUSTOMER_COLUMNS = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "gender": "gender",
    "bdate": "birthdate",
    "cst_create_date": "create_date",
}
PRODUCT_COLUMNS = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance_required",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
FACT_COLUMNS = {
    "sls_ord_num": "order_number",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

# Sort orders for surrogate key assignment. They cover every column, so the keys are deterministic.
CUSTOMER_ORDER = list(
    dict.fromkeys(
        ["customer_id", "country", "gender", "birthdate", *CUSTOMER_COLUMNS.values()]
    )
)
PRODUCT_ORDER = list(
    dict.fromkeys(["start_date", "product_number", *PRODUCT_COLUMNS.values()])
)

# The business attributes that describe a sale, keyed by their dimension's surrogate key column.
DIMENSION_ATTRIBUTES = {
    "customer_key": ["customer_id", "country", "gender"],
    "product_key": ["product_number", "category", "product_line"],
}

ColumnRenames = Mapping[str, str] | None


def _apply_renames(df: DataFrame, names: ColumnRenames) -> DataFrame:
    return df.withColumnsRenamed(dict(names)) if names else df


def build_customer_members(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich CRM customers with birth date and country from the ERP. The CRM gender takes precedence when known.

    Duplicate customer numbers in the ERP cause join fan-out, which the gold quality report flags.
    """
    sources = [
        demographics.select("cid", "bdate", "gen"),
        locations.select("cid", "cntry"),
    ]
    enriched_df = enrich_from_sources(
        customers, [(source, ("cst_key", "cid")) for source in sources]
    )
    return rename_columns(
        coalesce_sources(enriched_df, "gender", "cst_gndr", "gen"), CUSTOMER_COLUMNS
    )


def dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    names: ColumnRenames = None,
) -> DataFrame:
    """Build the customer dimension from ``build_customer_members``, with surrogate keys in customer id order."""
    members_df = build_customer_members(customers, demographics, locations)
    return _apply_renames(
        add_surrogate_keys(members_df, "customer_key", CUSTOMER_ORDER), names
    )


def dim_products(
    products: DataFrame, categories: DataFrame, names: ColumnRenames = None
) -> DataFrame:
    """Build the product dimension from each product's current version, with its ERP category where available."""
    lookup_df = categories.select("id", "cat", "subcat", "maintenance")
    enriched_df = enrich(
        get_current_versions(products, "prd_end_dt"), lookup_df, ("cat_id", "id")
    )
    return _apply_renames(
        add_surrogate_keys(
            rename_columns(enriched_df, PRODUCT_COLUMNS), "product_key", PRODUCT_ORDER
        ),
        names,
    )


def _resolve_sales_keys(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    product: Sequence[str],
    customer: Sequence[str],
) -> DataFrame:
    lookups = [
        KeyLookup("sls_prd_key", products, "product_number", ["product_key", *product]),
        KeyLookup("sls_cust_id", customers, "customer_id", ["customer_key", *customer]),
    ]
    attributes = {name: name for name in (*customer, *product)}
    return rename_columns(resolve_keys(sales, lookups), FACT_COLUMNS | attributes)


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    names: ColumnRenames = None,
) -> DataFrame:
    """Return every sales line with the surrogate keys of both dimensions, null where a lookup finds no match."""
    return _apply_renames(
        _resolve_sales_keys(sales, products, customers, (), ()), names
    )


def customer_dimension(silver: TableReader, names: ColumnRenames = None) -> DataFrame:
    """Build the customer dimension from the silver layer."""
    sources = map(silver, (schemas.CUSTOMERS, schemas.DEMOGRAPHICS, schemas.LOCATIONS))
    return dim_customers(*sources, names=names)


def product_dimension(silver: TableReader, names: ColumnRenames = None) -> DataFrame:
    """Build the product dimension from the silver layer."""
    return dim_products(silver(schemas.PRODUCTS), silver(schemas.CATEGORIES), names)


DIMENSIONS = {DIM_CUSTOMERS: customer_dimension, DIM_PRODUCTS: product_dimension}


@dataclass
class Star:
    """A star schema of two dimensions and the fact table that references them."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame

    @property
    def dimensions(self) -> dict[str, DataFrame]:
        """The dimensions, keyed by surrogate key column."""
        return {"customer_key": self.customers, "product_key": self.products}

    def sales_keys(self) -> DataFrame:
        """Return the fact table's surrogate keys, for checks that may read them more than once."""
        return self.sales.select(*self.dimensions)

    def sales_with(
        self, customer: Sequence[str] = (), product: Sequence[str] = ()
    ) -> DataFrame:
        """Enrich the fact table with the given customer and product attributes without dropping or duplicating rows."""
        lookups = [
            (self.customers, "customer_key", customer),
            (self.products, "product_key", product),
        ]
        sources = [
            (dimension.select(key, *names), key)
            for dimension, key, names in lookups
            if names
        ]
        return enrich_from_sources(self.sales, sources)

    def described_sales(self, *extra_columns: str) -> DataFrame:
        """Return the fact table with business attributes instead of surrogate keys, for comparison across loads.

        ``extra_columns`` lists additional fact columns to keep.
        """
        customer, product = DIMENSION_ATTRIBUTES.values()
        enriched_df = self.sales_with(customer, product)
        return enriched_df.select(
            "order_number",
            "order_date",
            *customer,
            *product,
            "sales_amount",
            "quantity",
            *extra_columns
        )


@dataclass
class _UnpublishedStar(Star):
    """A star schema with an unmaterialized fact table. Key lookups also fetch attributes, avoiding extra joins."""

    silver_sales: DataFrame

    def sales_keys(self) -> DataFrame:
        """Return the surrogate keys, materialized if a dimension is too large to broadcast, to avoid reshuffling."""
        can_broadcast = all(
            fits_broadcast(dimension.select(key))
            for key, dimension in self.dimensions.items()
        )
        return (
            super().sales_keys()
            if can_broadcast
            else materialize(super().sales_keys(), "sales-keys")
        )

    def sales_with(
        self, customer: Sequence[str] = (), product: Sequence[str] = ()
    ) -> DataFrame:
        return _resolve_sales_keys(
            self.silver_sales, self.products, self.customers, product, customer
        )


def build_star(spark: SparkSession, silver: TableReader) -> Star:
    """Build an unpublished star schema. Dimensions are materialized once; the fact table is a lazy query over them."""
    builders = [partial(build, silver) for build in DIMENSIONS.values()]
    customers, products, sales = run_concurrently(
        spark, [*builders, partial(silver, schemas.SALES)]
    )
    return _UnpublishedStar(
        customers, products, fact_sales(sales, products, customers), sales
    )


def read_star(warehouse: Warehouse) -> Star:
    """Read the published star schema."""
    return Star(
        warehouse.read(DIM_CUSTOMERS),
        warehouse.read(DIM_PRODUCTS),
        warehouse.read(FACT_SALES),
    )


def read_star_version(warehouse: Warehouse) -> Star:
    """Read a snapshot of the currently published star schema, unaffected by later loads."""
    return Star(*map(warehouse.read_version, (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)))


def load_gold(run: LoadRun, silver: TableReader) -> Star:
    """Stage both dimensions and the fact table, publish them together once all are complete, and read them back."""
    spark = run.warehouse.spark
    with run.attempt(DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES) as attempt:
        star = build_star(spark, silver)
        tables = {
            DIM_CUSTOMERS: star.customers,
            DIM_PRODUCTS: star.products,
            FACT_SALES: star.sales,
        }
        run_concurrently(
            spark, [partial(attempt.stage, table, df) for table, df in tables.items()]
        )
    return read_star(run.warehouse)
