"""Product analytics: sales rankings, margins and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    desc,
    isnull,
    row_number,
    size,
    when,
    year,
)

from starsmelt.operators.aggregates import summarize_keys, total
from starsmelt.operators.frames import union_all
from starsmelt.operators.itemsets import frequent_itemsets
from starsmelt.operators.joins import enrich_from_sources
from starsmelt.operators.ordering import add_running_values
from starsmelt.operators.rows import drop_null_keys
from starsmelt.operators.versions import as_of_lookup, get_latest_per_key
from starsmelt.plans.gold import Star
from starsmelt.scratch import materialize

# A product is in class A or B if higher-ranked products account for less than this percentage of total sales.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95

# Wide enough to multiply any total by 100 without overflow or loss of precision.
_EXACT_INTEGER_TYPE = "decimal(20,0)"


def rank_products(star: Star) -> DataFrame:
    """Rank all current products, including unsold ones, by revenue and assign ABC classes by cumulative share."""
    distinct_counts = {"order_count": "order_number", "customer_count": "customer_key"}
    measures = {
        "total_sales": ("sales_amount", F.sum),
        "total_quantity": ("quantity", F.sum),
        "last_order_date": ("order_date", F.max),
    }
    product_sales = summarize_keys(star.sales, "product_key", distinct_counts, measures)
    totals = (
        star.products.select("product_key", "product_number", "category")
        .join(product_sales, "product_key", "left")
        .fillna(0, ["order_count", "customer_count", "total_sales", "total_quantity"])
    )
    products = materialize(totals, "product-totals")
    sort_order = [desc("total_sales"), "product_key"]
    ranked = add_running_values(
        products,
        [],
        sort_order,
        position="sales_rank",
        totals={"cumulative_sales": "total_sales"},
    )
    grand_total = products.select(
        F.sum("total_sales").cast(_EXACT_INTEGER_TYPE)
    ).scalar()
    preceding_sales = (col("cumulative_sales") - col("total_sales")).cast(
        _EXACT_INTEGER_TYPE
    )
    abc_class = (
        when(col("total_sales") <= 0, "C")
        .when(preceding_sales * 100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_sales * 100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.withColumn("abc_class", abc_class)


def get_top_products(star: Star, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by sales per country and year. Each task shuffles only its local top N to rank."""
    lines = star.sales_with(customer=["country"], product=["product_number"])
    totals = (
        drop_null_keys(
            lines, ["product_key", "customer_key", "order_date", "sales_amount"]
        )
        .groupBy("country", year("order_date").alias("order_year"), "product_number")
        .agg(F.sum("sales_amount").alias("total_sales"))
    )
    rank_window = Window.partitionBy("country", "order_year").orderBy(
        desc("total_sales"), "product_number"
    )
    ranked = totals.withColumn("sales_rank", row_number().over(rank_window)).filter(
        col("sales_rank") <= top_n
    )
    return ranked.select(
        "country", "order_year", "sales_rank", "product_number", "total_sales"
    )


def compute_margin_as_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute yearly margin per product, using the cost of the version in effect on each order date."""
    daily_sales = (
        drop_null_keys(
            sales, ["sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"]
        )
        .groupBy(
            col("sls_prd_key").alias("product_number"), col("sls_order_dt").alias("day")
        )
        .agg(
            count("*").alias("lines"),
            F.sum("sls_sales").alias("amount"),
            F.sum("sls_quantity").alias("units"),
        )
    )
    cost_history = products.select(
        col("prd_key").alias("product_number"),
        col("prd_start_dt").alias("day"),
        "prd_id",
        "prd_cost",
    )
    versions = get_latest_per_key(
        cost_history, ["product_number", "day"], ["prd_id", "prd_cost"]
    )
    cost = col("units") * col("version.prd_cost")
    return (
        as_of_lookup(daily_sales, versions, "product_number", "day")
        .groupBy("product_number", year("day").alias("order_year"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("amount").alias("total_sales"),
            total(when(isnull("version"), col("lines"))).alias("uncosted_lines"),
            total(cost).alias("total_cost"),
            total(col("amount") - cost).alias("margin"),
        )
    )


def _build_baskets(sales: DataFrame) -> DataFrame:
    """Return the distinct (order, product) pairs as ``basket`` and ``item`` columns."""
    basket_items = sales.select("sls_ord_num", "sls_prd_key").toDF("basket", "item")
    return materialize(basket_items.dropna().distinct(), "baskets")


def find_product_pairs(sales: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` orders, with confidence and lift."""
    baskets = _build_baskets(sales)
    singletons, pairs = frequent_itemsets(baskets, min_baskets, max_size=2)
    first_item = col("items")[0]
    second_item = col("items")[1]
    pair_counts = enrich_from_sources(
        pairs.select(first_item, second_item, "basket_count").toDF(
            "product_a", "product_b", "baskets_both"
        ),
        [
            (
                singletons.select(first_item, "basket_count").toDF(
                    "product_a", "baskets_a"
                ),
                "product_a",
            ),
            (
                singletons.select(first_item, "basket_count").toDF(
                    "product_b", "baskets_b"
                ),
                "product_b",
            ),
        ],
    )
    n_baskets = baskets.select(count_distinct("basket")).scalar()
    n_both, n_a, n_b = (
        col(name).cast("double") for name in ("baskets_both", "baskets_a", "baskets_b")
    )
    return pair_counts.withColumn("confidence", n_both / n_a).withColumn(
        "lift", n_both * n_baskets / (n_a * n_b)
    )


def find_frequent_product_sets(
    sales: DataFrame, min_baskets: int = 10, max_size: int = 5
) -> DataFrame:
    """Find all itemsets of two to ``max_size`` products that appear in at least ``min_baskets`` orders."""
    _, *itemsets = frequent_itemsets(_build_baskets(sales), min_baskets, max_size)
    return union_all(itemsets).select(
        array_join("items", "|").alias("product_set"),
        size("items").alias("set_size"),
        "basket_count",
    )
