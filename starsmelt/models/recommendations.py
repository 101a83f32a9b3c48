"""Recommend products based on which products are frequently ordered together.

The model is a set of association rules, mined from exact co-occurrence counts within orders.
It uses every order line without sampling and never cross joins buyers with products.

Each purchase matches many rules, so candidates far outnumber sales. To avoid shuffling them, purchases are
partitioned by buyer with their rules packed into integer arrays, then exploded, aggregated and ranked locally.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from starsmelt.concurrency import run_concurrently
from starsmelt.functions.constants import typed_literal
from starsmelt.operators.frames import union_all
from starsmelt.operators.itemsets import frequent_itemsets
from starsmelt.operators.ordering import add_running_values, add_surrogate_keys
from starsmelt.operators.partitions import estimate_num_tasks
from starsmelt.operators.skew import balanced_join
from starsmelt.scratch import materialize

MIN_ORDERS = 2
MIN_CONFIDENCE = 0.02
# Smoothing term added to each product's order count to down-weight rules for rarely bought products.
PRIOR_ORDERS = 3

# These limits only affect partitioning, not results. Buyers with more than LARGE_BUYER products are split across tasks.
LARGE_BUYER = 1000
RULES_PER_LIST = 1000
CANDIDATES_PER_TASK = 1_000_000


def _get_distinct_purchases(lines: DataFrame) -> DataFrame:
    """Return the distinct (customer, product) pairs."""
    return materialize(lines.select("customer_id", "product").distinct(), "purchases")


def _confidence(pair_count: Column) -> Column:
    return pair_count / (col("orders") + PRIOR_ORDERS)


def _scaled_confidence(pair_count: Column) -> Column:
    """Scale the confidence by 1e9 to an integer, so that scores don't depend on summation order."""
    return floor(_confidence(pair_count) * 1e9).alias("score")


def _mine_association_rules(
    lines: DataFrame, min_orders: int, min_confidence: float
) -> DataFrame:
    """Return ``product`` -> ``pick`` rules with order counts for the product (``orders``) and pair (``together``)."""
    # Lines without an order number are grouped into one basket per buyer and day.
    basket_id = concat_ws(
        " ", "customer_id", coalesce("order", col("day").cast("string"))
    )
    num_tasks = estimate_num_tasks(lines.sparkSession, lines.count())
    # Clustering lines by basket improves compression and map-side aggregation before later shuffles.
    memberships = (
        lines.select(basket_id, "product")
        .toDF("basket", "item")
        .repartitionByRange(num_tasks, "basket", "item")
    )
    baskets = materialize(
        memberships.distinct().sortWithinPartitions("basket"), "baskets"
    )
    singletons, pairs = frequent_itemsets(baskets, min_orders, max_size=2)
    a, b = col("items")[0], col("items")[1]
    pair_counts = pairs.select(
        stack(lit(2), a, b, b, a).alias("product", "pick"), "basket_count"
    )
    rules = balanced_join(
        pair_counts,
        singletons.select(a, "basket_count").toDF("product", "orders"),
        "product",
        "inner",
    )
    rules = rules.withColumnRenamed("basket_count", "together")
    return materialize(
        rules.filter(_confidence(col("together")) >= min_confidence), "rules"
    )


def _get_best_seller_candidates(
    purchases: DataFrame, product_ranks: DataFrame, picks: int
) -> DataFrame:
    """Return the top n + ``picks`` best-sellers for a buyer of n products, so that at least ``picks`` are new."""
    end_rank = col("step") + picks
    ranks = sequence(when(col("step") == 1, 1).otherwise(end_rank), end_rank)
    candidates = purchases.select("customer_id", explode(ranks).alias("place"))
    return balanced_join(
        candidates,
        product_ranks.select("place", col("product").alias("pick")),
        "place",
        "inner",
    )


def _rank_candidates(candidates: DataFrame, picks: int) -> DataFrame:
    """Return each buyer's top ``picks`` candidates, excluding products they already bought."""
    scored = (
        candidates.groupBy("customer_id", "pick")
        .agg(
            F.sum("score").alias("score"),
            F.min("place").alias("place"),
            F.max("owned").alias("owned"),
        )
        .filter(isnull("owned"))
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), asc_nulls_last("place"), "pick"
    )
    ranked = scored.withColumn("pick_no", row_number().over(rank_window)).filter(
        col("pick_no") <= picks
    )
    return ranked.select("customer_id", "pick_no", "pick")


def _collect_rule_lists(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pack each product's rules into chunked arrays of product IDs (``suggested``) and pair counts (``together``).

    Each chunk is one row. Exactly one row per product holds the product's ID in ``own``, even if it has no rules.
    """
    indexed_rules = balanced_join(
        rules,
        catalog.select("product", "number"),
        ("pick", "product"),
        "inner",
        unique=True,
    )
    position = row_number().over(Window.partitionBy("product").orderBy("number")) - 1
    chunks = (
        indexed_rules.withColumn("part", floor(position / RULES_PER_LIST))
        .groupBy("product", "orders", "part")
        .agg(sort_array(collect_list(struct("together", "number"))).alias("rules"))
    )
    rule_lists = catalog.join(chunks, "product", "left").select(
        "product",
        "buyers",
        when(zeroifnull("part") == 0, col("number")).alias("own"),
        "orders",
        coalesce("rules.number", array()).alias("suggested"),
        col("rules.together").alias("together"),
    )
    return materialize(rule_lists, "rule-lists")


def _explode_candidates(
    purchase_rules: DataFrame, best_seller_ids: list[int], picks: int
) -> DataFrame:
    """Explode each purchase into candidate rows: its rule suggestions, the purchased product and best-sellers."""
    purchase_rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(asc_nulls_last("own"))
    )
    end_rank = col("step") + picks
    start_rank = when(col("step") == 1, 1).otherwise(end_rank)
    best_sellers = F.slice(
        typed_literal(best_seller_ids, "array<int>"),
        start_rank,
        end_rank - start_rank + 1,
    )
    extra_ids = when(isnotnull("own"), concat(array("own"), best_sellers)).otherwise(
        array()
    )
    exploded = posexplode(concat("suggested", extra_ids)).alias("index", "pick")
    candidates = purchase_rules.withColumn("step", purchase_rank).select("*", exploded)
    extra_index = col("index") - size("suggested")
    return candidates.select(
        "customer_id",
        "pick",
        _scaled_confidence(get("together", "index")),
        when(extra_index > 0, start_rank + extra_index - 1).alias("place"),
        when(extra_index == 0, True).alias("owned"),
    )


def _recommend_for_regular_buyers(
    purchases: DataFrame, rules: DataFrame, product_ranks: DataFrame, picks: int
) -> DataFrame:
    """Recommend for buyers whose data fits in one task. Product IDs follow name order to break ties consistently."""
    catalog = add_surrogate_keys(product_ranks, "number", ["product"]).withColumn(
        "number", col("number").cast("int")
    )
    best_sellers = sorted(
        catalog.filter(col("place") <= LARGE_BUYER + picks)
        .select("place", "number")
        .collect()
    )
    rule_lists = _collect_rule_lists(rules, catalog)
    (candidate_count,) = rule_lists.select(
        F.sum(col("buyers") * (size("suggested") + 2))
    ).first()
    num_tasks = estimate_num_tasks(
        purchases.sparkSession, candidate_count or 0, CANDIDATES_PER_TASK
    )
    purchase_rules = balanced_join(
        purchases, rule_lists.drop("buyers"), "product", "inner"
    ).drop("product")
    candidates = _explode_candidates(
        purchase_rules.repartition(num_tasks, "customer_id"),
        [number for _, number in best_sellers],
        picks,
    )
    # Materialize to avoid recomputation, since the join below may first sample its input for hot keys.
    ranked = materialize(_rank_candidates(candidates, picks), "picks")
    recommendations = balanced_join(
        ranked,
        catalog.select("number", "product"),
        ("pick", "number"),
        "inner",
        unique=True,
    )
    return recommendations.select(
        "customer_id", "pick_no", col("product").alias("pick")
    )


def _recommend_for_large_buyers(
    purchases: DataFrame, rules: DataFrame, product_ranks: DataFrame, picks: int
) -> DataFrame:
    """Recommend for buyers of any size. Candidates are shuffled as rows, and each task emits only its top-k."""
    purchases = materialize(
        add_running_values(purchases, ["customer_id"], ["product"], position="step"),
        "large-purchases",
    )
    purchase_rules = balanced_join(purchases, rules, "product", "inner")
    candidates = [
        purchase_rules.select(
            "customer_id", "pick", _scaled_confidence(col("together"))
        ),
        _get_best_seller_candidates(purchases, product_ranks, picks),
        purchases.select(
            "customer_id", col("product").alias("pick"), lit(True).alias("owned")
        ),
    ]
    return _rank_candidates(union_all(candidates), picks)


def recommend_products(
    sales: DataFrame,
    cutoff: date,
    picks: int = 10,
    min_orders: int = MIN_ORDERS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend up to ``picks`` products that each buyer hasn't bought, based on sales before ``cutoff``.

    Products are ranked by summed rule confidence, and best-sellers fill any remaining slots. Two products form a
    rule if they co-occur in at least ``min_orders`` orders and in at least ``min_confidence`` of the first product's
    orders. Weaker rules are mostly noise; set ``min_orders=1`` and ``min_confidence=0`` to keep them all.
    """
    lines = sales.select("sls_cust_id", "sls_prd_key", "sls_order_dt", "sls_ord_num")
    lines = lines.toDF("customer_id", "product", "day", "order").dropna(
        subset=["customer_id", "product"]
    )
    lines = lines.filter(col("day") < cutoff)
    jobs = [
        partial(_get_distinct_purchases, lines),
        partial(_mine_association_rules, lines, min_orders, min_confidence),
    ]
    purchases, rules = run_concurrently(sales.sparkSession, jobs)
    buyer_counts = purchases.groupBy("product").agg(count("*").alias("buyers"))
    product_ranks = add_surrogate_keys(
        buyer_counts, "place", [desc("buyers"), "product"]
    )
    purchase_counts = purchases.groupBy("customer_id").count()
    large_buyers = materialize(
        purchase_counts.filter(col("count") > LARGE_BUYER), "large-buyers"
    )
    ranked = [
        _recommend_for_regular_buyers(
            balanced_join(purchases, large_buyers, "customer_id", "anti"),
            rules,
            product_ranks,
            picks,
        )
    ]
    if not large_buyers.isEmpty():
        ranked.append(
            _recommend_for_large_buyers(
                balanced_join(purchases, large_buyers, "customer_id", "semi"),
                rules,
                product_ranks,
                picks,
            )
        )
    return union_all(ranked).withColumnRenamed("pick", "product_number")
