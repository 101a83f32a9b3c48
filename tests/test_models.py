"""Evaluate the models on holdout data from the large dataset and test edge cases with too little training data."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col

from starsmelt import schemas
from starsmelt.jobs import predictions
from starsmelt.jobs.context import clean_sales
from starsmelt.jobs.equivalents import build_equivalent_sql
from starsmelt.models import (
    anomalies,
    catalog,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from starsmelt.plans.gold import Star
from tests.helpers import as_multiset, connect_duckdb, get_shuffle_write_bytes, table

CUTOFF = date(2024, 7, 1)


def sales(*rows):
    return table(schemas.SILVER[schemas.SALES], rows)


@pytest.fixture(scope="module")
def learned(spark, data_dir):
    """Run the prediction jobs concurrently on the large dataset and return a getter for their pandas results."""
    jobs = [
        predictions.recommend_products,
        predictions.segment_customers,
        predictions.predict_product_line,
        predictions.predict_product_cost,
        predictions.predict_repeat_purchase,
        predictions.forecast_category_sales,
    ]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {
            job: pool.submit(
                lambda job: job(spark, str(data_dir / "sf0.1")).toArrow(), job
            )
            for job in jobs
        }
    return lambda job: futures[job].result().to_pandas()


@pytest.fixture(scope="module")
def exact(data_dir):
    connection = connect_duckdb(data_dir / "sf0.1")
    return lambda name, query: connection.execute(
        f"WITH t AS ({build_equivalent_sql(name)}) {query}"
    ).fetchall()


def test_product_line_holdout_accuracy_meets_threshold(learned):
    products = learned(predictions.predict_product_line)
    holdout = products[products.data_split == "test"]
    assert set(products.predicted_line) <= set(
        products[products.data_split == "train"].product_line
    )
    assert (holdout.predicted_line == holdout.product_line).mean() >= 0.7


def test_product_cost_holdout_error_is_at_most_half_of_median_baseline(learned):
    products = learned(predictions.predict_product_cost)
    holdout = products[products.data_split == "test"]
    median = products[products.data_split == "train"].cost.median()
    assert np.isfinite(np.log(products.predicted_cost)).all()
    error, baseline_error = (
        np.log(predicted / holdout.cost).abs().mean()
        for predicted in (holdout.predicted_cost, median)
    )
    assert error <= baseline_error / 2


def test_repeat_purchase_meets_auc_and_calibration_thresholds(learned):
    customers = learned(predictions.predict_repeat_purchase)
    num_positives = customers.ordered_again.sum()
    num_negatives = (~customers.ordered_again).sum()
    auc = (
        customers.probability.rank()[customers.ordered_again].mean()
        - (num_positives + 1) / 2
    ) / num_negatives
    assert customers.probability.between(0, 1).all()
    assert auc >= 0.75
    assert abs(customers.probability.mean() - customers.ordered_again.mean()) <= 0.1


def test_segments_are_compact_converged_and_ordered_by_spend(learned):
    customers = learned(predictions.segment_customers)
    features = np.column_stack(
        [
            customers.recency_days,
            np.log1p(customers.order_count),
            np.log1p(customers.total_sales),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(1, 6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(customers)), customers.segment - 1]
    assert customers.groupby("segment").total_sales.mean().is_monotonic_increasing
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= 0.35 * (features**2).sum()


def test_forecast_beats_prior_year_monthly_mean_baseline(learned, exact):
    monthly = learned(predictions.forecast_category_sales)
    prior_year = "order_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'"
    baseline = dict(
        exact(
            "load_gold",
            f"SELECT category, sum(sales_amount) / 12 FROM t WHERE {prior_year} GROUP BY ALL",
        )
    )
    actuals = exact(
        "load_gold",
        """SELECT category, date_trunc('month', order_date)::DATE, sum(sales_amount) FROM t
        WHERE category IS NOT NULL AND order_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31' GROUP BY ALL""",
    )
    assert as_multiset(
        monthly[monthly.actual_sales != 0].iloc[:, :3].values.tolist()
    ) == as_multiset(actuals)
    error = (monthly.forecast_sales - monthly.actual_sales).abs().sum()
    baseline_error = (monthly.category.map(baseline) - monthly.actual_sales).abs().sum()
    assert error <= 0.7 * baseline_error


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    learned, exact
):
    history = defaultdict(set)
    holdout = defaultdict(set)
    purchases_sql = f"""SELECT DISTINCT sls_cust_id, sls_prd_key, sls_order_dt < DATE '{CUTOFF}' FROM t
        WHERE sls_cust_id IS NOT NULL AND sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL"""
    for customer, product, is_history in exact("silver_sales", purchases_sql):
        (history if is_history else holdout)[customer].add(product)
    popularity = Counter(
        product for products in history.values() for product in products
    )
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline = {
        customer: set(
            islice((p for p in ranked_products if p not in history[customer]), 10)
        )
        for customer in history
    }

    result = learned(predictions.recommend_products)
    recommended = result.groupby("customer_id").product_number.agg(set).to_dict()
    assert recommended.keys() == history.keys() and Counter(
        result.pick_no
    ) == dict.fromkeys(range(1, 11), len(history))
    assert all(
        len(recommended[customer] - history[customer]) == 10 for customer in history
    )

    def count_hits(products_by_customer):
        return sum(
            bool(products & holdout[customer])
            for customer, products in products_by_customer.items()
        )

    assert count_hits(recommended) >= 1.2 * count_hits(baseline)


def test_recommends_all_candidates_when_few_exist_and_ignores_future_sales():
    day = CUTOFF - timedelta(days=1)
    sales_df = sales(
        ("A", "p", 1, day),
        ("B", "p", 2, day),
        ("B", "q", 2, day),
        ("C", "r", 3, day),
        ("D", "s", 1, CUTOFF),
    )
    assert as_multiset(
        recommendations.recommend_products(sales_df, CUTOFF)
    ) == as_multiset([(1, 1, "q"), (1, 2, "r"), (2, 1, "r"), (3, 1, "p"), (3, 2, "q")])


def test_recommends_all_co_purchased_products_from_large_order():
    day = CUTOFF - timedelta(days=1)
    basket = [f"part {i}" for i in range(20)]
    basket_rows = [
        (f"K{customer}", product, customer, day)
        for customer in (1, 2)
        for product in basket
    ]
    popular_rows = [
        (f"B{customer}", f"hit {customer % 20}", customer, day)
        for customer in range(100, 200)
    ]
    result_df = recommendations.recommend_products(
        sales(*basket_rows, *popular_rows, ("A", basket[0], 3, day)), CUTOFF, picks=19
    )
    assert {
        row.product_number for row in result_df.where("customer_id = 3").collect()
    } == set(basket[1:])


def test_recommendation_candidates_are_not_shuffled_individually(spark):
    num_customers, basket_size = 3000, 30
    sales_df = spark.range(num_customers * basket_size).selectExpr(
        f"id div {basket_size} AS sls_cust_id",
        f"concat('part ', sls_cust_id % 5, '-', id % {basket_size}) AS sls_prd_key",
        "DATE '2024-01-01' AS sls_order_dt",
        "'A' AS sls_ord_num",
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert (
        recommendations.recommend_products(sales_df, CUTOFF).toArrow().num_rows
        == 10 * num_customers
    )
    assert get_shuffle_write_bytes(
        spark
    ) - bytes_before < 2 * num_customers * basket_size * (basket_size - 1)


def test_recommendations_match_across_aggregation_strategies(
    spark, odd_folder, monkeypatch
):
    def get_recommendations(large_buyer_threshold):
        monkeypatch.setattr(recommendations, "LARGE_BUYER", large_buyer_threshold)
        return as_multiset(predictions.recommend_products(spark, odd_folder))

    monkeypatch.setattr(recommendations, "RULES_PER_LIST", 3)
    assert get_recommendations(large_buyer_threshold=20) == get_recommendations(
        large_buyer_threshold=0
    )


def test_future_orders_do_not_leak_into_repeat_purchase_probabilities(
    spark, odd_folder
):
    sales_df = clean_sales(spark, odd_folder)

    def predict(df):
        return as_multiset(
            repeat_purchase.predict_repeat_purchase(
                df, CUTOFF, timedelta(days=92)
            ).drop("ordered_again")
        )

    assert predict(sales_df) == predict(sales_df.where(col("sls_order_dt") < CUTOFF))


def test_repeat_purchase_counts_distinct_days_and_handles_empty_training_set():
    day_before_cutoff = CUTOFF - timedelta(days=1)
    horizon_end = CUTOFF + timedelta(days=9)
    after_horizon = horizon_end + timedelta(days=1)
    purchases = [
        (1, day_before_cutoff),
        (1, day_before_cutoff),
        (1, horizon_end),
        (2, day_before_cutoff),
        (2, after_horizon),
        (3, CUTOFF),
    ]
    sales_df = sales(*[("A", "p", *purchase) for purchase in purchases])
    result_df = repeat_purchase.predict_repeat_purchase(
        sales_df, CUTOFF, timedelta(days=10)
    )
    assert as_multiset(result_df) == as_multiset(
        [(1, 1, 1, True, 0.5), (2, 1, 1, False, 0.5)]
    )


def test_few_distinct_customer_profiles_each_form_a_segment():
    sales_df = sales(
        *[
            ("A", "p", customer, CUTOFF, None, None, spend)
            for customer, spend in [(1, 90), (2, 5), (3, 5), (4, 0)]
        ]
    )
    assert as_multiset(segments.segment_customers(sales_df, CUTOFF)) == as_multiset(
        [(1, 0, 1, 90, 2), (2, 0, 1, 5, 1), (3, 0, 1, 5, 1)]
    )


def make_product_catalog(*rows):
    base_schema = "product_key bigint, product_name string, cost int, product_line string, start_date date"
    return table(f"{base_schema}, product_number string, category_id string", rows)


def test_holdout_products_are_excluded_from_training():
    products_df = make_product_catalog(
        (1, "Peak", 10, "Road", None),
        (2, "Peak", 999, "Touring", CUTOFF),
        (3, None, 0, "n/a", None),
    )
    product_lines_df = catalog.predict_product_line(products_df, CUTOFF).select(
        "data_split", "predicted_line"
    )
    assert as_multiset(product_lines_df) == as_multiset(
        [("train", "Road"), ("test", "Road"), ("unlabelled", "Road")]
    )
    costs = [
        row.predicted_cost
        for row in catalog.predict_product_cost(products_df, CUTOFF).collect()
    ]
    assert costs == pytest.approx([10] * 3)


def test_rare_token_determines_prediction_in_large_vocabulary():
    common_tokens = " ".join(f"word{i}" for i in range(1500))
    templates = [
        (f"{common_tokens} Gravel", 10, "Road"),
        (f"{common_tokens} Pannier", 1000, "Touring"),
    ]
    products_df = make_product_catalog(
        *[(key, *templates[key % 2], CUTOFF if key < 2 else None) for key in range(12)]
    )
    product_lines = (
        catalog.predict_product_line(products_df, CUTOFF).orderBy("product_key").take(2)
    )
    costs = (
        catalog.predict_product_cost(products_df, CUTOFF).orderBy("product_key").take(2)
    )
    assert [row.predicted_line for row in product_lines] == ["Road", "Touring"]
    assert [row.predicted_cost for row in costs] == pytest.approx([10, 1000], rel=0.1)


def test_predictions_are_null_without_training_rows():
    products_df = make_product_catalog((1, "Peak", 10, "Road", CUTOFF))
    assert (
        catalog.predict_product_line(products_df, CUTOFF).first().predicted_line is None
    )
    assert (
        catalog.predict_product_cost(products_df, CUTOFF).first().predicted_cost is None
    )


def test_predicts_geometric_mean_cost_for_identical_features():
    products_df = make_product_catalog(
        (1, "Peak", 10, "Road", None), (2, "Peak", 1000, "Road", None)
    )
    costs = [
        row.predicted_cost
        for row in catalog.predict_product_cost(products_df, CUTOFF).collect()
    ]
    assert costs == pytest.approx([100, 100], rel=1e-3)


def test_forecast_extrapolates_trend_and_seasonality_without_leakage():
    seasonal_rows = [
        (1, date(year + (month < 7), month, 9), month * (year - 2020))
        for year in (2021, 2022, 2023)
        for month in range(1, 13)
    ]
    short_history_rows = [(2, date(2024, 5, 1), 40)]
    future_rows = [(1, CUTOFF, 10**9), (3, CUTOFF, 5)]
    products_df = table(
        "product_key bigint, category string",
        [(1, "steady"), (2, "young"), (3, "unborn")],
    )
    fact_df = table(
        "product_key bigint, order_date date, sales_amount bigint",
        seasonal_rows + short_history_rows + future_rows,
    )
    forecast_df = forecast.forecast_category_sales(
        Star(None, products_df, fact_df), CUTOFF, months=2
    )
    assert sorted(map(tuple, forecast_df.collect())) == [
        ("steady", CUTOFF, 10**9, pytest.approx(7 * 4)),
        ("steady", date(2024, 8, 1), 0, pytest.approx(8 * 4)),
        ("young", CUTOFF, 0, pytest.approx(20)),
        ("young", date(2024, 8, 1), 0, pytest.approx(20)),
    ]


def test_injected_anomalies_are_flagged_with_correct_reason():
    def make_row(order, product="p", price=100, quantity=1, days_to_ship=5):
        ship_date = (
            None if days_to_ship is None else CUTOFF + timedelta(days=days_to_ship)
        )
        return (
            order,
            product,
            1,
            CUTOFF,
            ship_date,
            None,
            price * quantity,
            quantity,
            price,
        )

    normal_rows = [
        make_row("usual", price=95 + n % 11, quantity=1 + n % 2, days_to_ship=3 + n % 5)
        for n in range(100)
    ]
    anomalous_rows = [
        make_row("price", price=10),
        make_row("quantity", quantity=50),
        make_row("shipping", days_to_ship=60),
    ]
    rare_product_rows = [
        make_row("price", "q", price=2000),
        make_row("usual", "r", price=400),
        make_row("usual", "unlisted", days_to_ship=None),
    ]
    rare_product_rows += [
        make_row("usual", None),
        make_row("price", None, price=90_000),
    ]
    product_rows = [
        (1, "AB", "p", "", 50),
        (2, "AB", "q", "", 50),
        (3, "AB", "r", "", 200),
    ]
    products_df = table(schemas.SILVER[schemas.PRODUCTS], product_rows)
    scored = anomalies.score_anomalies(
        sales(*normal_rows, *anomalous_rows, *rare_product_rows), products_df
    ).collect()
    assert len(scored) == 108 and all(
        math.isfinite(row.anomaly_score) for row in scored
    )
    flagged = [(row.sls_ord_num, row.main_reason) for row in scored if row.is_anomaly]
    assert as_multiset(flagged) == as_multiset(
        [
            (reason, reason)
            for reason in ("price", "price", "price", "quantity", "shipping")
        ]
    )
