"""Predict product lines and costs that are missing from the CRM, based on product names.

Products that start on or after ``test_from`` are held out of training, so the results show how well the
model performs on unseen products. ``data_split`` identifies the split each row belongs to.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    regexp_extract_all,
    when,
)

from starsmelt.functions.codes import UNKNOWN

# Feature hashing avoids having to build or truncate a vocabulary.
NUM_HASHED_FEATURES = 1 << 18
# Nearly all hashed features never occur, so each gets only a small pseudocount.
SMOOTHING = 0.001
RIDGE_PENALTY = 0.01

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _prepare_examples(
    products: DataFrame, is_labelled: Column, test_from: date, **attributes: Column
) -> DataFrame:
    """Add ``data_split`` and ``terms``, which holds the words of the product name plus one term per attribute."""
    split = when(col("start_date") >= test_from, "test").otherwise("train")
    words = regexp_extract_all(coalesce("product_name", lit("")), lit(_WORD_PATTERN), 0)
    tags = [
        concat_ws("=", lit(name), value.cast("string"), lit(""))
        for name, value in attributes.items()
    ]
    return products.withColumns(
        {
            "data_split": when(is_labelled, split).otherwise("unlabelled"),
            "terms": concat(words, array(*tags)),
        }
    )


def _build_term_vectorizer() -> HashingTF:
    return HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )


def predict_product_line(products: DataFrame, test_from: date) -> DataFrame:
    """Return a ``predicted_line`` for every product dimension row, using naive Bayes on name, category and cost."""
    has_line = col("product_line") != UNKNOWN
    cost_band = floor(log2(greatest("cost", lit(1))))
    examples = _prepare_examples(
        products, has_line, test_from, category=col("category_id"), cost_band=cost_band
    )
    output_cols = ["product_key", "product_number", "product_line", "data_split"]
    train = examples.filter(col("data_split") == "train")
    # Safe to collect: product lines are decoded during cleaning, so there are at most four.
    labels = sorted(
        label for (label,) in train.select("product_line").distinct().collect()
    )
    if not labels:
        return examples.select(
            *output_cols, lit(None).cast("string").alias("predicted_line")
        )

    indexed_train = StringIndexerModel.from_labels(
        labels, "product_line", "label"
    ).transform(train)
    model = Pipeline(stages=[_build_term_vectorizer(), NaiveBayes()]).fit(indexed_train)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_line", labels=labels
    )
    return label_decoder.transform(model.transform(examples)).select(
        *output_cols, "predicted_line"
    )


def predict_product_cost(products: DataFrame, test_from: date) -> DataFrame:
    """Return a ``predicted_cost`` for every product dimension row, based on name, category and product line.

    Product type and tier affect cost multiplicatively, so this fits a ridge regression on log cost. Predictions
    are clipped to the range of the training costs.
    """
    has_cost = col("cost") > 0
    examples = _prepare_examples(
        products,
        has_cost,
        test_from,
        category=col("category_id"),
        line=col("product_line"),
    )
    output_cols = ["product_key", "product_number", "cost", "data_split"]
    train = examples.filter(col("data_split") == "train").withColumn(
        "label", log("cost")
    )
    min_log_cost, max_log_cost = train.select(F.min("label"), F.max("label")).first()
    if min_log_cost == max_log_cost:
        return examples.select(
            *output_cols, exp(lit(min_log_cost)).alias("predicted_cost")
        )

    ridge = LinearRegression(solver="l-bfgs", regParam=RIDGE_PENALTY, tol=1e-4)
    model = Pipeline(stages=[_build_term_vectorizer(), ridge]).fit(train)
    log_cost = least(greatest("prediction", lit(min_log_cost)), lit(max_log_cost))
    return model.transform(examples).select(
        *output_cols, exp(log_cost).alias("predicted_cost")
    )
