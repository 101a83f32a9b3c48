"""Salts must be deterministic when tasks rerun after executor loss, or rows would be duplicated or dropped."""

import pytest
from pyspark.sql.functions import spark_partition_id

from starsmelt.operators.skew import balanced_join
from starsmelt.operators.versions import close_versions
from tests.helpers import as_multiset


def simulate_shuffle_loss(spark):
    """Unregister the only executor's shuffle outputs, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def salted_join(rows):
    return balanced_join(
        rows,
        rows.sparkSession.range(9000).selectExpr("id AS key", "-id AS other"),
        "key",
        "left",
    )


def salted_join_after_a_shuffle_by_key(rows):
    return salted_join(rows.repartition("key"))


def closed_versions(rows):
    return close_versions(rows, ["key"], "start", "end", ["id"])


@pytest.mark.parametrize(
    "operator", [salted_join, salted_join_after_a_shuffle_by_key, closed_versions]
)
def test_partition_assignment_is_stable_after_shuffle_loss(
    spark, as_if_large, operator
):
    ids = spark.range(9000, numPartitions=8).repartition("id")
    df = ids.selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id) AS key",
        "date_add(DATE '2024-01-01', int(id % 5)) AS start",
    )
    with_partition_id = operator(df).withColumn("task", spark_partition_id())
    before = as_multiset(with_partition_id)
    simulate_shuffle_loss(spark)
    assert as_multiset(with_partition_id) == before
