"""Manage an operator's intermediate tables in the cluster's shared checkpoint directory."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starsmelt.operators.skew import balanced_join
from starsmelt.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` as Parquet and free its shuffle files immediately, since nothing is recomputed from them."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        # Most columns hold hashes, which don't benefit from dictionary encoding.
        df.write.option("parquet.enable.dictionary", "false").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """A temporary directory for tables that survive executor loss. It is deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._folder = new_scratch_path(spark, f"{label}-work")
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove()

    def _remove(self, table_id: int | str = "") -> None:
        """Delete the given table, or the whole directory if no table is specified."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{table_id}")
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for use within the ``with`` block."""
        self._tables += 1
        return _write(df, f"{self._folder}/{self._tables}")

    def supersede(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previously stored table, which ``df`` may depend on."""
        stored = self.store(df)
        self._remove(self._tables - 1)
        return stored

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a scratch table that persists after the ``with`` block exits."""
        return _write(df, new_scratch_path(self._spark, self._label))

    def shared_rows(self, stored: DataFrame, key: str) -> DataFrame:
        """Return rows with a duplicate ``key``, adding the row count per key as ``holders``. Hot keys are salted."""
        key_counts = stored.groupBy(key).agg(count("*").alias("holders"))
        return balanced_join(
            stored,
            self.store(key_counts.filter(col("holders") > 1)),
            key,
            "inner",
            unique=True,
        )
