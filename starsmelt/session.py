"""Build a Spark session tuned for the warehouse. All jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join when every dimension partition fits this limit, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let each task write this many partitions concurrently. Sorting its rows first would take 50% longer.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
    # The JVM doesn't JIT-compile methods above this size, so Spark should split the codegen stage instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A full load compiles more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the number of customers and products, so store it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of each column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A Hive metastore lets other tools query the tables by name.
METASTORE_SETTINGS = {"spark.sql.catalogImplementation": "hive"}


def local_settings(cores: int) -> dict[str, str]:
    """Return local mode settings, tuned so that small inputs still use every core."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
    }


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` local cores, or on the master set by ``spark-submit``."""
    conf = {
        **SETTINGS,
        **(local_settings(local_cores) if local_cores else {}),
        **(settings or {}),
    }
    return SparkSession.builder.appName("starsmelt").config(map=conf).getOrCreate()
