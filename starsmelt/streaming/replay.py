"""Replay a stored table through a stream to backfill its targets or test it before deployment.

The input is split into several batches of files. The query stops once it has processed all available data, then is
rebuilt and resumed from its checkpoint when the next batch arrives.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from starsmelt.scratch import new_scratch_path
from starsmelt.sources.archive import restore_extracts
from starsmelt.sources.folder import make_folder, move_folder, write_text


def _run_available_now(writer: DataStreamWriter) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_extract(
    archive_df: DataFrame,
    extract_name: str,
    build_writer: Callable[[str], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay an archived extract as files with headers. ``build_writer`` receives the input folder path."""
    input_folder = new_scratch_path(archive_df.sparkSession, "replay")
    # A file with no data rows still triggers a micro-batch, ensuring that the stream creates its tables.
    write_text(archive_df.sparkSession, f"{input_folder}/empty.txt", "\n")
    for i in range(num_batches):
        batch_df = archive_df.filter(
            (col("line_no") == 1) | (col("line_no") % num_batches == i)
        )
        restore_extracts(batch_df, [extract_name], f"{input_folder}/{i}")
        _run_available_now(build_writer(input_folder))


def replay_table(
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay ``df`` in batches. ``build_writer`` receives a streaming DataFrame with the same schema."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "replay")
    staging_folder = f"{folder}/outbox"
    input_folder = f"{folder}/inbox"
    batched_df = df.withColumn("delivery", monotonically_increasing_id() % num_batches)
    batched_df.write.parquet(staging_folder, partitionBy="delivery")
    if df.isEmpty():
        df.write.parquet(f"{staging_folder}/delivery=0")

    make_folder(spark, input_folder)
    for i in range(num_batches):
        if move_folder(spark, f"{staging_folder}/delivery={i}", f"{input_folder}/{i}"):
            _run_available_now(
                build_writer(
                    spark.readStream.schema(df.schema).parquet(f"{input_folder}/*")
                )
            )
