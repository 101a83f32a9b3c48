"""Build document keys and join operator results back to the input rows."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when, xxhash64

from starsmelt.llm.tasks import to_utf8_bytes

# Documents use a composite key of id and text hash, so null and duplicate ids are handled safely. Ordering by
# these columns puts null ids last. Rows with the same id and text share a key.
KEY_COLUMN_NAMES = ("doc", "variant")
KEY_SCHEMA = "doc long, variant long"

_MAX_ID = (1 << 63) - 1


def build_key_columns(id_col: str, text: str) -> list[Column]:
    """Build the document key columns. The sign of ``variant`` distinguishes a null id from the maximum id."""
    doc = coalesce(col(id_col).cast("long"), lit(_MAX_ID))
    text_hash = xxhash64(to_utf8_bytes(text)).bitwiseAND(_MAX_ID)
    return [
        doc.alias("doc"),
        when(isnull(id_col), text_hash).otherwise(-1 - text_hash).alias("variant"),
    ]


def extract_doc_id(key: Column) -> Column:
    """Extract the nullable document id from a struct of the key columns."""
    return when(key["variant"] < 0, key["doc"])


def select_keyed_texts(documents: DataFrame, id_col: str, text: str) -> DataFrame:
    """Select each row's key columns and its ``text`` as bytes."""
    return documents.select(
        *build_key_columns(id_col, text), to_utf8_bytes(text).alias("text")
    )


def build_keyed_batch(
    documents: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch with the keys of the selected ``rows`` of ``documents``, followed by ``columns``."""
    return pa.record_batch(
        {name: documents[name].take(rows) for name in KEY_COLUMN_NAMES} | columns
    )


def get_temp_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for i in count() if (name := f"_working_{i}") not in existing_names
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and flatten its fields into columns, overwriting any with the same names."""
    temp_col = get_temp_column_name(df)
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_findings(
    documents: DataFrame, findings: DataFrame, id_col: str, text: str
) -> tuple[DataFrame, str]:
    """Left-join ``findings``, which must have at most one row per key, to the documents as a nullable struct column.

    Returns the joined DataFrame and the generated name of that column.
    """
    key_col = get_temp_column_name(documents)
    # Compute the join key as its own column so the text is shuffled only if it is needed after the join.
    keyed = documents.withColumn(key_col, F.struct(*build_key_columns(id_col, text)))
    findings_col = get_temp_column_name(keyed)
    join_condition = [
        col(key_col)[field] == col(findings_col)[field] for field in KEY_COLUMN_NAMES
    ]
    return (
        keyed.join(
            findings.select(F.struct("*").alias(findings_col)), join_condition, "left"
        ).drop(key_col),
        findings_col,
    )
