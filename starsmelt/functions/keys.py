"""The two halves of a full product key such as ``NV-AL-AL-APSW-S``."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substr, substring, translate


def category_id(product_key: Column) -> Column:
    """Extract the category ID (characters 1 to 5) in ERP format, e.g. ``NV_AL``."""
    return translate(substring(product_key, 1, 5), "-", "_")


def product_number(product_key: Column) -> Column:
    """Extract the product number (character 7 onward) used as the join key to sales, e.g. ``AL-APSW-S``."""
    return substr(product_key, lit(7))
