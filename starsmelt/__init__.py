"""Transform raw CRM and ERP extracts into a validated star schema on Apache Spark.

Extract files are parsed into a typed *bronze* layer, cleaned into a *silver* layer and joined into a *gold* layer
of two dimensions and a sales fact table. ``starsmelt.plans`` defines those loads, ``starsmelt.operators`` the
DataFrame transformations they use, and ``starsmelt.jobs`` predefined jobs that run on a directory of tables.
"""

from starsmelt.session import build_session
from starsmelt.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
