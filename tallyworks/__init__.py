"""tallyworks: ERP supply-chain reports, report-extract shaping and incremental refresh on Spark.

Every report is a function from a table provider (``name -> DataFrame``) and parameters to a lazy
DataFrame. Nothing is collected to the driver except small control rows (the refresh registry).
"""

from tallyworks.session import build_session, pin_session, work_root
from tallyworks.tables import MappingTables, ParquetTables

__all__ = ["build_session", "pin_session", "work_root", "MappingTables", "ParquetTables"]
