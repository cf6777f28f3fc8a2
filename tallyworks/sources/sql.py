"""Caller-supplied Spark SQL with bound parameter values over registered tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.files import csv_scan_text, csv_sink


def sql_query(spark: SparkSession, sql: str, args: Mapping[str, Any] | None = None,
              tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Register ``tables`` as temporary views and run ``sql`` with named parameters (``:name``).

    Values are bound, never spliced into the text, so they cannot change the query's shape.
    """
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))


def sql_query_csv(spark: SparkSession, sql: str, args: Mapping[str, Any] | None, tables: Mapping[str, DataFrame],
                  path: str) -> DataFrame:
    """Run the query, write its rows as CSV with a header to ``path`` and return them read back as text."""
    result = sql_query(spark, sql, args, tables)
    csv_sink(result, path)
    return csv_scan_text(spark, path, result.columns)


# Planned work orders of one unit of measure in a period, per organisation.
PLANNED_ORDERS_SQL = """
SELECT organization_id, count(*) AS orders, count(closed_date) AS closed, max(planned_start_quantity) AS largest
FROM wie_work_orders_b
WHERE lower(trim(uom_code)) = :unit
  AND planned_start_date >= to_timestamp_ntz(:first_day) AND planned_start_date < to_timestamp_ntz(:end_day)
GROUP BY organization_id"""
