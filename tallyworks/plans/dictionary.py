"""Data-dictionary search: columns of tables found by table-name pattern, tablespace and description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.predicates import like_pattern
from tallyworks.tables import TableProvider


def dictionary_search(t: TableProvider, table_like: str = "%USER%", tablespace: str = "TRANSACTION_TABLES",
                      column_like: str = "%name%") -> DataFrame:
    """One row per table and column meeting all three tests (case-sensitive, exact).

    The column-description test on the joined side makes the join inner. Sorted by table name, then
    column sequence, which is not output.
    """
    tables = (t("fnd_tables")
              .where(F.col("table_name").like(like_pattern(table_like)) & (F.col("tablespace_type") == tablespace))
              .select("table_id", "application_short_name", "table_name",
                      F.col("description").alias("table_desc"), "table_type", "tablespace_type",
                      "last_update_date"))
    columns = (t("fnd_columns").where(F.col("description").like(like_pattern(column_like)))
               .select("table_id", "column_sequence", F.col("column_name").alias("fc_column"), "column_type",
                       "description"))
    return (tables.join(columns, "table_id")
            .orderBy(F.asc_nulls_last("table_name"), F.asc_nulls_last("column_sequence"),
                     F.asc_nulls_last("fc_column"))
            .select("application_short_name", "table_name", "table_desc", "table_type", "tablespace_type",
                    "last_update_date", "fc_column", "column_type", "description"))
