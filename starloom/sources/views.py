"""Catalog views that expose a warehouse to SQL users.

A catalog can only replace one view at a time, so each table's view selects from a single snapshot pointer view
per layer, which references the directories of all the layer's tables. A new snapshot alters only the pointer,
so a query never sees a new dimension with an old fact table. The optimizer prunes tables that a query does not use.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.session import run_concurrently

SNAPSHOT_POINTER = "current_snapshot"


def publish(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a session-scoped temporary view, replacing any existing one, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def has_views(spark: SparkSession, database: str) -> bool:
    """Return whether ``switch_views`` has created views in the database."""
    return spark.catalog.tableExists(f"{database}.{SNAPSHOT_POINTER}")


def switch_views(
    spark: SparkSession, database: str, queries: Mapping[str, str]
) -> None:
    """Atomically point each named view at its query, creating any missing views."""
    union_branches = [
        f"SELECT '{view_name}' AS shown, "
        + ", ".join(
            f"{'struct(*)' if name == view_name else 'NULL'} AS {name}"
            for name in queries
        )
        + f" FROM ({query})"
        for view_name, query in queries.items()
    ]
    ddl_command = "ALTER" if has_views(spark, database) else "CREATE"
    spark.sql(
        f"{ddl_command} VIEW {database}.{SNAPSHOT_POINTER} AS {' UNION ALL '.join(union_branches)}"
    )
    statements = [
        f"CREATE OR REPLACE VIEW {database}.{name} WITH SCHEMA EVOLUTION AS "
        f"SELECT {name}.* FROM {database}.{SNAPSHOT_POINTER} WHERE shown = '{name}'"
        for name in queries
        if ddl_command == "CREATE"
        or not spark.catalog.tableExists(f"{database}.{name}")
    ]
    run_concurrently(spark, spark.sql, statements)
