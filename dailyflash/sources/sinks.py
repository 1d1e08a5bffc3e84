"""Writing the report: full refresh, positional append and truncation of the target table.

The target is a Parquet table in the session catalog. A refresh never rewrites
files in place: it writes the new rows to a fresh folder under the table's root
and then points the table at that folder with one catalog statement. That
statement is the run's single commit, so a failed run leaves the table on its
old rows and readers never see a mix. Earlier folders are left for the
retention policy of the storage; this code never deletes data it did not write
in the same run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import REPORT_SCHEMA, type_name


class TargetSchemaError(ValueError):
    """The rows to write do not have the target's columns and types."""


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {type_name(f.dataType)}" for f in schema.fields)


def _same_types(schema: T.StructType, target: T.StructType) -> bool:
    mine = [type_name(f.dataType) for f in schema.fields]
    theirs = [type_name(f.dataType) for f in target.fields]
    return mine == theirs


def default_table_root(spark: SparkSession, table: str) -> str:
    """Folder holding the versions of ``table``: in the location of its database."""
    database, _, name = table.rpartition(".")
    location = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{location.rstrip('/')}/{name}__versions"


def table_details(spark: SparkSession, table: str) -> dict[str, str]:
    """What the catalog says about a table, such as its ``Provider``, ``Type`` and ``Location``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(table)}").collect()
    start = next((i for i, r in enumerate(rows) if r.col_name.startswith("# Detailed Table")), len(rows))
    return {r.col_name: r.data_type for r in rows[start + 1:]}


def require_target(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Check that an existing table can be pointed at new Parquet files of ``schema``."""
    current, details = spark.table(table).schema, table_details(spark, table)
    if not _same_types(current, schema) or current.fieldNames() != schema.fieldNames():
        raise TargetSchemaError(f"table {table} has {current.simpleString()}, not {schema.simpleString()}")
    if details.get("Provider", "").lower() != "parquet" or details.get("Type") == "VIEW":
        raise TargetSchemaError(f"{table} is not a Parquet table")
    if any(c.isPartition or c.isBucket for c in spark.catalog.listColumns(table)):
        raise TargetSchemaError(f"table {table} is partitioned or bucketed")


def _new_version_path(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def refresh_table(spark: SparkSession, rows: DataFrame, table: str,
                  schema: T.StructType = REPORT_SCHEMA, root: str | None = None) -> DataFrame:
    """Replace every row of ``table`` with ``rows`` in one commit and return the table.

    ``rows`` must have the target's column types in target order (names may
    differ). The table is created on first use. An empty ``rows`` empties the
    table; running again with the same rows gives the same table. An existing
    target is checked before anything is written.
    """
    if not _same_types(rows.schema, schema):
        raise TargetSchemaError(f"rows {rows.schema.simpleString()} do not fit {schema.simpleString()}")
    exists = spark.catalog.tableExists(table)
    if exists:
        require_target(spark, table, schema)
    rows = rows.toDF(*schema.fieldNames())
    path = _new_version_path(root or default_table_root(spark, table))
    rows.write.mode("errorifexists").parquet(path)
    if exists:
        spark.sql(f"ALTER TABLE {_quoted(table)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {_quoted(table)} ({_ddl(schema)}) USING parquet LOCATION '{path}'")
    return spark.table(table)


def refresh_report(spark: SparkSession, report: DataFrame, table: str = "flash_report_item",
                   root: str | None = None) -> DataFrame:
    """Publish ``report`` as the whole content of the report table (see :func:`refresh_table`)."""
    return refresh_table(spark, report, table, REPORT_SCHEMA, root)


def truncate_report(spark: SparkSession, table: str = "flash_report_item", root: str | None = None) -> DataFrame:
    """Empty the report table, keeping its schema, by pointing it at an empty version."""
    empty = spark.createDataFrame([], REPORT_SCHEMA)
    return refresh_table(spark, empty, table, REPORT_SCHEMA, root)


def insert_select(rows: DataFrame, table: str) -> None:
    """Append ``rows`` to ``table``, column k of the rows into column k of the table.

    Names are ignored; values are stored in the target types under the session's
    store-assignment rules, so a value that does not fit fails the write.
    """
    rows.write.insertInto(table, overwrite=False)


def write_history(history: DataFrame, path: str, replace_windows: bool = False) -> None:
    """Write backfill rows as Parquet partitioned by ``window_date``.

    By default the folder must not exist yet. With ``replace_windows`` only the
    window dates present in ``history`` are replaced (dynamic partition
    overwrite) and every other window already in the folder is kept, so a
    backfill of a few days can be rerun without rewriting the rest.
    """
    writer = history.write.partitionBy("window_date")
    if replace_windows:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    writer.parquet(path)
