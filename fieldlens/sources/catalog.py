"""Catalog tables: declared creation, full and per-partition replacement, views and SQL files.

Tables live in the session catalog (Parquet data under the warehouse, which on
a cluster is shared storage).  Writes never append by accident: a full replace
overwrites every row, a partition replace overwrites only the partitions
present in the new rows, and both can be rerun with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlens.session import materialize
from fieldlens.sources import schemas as S


def qualified(name: str, database: str | None = None) -> str:
    """``database.name`` when a database is given, else the name as written (it may be qualified)."""
    return f"{database}.{name}" if database else name


def create_declared_tables(spark: SparkSession, database: str | None = None,
                           specs=S.SPECS) -> list[tuple[str, bool, int, int]]:
    """Create each absent table empty with its declared columns; existing tables stay as they are.

    Returns ``(table_name, created, declared column count, rows after the run)`` per table.
    """
    out = []
    for name, spec in specs.items():
        target = qualified(name, database)
        exists = spark.catalog.tableExists(target)
        if not exists:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {target} ({S.ddl(spec)}) USING parquet")
        out.append((name, not exists, len(spec), spark.table(target).count()))
    return out


def replace_table(spark: SparkSession, name: str, rows: DataFrame, database: str | None = None) -> None:
    """Overwrite every row of an existing table with ``rows`` (columns matched by name).

    Raises ``ValueError`` and creates nothing when the table does not exist.
    """
    if not spark.catalog.tableExists(qualified(name, database)):
        raise ValueError(f"table {name!r} does not exist")
    target = qualified(name, database)
    columns = spark.table(target).columns
    rows.select(*columns).write.insertInto(target, overwrite=True)


def spread_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Group rows by the partition column for writing, splitting any value too large for one task.

    The rebalance hint hash-partitions on the column and lets adaptive execution
    split a skewed value (a game holding a third of all rows) over several
    tasks and merge small ones, with no extra sampling pass over the input.
    Each task then writes few files, and no task holds a whole hot partition.
    """
    return rows.hint("rebalance", partition_col)


def write_partitioned(rows: DataFrame, name: str, partition_col: str,
                      database: str | None = None) -> None:
    """Write ``rows`` as a table partitioned by ``partition_col``, replacing any earlier version."""
    (spread_for_write(rows, partition_col).write.mode("overwrite").format("parquet")
     .partitionBy(partition_col).saveAsTable(qualified(name, database)))


def replace_partitions(spark: SparkSession, name: str, rows: DataFrame, partition_col: str,
                       database: str | None = None) -> None:
    """Overwrite only the partitions of ``name`` that occur in ``rows``; others are untouched.

    Rows are matched to the table's columns by name; rerunning with the same rows
    gives the same table.
    """
    target = qualified(name, database)
    columns = spark.table(target).columns
    keyed = spread_for_write(rows.select(*columns), partition_col)
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        keyed.write.insertInto(target, overwrite=True)
    finally:
        spark.conf.set(key, before)


def register_tables(tables: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql_text(spark: SparkSession, text: str, keep: bool = True) -> DataFrame:
    """Run one SQL statement against the registered tables; with ``keep`` store the result.

    The stored copy is a reliable checkpoint in the session's checkpoint folder,
    so later uses read it instead of recomputing and survive executor loss.
    """
    result = spark.sql(text)
    return materialize(result) if keep else result


def write_table(rows: DataFrame, name: str, database: str | None = None) -> None:
    """Write ``rows`` as a table, replacing any earlier version with its columns."""
    rows.write.mode("overwrite").format("parquet").saveAsTable(qualified(name, database))


def publish_view(name: str, rows: DataFrame) -> None:
    """Register the DataFrame as a temporary view in place of any earlier one of that name."""
    rows.createOrReplaceTempView(name)


def publish_views(spark: SparkSession, views: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Drop any earlier view of each name and register the DataFrame under it.

    Returns ``(view_name, rows)`` from a count through the published name.
    """
    out = []
    for name, df in views.items():
        publish_view(name, df)
        out.append((name, spark.table(name).count()))
    return out
