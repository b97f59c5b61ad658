"""Writing a job's result as a table and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipstream.config import Layout
from clipstream.session import fresh_work_dir
from clipstream.sources.tables import Buckets, overwrite_table, table_facts


def fresh_layout(spark: SparkSession, job: str, database: str | None = None) -> Layout:
    """A layout in a new folder below the session's checkpoint root."""
    return Layout(root=fresh_work_dir(spark, job), database=database)


def overwrite_and_read(
    spark: SparkSession, df: DataFrame, layout: Layout, table: str, buckets: Buckets | None = None
) -> DataFrame:
    """Replace ``table`` with ``df`` and return the stored rows.

    Reading the stored table back also cuts the lineage: later steps start
    from files, not from a recomputation of the whole plan.
    """
    overwrite_table(df, layout.path(table), layout.name(table), layout.fmt, buckets)
    return read_stored(spark, layout, table)


def read_stored(spark: SparkSession, layout: Layout, table: str) -> DataFrame:
    """The current rows of a table that is replaced whole.

    By name where the layout has a database, since each version has a folder of
    its own; else by path.  The session may remember an older version than the
    catalog, so the name is looked up anew.
    """
    if layout.database:
        spark.catalog.refreshTable(layout.name(table))
        return spark.read.table(layout.name(table))
    return spark.read.format(layout.fmt).load(layout.path(table))


def is_stored(spark: SparkSession, layout: Layout, table: str) -> bool:
    """Whether the layout's database has this table, written under the layout's root."""
    name = layout.name(table)
    return spark.catalog.tableExists(name) and layout.path(table) in table_facts(spark, name)["Location"]
