"""Batch and streaming table I/O, and catalog registration.

The table format is a parameter (default ``parquet``); a lakehouse format such
as Delta can be passed where its connector is installed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstream.schemas import ddl

DEFAULT_FORMAT = "parquet"
# Formats whose own overwrite is atomic.
TRANSACTIONAL_FORMATS = ("delta", "iceberg")


@dataclass(frozen=True)
class Buckets:
    """A table kept in ``count`` parts by the hash of ``key``.

    Joins and aggregations on the key then read it without a shuffle, if
    ``count`` is at least the session's number of shuffle partitions.
    """

    key: str
    count: int

    @property
    def clause(self) -> str:
        return f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.count} BUCKETS"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_path(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Batch scan of a table folder."""
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Batch scan by catalog name."""
    return spark.read.table(name)


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = DEFAULT_FORMAT,
    file_name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the rows appended to a table folder.

    ``file_name`` names one table of a folder that holds several side by side;
    it may be a single file or a folder of part files.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(path, file_name))


def stream_path(path: str, file_name: str | None) -> str:
    """Where a file stream finds a table.

    A stream takes the path of a single file only as a pattern; braces make
    one that matches this name alone, whether a file or a folder of part files.
    """
    return f"{path.rstrip('/')}/{{{file_name}}}" if file_name else path


def overwrite_table(
    df: DataFrame,
    path: str,
    name: str | None = None,
    fmt: str = DEFAULT_FORMAT,
    buckets: Buckets | None = None,
) -> None:
    """Replace a table's contents whole.

    With a ``name``, the rows go to a fresh folder below ``path``, and the
    catalog entry is switched to it once it is complete.  Whoever reads by name
    finds the old rows or the new ones, even if the write fails halfway, and a
    running reader keeps the version it started with.  Replaced versions stay
    until the storage's own lifecycle rules delete them.  Such a table can be
    kept in ``buckets``.

    Without a name ``path`` itself is overwritten, which leaves no table if the
    write fails.
    """
    if name is None:
        df.write.format(fmt).mode("overwrite").save(path)
    elif fmt in TRANSACTIONAL_FORMATS:
        df.write.format(fmt).mode("overwrite").option("path", path).saveAsTable(name)
    else:
        spark = df.sparkSession
        number = uuid.uuid4().hex
        version = f"{path.rstrip('/')}/version-{number}"
        if buckets is None:
            df.write.format(fmt).save(version)
        else:
            # Buckets can only be written through a table.
            writing = f"{name.rstrip('`')}_{number}" + "`" * name.endswith("`")
            register_table(spark, writing, version, df.schema, fmt, buckets)
            df.repartition(buckets.count, buckets.key).write.insertInto(writing)
            spark.sql(f"DROP TABLE {writing}")
        if spark.catalog.tableExists(name) and _layout_of(spark, name) != (df.dtypes, buckets):
            # A new location cannot bring other columns or buckets with it.
            if table_facts(spark, name)["Type"] != "EXTERNAL":
                raise ValueError(f"{name} owns its files, which would go with its old columns")
            spark.sql(f"DROP TABLE {name}")
        register_table(spark, name, version, df.schema, fmt, buckets)


def table_facts(spark: SparkSession, name: str) -> dict[str, str]:
    """What the catalog knows of a table, such as its ``Location``."""
    return {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def _layout_of(spark: SparkSession, name: str) -> tuple[list[tuple[str, str]], Buckets | None]:
    """A table's columns with their types, and its buckets."""
    keys = [column.name for column in spark.catalog.listColumns(name) if column.isBucket]
    count = int(table_facts(spark, name)["Num Buckets"]) if keys else 0
    return spark.table(name).dtypes, Buckets(keys[0], count) if keys else None


def append_rows(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    dedup_keys: list[str] | None = None,
    stored: DataFrame | None = None,
) -> None:
    """Append rows to a table folder.

    With ``dedup_keys``, rows whose keys equal (NULLs counting as equal) those
    of a row already in ``stored`` are skipped, so appending the same rows
    again adds nothing.  The stored side is reduced to distinct keys first.
    """
    if dedup_keys:
        if stored is None:
            raise ValueError("dedup_keys needs the stored rows")
        known = stored.select(*dedup_keys).distinct()
        cond = None
        for c in dedup_keys:
            term = df[c].eqNullSafe(known[c])
            cond = term if cond is None else cond & term
        df = df.join(known, cond, "left_anti")
    df.write.format(fmt).mode("append").save(path)


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database, at ``location`` if given, unless it exists."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    fmt: str = DEFAULT_FORMAT,
    buckets: Buckets | None = None,
) -> None:
    """Register a table folder under ``name`` with explicit columns.

    Explicit columns let the table be registered before anything is written.
    The cached file listing is refreshed so rows written by path are seen.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING {fmt} "
        f"{buckets.clause if buckets else ''} LOCATION '{path}'"
    )
    # An existing registration may point at an older folder; re-point it.
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def table_or_empty(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Rows of a table folder, or an empty frame of ``schema`` if none was written."""
    try:
        df = spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
