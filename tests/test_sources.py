import pytest
from pyspark.sql import functions as F

from clipstream.schemas import QUARANTINE_SCHEMA
from clipstream.sources import tables
from clipstream.sources.small import broadcast_if_small


def test_register_before_write_then_read_back(spark, tmp_path):
    path = str(tmp_path / "quarantine")
    tables.ensure_database(spark, "sources_test", str(tmp_path / "db"))
    tables.register_table(spark, "sources_test.quarantine", path, QUARANTINE_SCHEMA)
    assert tables.read_table(spark, "sources_test.quarantine").count() == 0
    rows = spark.createDataFrame([("a",) + (None,) * 9], QUARANTINE_SCHEMA)
    tables.append_rows(rows, path, dedup_keys=["video_id", "title"], stored=tables.table_or_empty(spark, path, QUARANTINE_SCHEMA))
    tables.append_rows(rows, path, dedup_keys=["video_id", "title"], stored=tables.table_or_empty(spark, path, QUARANTINE_SCHEMA))
    spark.catalog.refreshTable("sources_test.quarantine")
    assert tables.read_table(spark, "sources_test.quarantine").count() == 1
    assert tables.read_path(spark, path).columns == QUARANTINE_SCHEMA.fieldNames()


def test_overwrite_replaces_contents(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.overwrite_table(spark.range(5), path)
    tables.overwrite_table(spark.range(2), path)
    assert tables.read_path(spark, path).count() == 2


def test_a_failed_overwrite_leaves_the_old_table(spark, tmp_path):
    path, name = str(tmp_path / "t"), "sources_test.switched"
    tables.ensure_database(spark, "sources_test", str(tmp_path / "db"))
    tables.overwrite_table(spark.range(5), path, name)
    reader = tables.read_table(spark, name)
    # Made up to fail at the last of many rows.
    broken = spark.range(1000).select(
        F.when(F.col("id") < 999, F.col("id")).otherwise(F.raise_error(F.lit("broken")).cast("bigint")).alias("id")
    )
    with pytest.raises(Exception, match="broken"):
        tables.overwrite_table(broken, path, name)
    assert tables.read_table(spark, name).count() == 5
    tables.overwrite_table(spark.range(2), path, name)
    assert tables.read_table(spark, name).count() == 2
    # A reader keeps the version it started with.
    assert reader.count() == 5
    tables.overwrite_table(spark.range(3).withColumn("more", F.lit("x")), path, name)
    assert tables.read_table(spark, name).columns == ["id", "more"]
    # A table that owns its files is not dropped for other columns.
    spark.range(4).write.mode("overwrite").saveAsTable("sources_test.owner")
    with pytest.raises(ValueError, match="owns its files"):
        tables.overwrite_table(spark.range(2).withColumn("more", F.lit("x")), path, "sources_test.owner")
    assert tables.read_table(spark, "sources_test.owner").count() == 4


def test_a_stream_reads_the_named_table_only(spark, tmp_path):
    for name in ("rows.parquet", "rows.parquet_old"):
        spark.range(4).write.parquet(f"{tmp_path}/{name}")
    assert spark.read.parquet(tables.stream_path(str(tmp_path), "rows.parquet")).count() == 4


def test_empty_table_has_schema(spark, tmp_path):
    df = tables.table_or_empty(spark, str(tmp_path / "missing"), QUARANTINE_SCHEMA)
    assert df.count() == 0 and df.schema == QUARANTINE_SCHEMA


def test_broadcast_only_when_small(spark):
    small = broadcast_if_small(spark.range(10), max_bytes=5000)
    big = broadcast_if_small(spark.range(1000), max_bytes=5000)
    joined_small = spark.range(50).join(small, "id")
    joined_big = spark.range(50).join(big, "id")
    assert "broadcast" in joined_small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in joined_big._jdf.queryExecution().analyzed().toString().lower()
    long = spark.createDataFrame([("x" * 6000,), (None,)], "word string")
    assert broadcast_if_small(long, max_bytes=5000) is long
    assert broadcast_if_small(long, max_bytes=7000) is not long


def test_register_points_an_existing_name_at_the_new_location(spark, tmp_path):
    from clipstream.schemas import EVENT_SCHEMA

    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    tables.overwrite_table(spark.createDataFrame([("a",) + (None,) * 7], EVENT_SCHEMA), first)
    tables.overwrite_table(spark.createDataFrame([("b",) + (None,) * 7, ("c",) + (None,) * 7], EVENT_SCHEMA), second)
    tables.register_table(spark, "relocated_events", first, EVENT_SCHEMA)
    assert tables.read_table(spark, "relocated_events").count() == 1
    tables.register_table(spark, "relocated_events", second, EVENT_SCHEMA)
    assert tables.read_table(spark, "relocated_events").count() == 2
