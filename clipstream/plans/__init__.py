"""Named jobs over a folder of tables: each takes ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per name (``video_snapshots.parquet``,
``video_messages.parquet``, ...).  Jobs that write tables or streams put them
in a fresh folder below the session's ``spark.checkpoint.dir``.
"""
