import os

from clipstream.__main__ import main


def test_query_command_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    main(["query", "top_trending_videos", "--data-dir", os.path.join(data_root, "sf0.001"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert sorted(r.rank for r in rows) == list(range(1, 11))


def test_refresh_command_builds_every_table(spark, data_root, tmp_path, capsys):
    data_dir = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "lake")
    main([
        "refresh", "--root", root, "--database", "cli_test",
        "--topic-dir", data_dir, "--topic-file", "video_messages.parquet",
        "--stop-words", os.path.join(data_dir, "stop_words.parquet"),
    ])
    assert '"bronze_batches"' in capsys.readouterr().out
    for table in ("bronze_videos", "silver_videos", "valid_silver_videos", "quarantine_videos",
                  "gold_trending_videos", "gold_keywords", "gold_hashtags"):
        assert os.path.isdir(os.path.join(root, "tables", table))
