"""Command line: ``python -m clipstream {run,refresh,publish,query} ...``."""

from __future__ import annotations

import argparse
import json
import os

from clipstream.config import Layout, RefreshConfig
from clipstream.session import build_session


def _topic(args):
    """The topic that the arguments name: on a broker, or landed as files."""
    from clipstream.sources.topic import FileTopic, KafkaTopic

    if not args.bootstrap_servers:
        return FileTopic(args.topic_dir, args.topic_file)
    options = dict(o.split("=", 1) for o in args.broker_option)
    if args.sasl_username:
        password = os.environ[args.sasl_password_env]
        return KafkaTopic.sasl_plain(
            args.bootstrap_servers, args.topic, args.sasl_username, password, **options
        )
    return KafkaTopic(args.bootstrap_servers, args.topic, options)


def _topic_arguments(parser) -> None:
    parser.add_argument("--topic-dir", help="folder of landed topic files")
    parser.add_argument("--topic-file", help="the topic's table inside --topic-dir")
    parser.add_argument("--bootstrap-servers")
    parser.add_argument("--topic", default="video-stats")
    parser.add_argument("--broker-option", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--sasl-username")
    parser.add_argument("--sasl-password-env", default="BROKER_PASSWORD",
                        help="environment variable that holds the password")


def _refresh(args) -> None:
    from clipstream.plans.refresh import run_refresh, run_schedule

    spark = build_session("clipstream-refresh")
    layout = Layout(root=args.root, database=args.database, fmt=args.format)
    stops = spark.read.parquet(args.stop_words) if args.stop_words else None
    watermark = None if args.no_watermark else ("published_at", args.watermark_delay)
    config = RefreshConfig(layout=layout, as_of=args.as_of, watermark=watermark, trend_buckets=args.trend_buckets)
    if args.command == "run":
        out = run_schedule(spark, config, args.search_dir, args.details_dir, _topic(args), stops)
    else:
        out = run_refresh(spark, config, _topic(args), stops)
    print(json.dumps({"bronze_batches": len(out["bronze_progress"]), "silver_batches": len(out["silver_progress"])}))


def _publish(args) -> None:
    from clipstream.streaming.feed import publish_feed

    spark = build_session("clipstream-publish")
    layout = Layout(root=args.root, database=None)
    publish_feed(spark, args.search_dir, args.details_dir, _topic(args), layout)


def _query(args) -> None:
    from clipstream.plans import feed, gold, reports, silver, streams

    spark = build_session("clipstream-query")
    for module in (silver, gold, feed, streams, reports):
        if hasattr(module, args.name):
            df = getattr(module, args.name)(spark, args.data_dir)
            if args.out:
                df.write.mode("overwrite").parquet(args.out)
            else:
                df.show(args.rows, truncate=False)
            return
    raise SystemExit(f"unknown job {args.name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clipstream")
    sub = parser.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh", help="run one incremental refresh")
    whole = sub.add_parser("run", help="publish new videos from landed responses, then refresh")
    whole.add_argument("--search-dir", required=True)
    whole.add_argument("--details-dir", required=True)
    for command in (r, whole):
        command.add_argument("--root", required=True)
        command.add_argument("--database", default="video_analytics")
        command.add_argument("--format", default="parquet")
        _topic_arguments(command)
        command.add_argument("--stop-words")
        command.add_argument("--as-of", help="instant to score at; the current time by default")
        command.add_argument("--watermark-delay", default="1 hour")
        command.add_argument("--no-watermark", action="store_true")
        command.add_argument("--trend-buckets", type=int, help="keep the trend table in so many parts by video")
        command.set_defaults(func=_refresh)

    p = sub.add_parser("publish", help="publish new videos from landed responses")
    p.add_argument("--root", required=True)
    p.add_argument("--search-dir", required=True)
    p.add_argument("--details-dir", required=True)
    _topic_arguments(p)
    p.set_defaults(func=_publish)

    q = sub.add_parser("query", help="run one named job over a folder of tables")
    q.add_argument("name")
    q.add_argument("--data-dir", required=True)
    q.add_argument("--out")
    q.add_argument("--rows", type=int, default=20)
    q.set_defaults(func=_query)

    args = parser.parse_args(argv)
    args.func(args)


if __name__ == "__main__":
    main()
