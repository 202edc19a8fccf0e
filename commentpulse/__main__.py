"""Command line: run a result job over a data folder.

    python -m commentpulse all --data /data/comments --out /shared/run-1
    python -m commentpulse top-articles --data ... --out ... --console
    python -m commentpulse top-users --data ... --out ... --topics --servers host:9092

    python -m commentpulse all --data ... --out ... --follow "1 minute" --delay "21 days"

``all`` writes the nine results; the single-query jobs write three each.
Result folders go to ``<out>/results/<result name>``; files are on by default,
topics and console off. With ``--follow`` the job runs on as a stream, over message
files that arrive in the data folder, or over ``--from-topic`` of ``--servers``.
"""

from __future__ import annotations

import argparse

from commentpulse.plans.jobs import GROUPS, run_job
from commentpulse.session import get_session
from commentpulse.sources.sinks import TOPIC_TEMPLATE, SinkSettings
from commentpulse.sources.tables import comment_authors, comment_messages
from commentpulse.streaming.jobs import start_results_job
from commentpulse.streaming.sources import kafka_message_stream, message_file_stream

JOB_GROUPS = {"all": GROUPS, "top-articles": ("articles",), "comments-count": ("histograms",),
              "top-users": ("users",)}


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="commentpulse")
    ap.add_argument("job", choices=sorted(JOB_GROUPS))
    ap.add_argument("--data", required=True, help="folder with comment_messages and comment_authors")
    ap.add_argument("--out", required=True, help="shared folder for the landed tables, index and results")
    ap.add_argument("--no-files", action="store_true")
    ap.add_argument("--topics", action="store_true")
    ap.add_argument("--console", action="store_true")
    ap.add_argument("--servers")
    ap.add_argument("--follow", metavar="INTERVAL", help="run as a stream with this trigger interval")
    ap.add_argument("--from-topic", help="read the stream from this topic instead of files")
    ap.add_argument("--delay", default="21 days", help="how late comments of a stream may arrive")
    ap.add_argument("--topic-template", default=TOPIC_TEMPLATE)
    args = ap.parse_args(argv)
    spark = get_session()
    groups = JOB_GROUPS[args.job]
    authors = comment_authors(spark, args.data) if "users" in groups else None
    sinks = SinkSettings(files=not args.no_files, topics=args.topics, console=args.console,
                         topic_template=args.topic_template, servers=args.servers)
    if args.follow:
        messages = (kafka_message_stream(spark, args.servers, args.from_topic) if args.from_topic
                    else message_file_stream(spark, f"{args.data}/comment_messages.parquet"))
        start_results_job(messages, authors, args.out, args.delay, groups, sinks, args.follow)
        spark.streams.awaitAnyTermination()
        return
    run_job(spark, comment_messages(spark, args.data), authors, args.out, groups, sinks).count()


if __name__ == "__main__":
    main()
