"""Command line: run a batch job and write its result, stage the dump, or start a feed job.

    python -m infolens run JOB --data DIR --out PATH [--single-file] [--param NAME=VALUE ...]
    python -m infolens stage --data DIR --out PATH
    python -m infolens windows --data DIR --out DIR --checkpoint DIR [--size "3 seconds"]
                               [--unit s|ms] [--wikis enwiki,frwiki] [--trigger 60] [--once]
    python -m infolens changes --data DIR --out DIR --rejects DIR --checkpoint DIR [--once]
    python -m infolens log-lines --data DIR --checkpoint DIR
    python -m infolens subdomains --data DIR --out DIR --checkpoint DIR [--once]
    python -m infolens publish --data DIR --servers HOST:PORT --topic TOPIC --checkpoint DIR

``--data`` is a folder holding the tables by name (``articles.parquet`` or
``articles.jsonl``, ``countries``, ``requested_cities``, ``feed_messages``).
Feed jobs read ``feed_messages`` files as a stream, or a Kafka topic with
``--servers`` and ``--topic``. Batch results are written as headered CSV,
overwriting, and the elapsed time (including the write) is printed as JSON.
"""

from __future__ import annotations

import argparse
import inspect
import json
import os
import time

from infolens import jobs
from infolens.session import build_session
from infolens.sources import tables as io
from infolens.sources.feed import topic_stream
from infolens.streaming import changes as CH
from infolens.streaming import runner
from infolens.streaming import windows as W

# Jobs whose result is a single small file rather than a folder of parts.
SINGLE_FILE_JOBS = {"city_stats_extract", "corpus_stats"}

_HELPERS = {"articles", "countries", "requested_cities", "feed_messages", "feed_stream",
            "register_report_views"}


def batch_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
            and not name.startswith("_") and name not in _HELPERS}


def job_params(job, pairs: list[str]) -> dict:
    """``NAME=VALUE`` pairs as keyword arguments, typed like the job's defaults."""
    signature = inspect.signature(job)
    out = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in signature.parameters:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}")
        default = signature.parameters[name].default
        if isinstance(default, bool):
            out[name] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[name] = int(value)
        elif isinstance(default, float):
            out[name] = float(value)
        else:
            out[name] = None if value == "" and default is None else value
    return out


def _messages(spark, args):
    if args.command == "publish":
        # --servers and --topic name the target here, so the source has options of its own.
        if args.data:
            return jobs.feed_stream(spark, args.data)
        if not args.source_topic or args.source_topic == args.topic:
            raise SystemExit("publish needs --data, or a --source-topic other than --topic")
        return topic_stream(spark, args.servers, args.source_topic, args.starting_offsets)
    if args.servers:
        return topic_stream(spark, args.servers, args.topic, args.starting_offsets)
    return jobs.feed_stream(spark, args.data)


def _trigger(args):
    return dict(available_now=args.once, trigger_seconds=None if args.once else args.trigger)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="infolens")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run one batch job and write its result")
    run.add_argument("job", choices=sorted(batch_jobs()))
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--single-file", action="store_true")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="job parameter, e.g. limit=10 or country='Fr%%' (repeatable)")

    stage = sub.add_parser("stage", help="store the dump as a columnar table")
    stage.add_argument("--data", required=True)
    stage.add_argument("--out", required=True)
    stage.add_argument("--families", help="comma-separated types that get their own folder")

    feed_help = {
        "windows": "windowed edit counts per wiki, appended to CSV as windows close",
        "changes": "forwarded change records, with unreadable messages set aside",
        "log-lines": "print one line per change message",
        "subdomains": "running edit counts per server-name label",
        "publish": "write forwarded changes to a Kafka topic, keyed by wiki",
    }
    for name, text in feed_help.items():
        p = sub.add_parser(name, help=text)
        p.add_argument("--data")
        p.add_argument("--servers")
        p.add_argument("--topic")
        p.add_argument("--starting-offsets", default="latest")
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--out")
        p.add_argument("--trigger", type=int, default=60)
        p.add_argument("--once", action="store_true", help="process what is available, then stop")
        if name == "windows":
            p.add_argument("--size", default="3 seconds")
            p.add_argument("--delay", default="1 second")
            p.add_argument("--unit", default="s", choices=["s", "ms"])
            p.add_argument("--wikis")
        if name == "publish":
            p.add_argument("--source-topic", help="topic to read when --data is not given")
        if name in ("windows", "changes"):
            p.add_argument("--rejects", required=True)

    args = parser.parse_args(argv)
    spark = build_session("infolens-" + args.command)

    if args.command == "run":
        start = time.perf_counter()
        job = batch_jobs()[args.job]
        df = job(spark, args.data, **job_params(job, args.param))
        if args.single_file or args.job in SINGLE_FILE_JOBS:
            io.write_single_csv(df, args.out)
        else:
            io.write_table(df, args.out)
        print(json.dumps({"job": args.job, "seconds": round(time.perf_counter() - start, 3)}))
        return

    if args.command == "stage":
        from infolens.plans import corpus
        start = time.perf_counter()
        families = args.families.split(",") if args.families else None
        corpus.write_staged(jobs.articles(spark, args.data), args.out, families)
        print(json.dumps({"job": "stage", "seconds": round(time.perf_counter() - start, 3)}))
        return

    messages = _messages(spark, args)
    ck = args.checkpoint
    if args.command == "windows":
        wikis = args.wikis.split(",") if args.wikis else None
        counts = W.window_counts(CH.events(messages, args.unit), args.size, args.delay, wikis)
        queries = [runner.start_file_sink(counts, args.out, os.path.join(ck, "counts"), fmt="csv",
                                          **_trigger(args)),
                   runner.start_file_sink(CH.window_rejects(messages, args.unit), args.rejects,
                                          os.path.join(ck, "rejects"), fmt="csv", **_trigger(args))]
        if not args.once:
            queries.append(runner.start_console(W.window_log_lines(counts), os.path.join(ck, "log")))
    elif args.command == "changes":
        queries = [runner.start_file_sink(CH.change_records(messages), args.out,
                                          os.path.join(ck, "records"), fmt="parquet", **_trigger(args)),
                   runner.start_file_sink(CH.record_rejects(messages), args.rejects,
                                          os.path.join(ck, "rejects"), fmt="parquet", **_trigger(args))]
    elif args.command == "log-lines":
        queries = [runner.start_console(CH.change_log_lines(messages), ck, available_now=args.once)]
    elif args.command == "subdomains":
        queries = [runner.start_update_table(W.edits_by_subdomain(messages), args.out, ck,
                                             available_now=args.once, keys=["country"])]
    else:
        records = CH.topic_records(CH.change_records(messages))
        queries = [runner.start_topic_sink(records, args.servers, args.topic, ck, available_now=args.once)]

    if not args.once:
        spark.streams.awaitAnyTermination()
        return
    for q in queries:
        runner.run_to_end(q)
    if args.command == "windows":
        print(json.dumps({"rows_dropped_late": runner.rows_dropped_late(queries[0])}))
