"""Command line for batch jobs and streaming entry points.

    python -m logtide list
    python -m logtide run JOB TABLES OUT
    python -m logtide stream ingest --topic T --index-root DIR --checkpoint DIR (--brokers B | --records DIR) ...
    python -m logtide stream relay|archive|cells|rows|tick-windows|topic-tick-windows ...
    python -m logtide compact-archive STAGING ROOT [--day D ...]

``run`` executes a batch job over the tables under TABLES and writes its rows
as Parquet to OUT, which must not exist yet, for example a quarantine table
or the deduplicated record table.  ``stream`` starts a streaming job and
waits for it (with ``--available-now`` it stops once the input is drained).
Use spark-submit on a cluster so that the cluster's settings, including
spark.checkpoint.dir, apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from logtide.plans import applications, cells, consumers, delivery, documents, records, ticks, topic_ticks, word_trends

MODULES = (documents, cells, records, topic_ticks, ticks, consumers, delivery, applications, word_trends)


def jobs() -> dict:
    """Every public job function: those taking (spark, root, ...) and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and str(sig.return_annotation).endswith("DataFrame"):
                found[name] = fn
    return found


def _source_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--topic", required=True)
    p.add_argument("--checkpoint", required=True)
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    source.add_argument("--records", help="folder of stored topic records (Parquet, topic-source schema)")
    p.add_argument("--available-now", action="store_true", help="drain the input, then stop")
    p.add_argument("--trigger-seconds", type=int, default=5)
    p.add_argument("--starting-offsets", default="earliest", help="where a new checkpoint starts: earliest, latest or JSON")
    p.add_argument("--option", action="append", default=[], metavar="NAME=VALUE",
                   help="reader option, such as kafka.security.protocol=SASL_SSL (repeatable)")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logtide")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run a batch job and write its rows as Parquet")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet datasets")
    run.add_argument("out", help="output folder (must not exist)")
    compact = sub.add_parser("compact-archive", help="roll staged archive lines into day/hour/part files")
    compact.add_argument("staging")
    compact.add_argument("root")
    compact.add_argument("--day", action="append", help="day to archive (repeatable); default all staged days")
    compact.add_argument("--tz", default="Asia/Shanghai")
    compact.add_argument("--max-bytes", type=int, default=delivery.ROLL_BYTES)

    stream = sub.add_parser("stream", help="start a streaming job").add_subparsers(dest="job", required=True)
    ingest = stream.add_parser("ingest", help="topic -> search index, upsert by record position")
    _source_args(ingest)
    ingest.add_argument("--index-root", required=True)
    ingest.add_argument("--index-name")
    ingest.add_argument("--doc-type")
    ingest.add_argument("--topics-table", help="topic catalogue, for the index and type of the topic")
    relay = stream.add_parser("relay", help="topic -> text files")
    _source_args(relay)
    relay.add_argument("--output", required=True)
    relay.add_argument("--needle", help="drop lines containing this text (case-sensitive)")
    archive = stream.add_parser("archive", help="topic -> daily archive, staged or in one go")
    _source_args(archive)
    target = archive.add_mutually_exclusive_group(required=True)
    target.add_argument("--staging", help="keep staging lines here for compact-archive")
    target.add_argument("--root", help="archive what has arrived since the last run here, then stop")
    archive.add_argument("--tz", default="Asia/Shanghai")
    archive.add_argument("--max-bytes", type=int, default=delivery.ROLL_BYTES, help="roll size of files under --root")
    archive.add_argument("--max-age-s", type=int, help="keep files by day alone and close them this long after their first record")
    cell = stream.add_parser("cells", help="topic -> wide-column cells")
    _source_args(cell)
    cell.add_argument("--table", required=True)
    cell.add_argument("--family", default="cf")
    rows = stream.add_parser("rows", help="topic -> single-column relational table")
    _source_args(rows)
    rows.add_argument("--url", required=True)
    rows.add_argument("--table", required=True)
    rows.add_argument("--user")
    rows.add_argument("--password")
    windows = stream.add_parser("tick-windows", help="landed tick files -> keyed windows")
    windows.add_argument("--input", required=True)
    windows.add_argument("--output", required=True)
    windows.add_argument("--checkpoint", required=True)
    windows.add_argument("--kind", choices=["sums", "concat", "totals"], default="sums")
    windows.add_argument("--available-now", action="store_true")
    windows.add_argument("--open-windows", help="after draining, store windows still open as a table here")
    topic_windows = stream.add_parser("topic-tick-windows", help="ticks topic -> window sums, merged watermark")
    _source_args(topic_windows)
    topic_windows.add_argument("--partitions", type=int, required=True)
    topic_windows.add_argument("--output", required=True)
    return parser


def _start_stream(spark, args):
    from logtide import streaming
    from logtide.sinks import write_table

    common = dict(brokers=getattr(args, "brokers", None), records_folder=getattr(args, "records", None),
                  available_now=args.available_now)
    if args.job == "tick-windows":
        q = streaming.start_tick_windows(spark, args.input, args.output, args.checkpoint, args.kind,
                                         available_now=args.available_now)
        q.awaitTermination()
        if args.open_windows:
            write_table(streaming.open_tick_windows(spark, args.checkpoint, args.kind), args.open_windows)
        return None
    common |= dict(starting_offsets=args.starting_offsets, options=dict(o.split("=", 1) for o in args.option))
    if args.job == "archive" and args.root:
        del common["available_now"]
        return streaming.archive_topic(spark, args.topic, args.root, args.checkpoint, tz=args.tz,
                                       max_bytes=args.max_bytes, max_age_s=args.max_age_s, **common)
    common["trigger_seconds"] = args.trigger_seconds
    if args.job == "ingest":
        return streaming.start_ingest_to_index(spark, args.topic, args.index_root, args.checkpoint,
                                               index_name=args.index_name, doc_type=args.doc_type,
                                               topics_table=args.topics_table, **common)
    if args.job == "relay":
        return streaming.start_relay(spark, args.topic, args.output, args.checkpoint, needle=args.needle, **common)
    if args.job == "archive":
        return streaming.start_archive(spark, args.topic, args.staging, args.checkpoint, tz=args.tz, **common)
    if args.job == "cells":
        return streaming.start_cells(spark, args.topic, args.table, args.checkpoint, family=args.family, **common)
    if args.job == "rows":
        return streaming.start_relational_rows(spark, args.topic, args.url, args.table, args.checkpoint,
                                               user=args.user, password=args.password, **common)
    return streaming.start_topic_tick_window_sums(spark, args.topic, args.partitions, args.output, args.checkpoint,
                                                  **common)


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.command == "run" and args.job not in jobs():
        parser.error(f"unknown job {args.job!r}; see `python -m logtide list`")

    from logtide.session import build_session

    spark = build_session(args.master) if args.master else build_session(master=None)
    if args.command == "run":
        from logtide.sinks.tables import write_table

        write_table(jobs()[args.job](spark, args.tables), args.out)
    elif args.command == "compact-archive":
        from logtide.streaming import compact_archive

        compact_archive(spark, args.staging, args.root, args.tz, args.max_bytes, days=args.day)
    else:
        query = _start_stream(spark, args)
        if query is not None:
            query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
