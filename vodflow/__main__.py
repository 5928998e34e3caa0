"""Command line for the main jobs, for spark-submit or ``python -m vodflow``.

    python -m vodflow actions --messages M --catalog C --catalog-format csv --output O [--provider P]
    python -m vodflow actions-stream (--messages M | --from-servers S --from-topic T) --catalog C --output O
                                     [--servers S --topic T] [--avro] [--continuous]
    python -m vodflow replay --landing L --output O [--servers S --topic T] [--continuous]
    python -m vodflow land --messages M --table T --quarantine Q

``--catalog-format table`` with ``--metastore`` reads the catalog from a table of the Hive metastore.

Connection settings for the database jobs are passed to the functions in
``vodflow.plans.database`` by the calling job; they are not taken from this command line
so that credentials never appear in process listings.
"""

from __future__ import annotations

import argparse

from vodflow.plans import exports, playback, streams
from vodflow.plans.inputs import DEFAULT_PROVIDER
from vodflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="vodflow")
    sub = ap.add_subparsers(dest="job", required=True)
    a = sub.add_parser("actions", help="batch: messages -> canonical actions as JSON lines")
    s = sub.add_parser("actions-stream", help="stream: messages -> action JSON messages")
    r = sub.add_parser("replay", help="stream: landing-folder action files -> compact JSON messages")
    m = sub.add_parser("land", help="merge messages into the decoded events table")
    a.add_argument("--messages", required=True)
    a.add_argument("--quarantine", help="folder for messages that cannot be decoded")
    s.add_argument("--messages", help="folder of captured message files")
    s.add_argument("--from-servers", help="message bus to read the playback topic from")
    s.add_argument("--from-topic", help="playback topic, read from the earliest offset")
    for p in (a, s):
        p.add_argument("--catalog", required=True)
        p.add_argument("--catalog-format", default="parquet")
        p.add_argument("--output", required=True)
        p.add_argument("--provider", default=DEFAULT_PROVIDER)
        p.add_argument("--metastore", action="store_true", help="look up tables in the Hive metastore")
    for p in (s, r):
        p.add_argument("--avro", action="store_true", help="publish Avro records instead of JSON")
        p.add_argument("--servers")
        p.add_argument("--topic", default="viewing-actions")
        p.add_argument("--continuous", action="store_true", help="run until stopped instead of a bounded run")
    r.add_argument("--landing", required=True)
    r.add_argument("--output", required=True)
    m.add_argument("--messages", required=True)
    m.add_argument("--table", required=True)
    m.add_argument("--quarantine", required=True)
    args = ap.parse_args(argv)

    spark = build_session(f"vodflow-{args.job}", metastore=getattr(args, "metastore", False))
    if args.job == "actions":
        playback.run_actions_job(spark, args.messages, args.catalog, args.output, args.provider,
                                 args.catalog_format, quarantine_path=args.quarantine)
    elif args.job == "actions-stream":
        if not args.messages and not (args.from_servers and args.from_topic):
            ap.error("actions-stream needs --messages or --from-servers with --from-topic")
        streams.run_actions_stream(spark, args.messages, args.catalog, args.output, args.provider,
                                   args.catalog_format, args.topic, args.servers,
                                   available_now=not args.continuous, source_servers=args.from_servers,
                                   source_topic=args.from_topic, avro=args.avro).awaitTermination()
    elif args.job == "replay":
        streams.run_action_replay(spark, args.landing, args.output, args.topic, args.servers,
                                  available_now=not args.continuous, avro=args.avro).awaitTermination()
    elif args.job == "land":
        exports.merge_messages(spark, spark.read.parquet(args.messages), args.table, args.quarantine)


if __name__ == "__main__":
    main()
