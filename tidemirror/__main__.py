"""Command line: run a mirror until stopped, or until the available input is processed.

    python -m tidemirror --brokers broker:9092 --topics ods.shop --offsets earliest \\
        --security SASL_PLAINTEXT --specs /conf --root hdfs:///mirrors/shop

``--brokers file:<folder>`` reads archived record files instead of Kafka.
The checkpoint lives in ``<root>/checkpoint`` unless ``--checkpoint`` names
another; a restart with the same checkpoint continues where it stopped.
"""

from __future__ import annotations

import argparse
import sys


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="tidemirror", description="Mirror change topics into current tables.")
    p.add_argument("--brokers", required=True, help="Kafka bootstrap servers, or file:<folder> of record files")
    p.add_argument("--topics", required=True, help="comma-separated topic names")
    p.add_argument("--offsets", required=True, choices=["earliest", "latest"],
                   help="where a new checkpoint starts reading")
    p.add_argument("--security", required=True, choices=["PLAINTEXT", "SASL_PLAINTEXT"])
    p.add_argument("--specs", required=True, help="folder holding table_specs.parquet")
    p.add_argument("--root", required=True, help="shared folder for change tables, quarantine and checkpoint")
    p.add_argument("--checkpoint", default=None, help="checkpoint folder (default <root>/checkpoint)")
    p.add_argument("--available-now", action="store_true", help="stop once the available input is processed")
    p.add_argument("--trigger", default=None, help="processing-time trigger, such as '1 minute'")
    p.add_argument("--option", action="append", default=[], metavar="NAME=VALUE",
                   help="a Kafka source option, such as maxOffsetsPerTrigger=1000000 or kafka.sasl.mechanism=GSSAPI")
    p.add_argument("--sql-url", default=None, help="JDBC URL of a database: keep SQL tables current instead of files")
    p.add_argument("--sql-option", action="append", default=[], metavar="NAME=VALUE",
                   help="a connection property, such as user=mirror")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    from tidemirror.plans.common import specs
    from tidemirror.plans.streams import run_mirror, run_sql_mirror
    from tidemirror.session import build_session
    spark = build_session()
    common = dict(available_now=args.available_now, processing_time=args.trigger,
                  options=dict(option.split("=", 1) for option in args.option),
                  brokers=args.brokers, topics=args.topics, offsets=args.offsets, security=args.security)
    if args.sql_url:
        query = run_sql_mirror(spark, specs(spark, args.specs), args.sql_url, args.checkpoint or f"{args.root}/checkpoint",
                               properties=dict(option.split("=", 1) for option in args.sql_option), **common)
    else:
        query = run_mirror(spark, specs(spark, args.specs), args.root, checkpoint=args.checkpoint, **common)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
