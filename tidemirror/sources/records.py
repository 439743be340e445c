"""Kafka-style change records: live topics or an archive of them.

Records always carry the columns of Spark's Kafka source.  The schema is
fixed and never inferred, so archived records (Parquet files written from a
topic) and a live subscription feed the same operators.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tidemirror.sources.tables import table_path

TRANSPORT_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

EARLIEST, LATEST = -2, -1
SECURITY_PROTOCOLS = ("PLAINTEXT", "SASL_PLAINTEXT", "SASL_SSL", "SSL")


def read_records(spark: SparkSession, folder: str, name: str = "change_records", **options: str) -> DataFrame:
    """Archived topic records in a batch read, with the transport schema.

    ``spark.sql.files.maxPartitionBytes`` sets how finely the scan is split.
    """
    return spark.read.schema(TRANSPORT_SCHEMA).options(**options).parquet(table_path(folder, name))


def stream_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   file_glob: str | None = None, **options: str) -> DataFrame:
    """Archived topic records as a stream of Parquet files in folder ``path``.

    Files may arrive in any order; each is read once per checkpoint.
    ``file_glob`` restricts the stream to matching file names.
    """
    reader = spark.readStream.schema(TRANSPORT_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str = "change_records",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the records table ``name`` stored as ``name.parquet`` in ``folder``.

    The table may be one Parquet file or a folder of them; a one-option glob
    (``name.{parquet}``) lets the file source list either.
    """
    return stream_records(spark, f"{folder.rstrip('/')}/{name}.{{parquet}}", max_files_per_trigger)


def parse_topics(topics: str) -> list[str]:
    """Split a comma-separated topic list.  Names are taken exactly."""
    if topics is None or topics == "":
        raise ValueError("topics must name at least one topic")
    return topics.split(",")


def parse_starting_offsets(start: str):
    """Validate a start value: 'earliest', 'latest' or per-partition JSON.

    Returns the string for the first two and a ``{topic: {partition: offset}}``
    dict (int keys) for JSON, where -2 means earliest and -1 latest.
    """
    if start in ("earliest", "latest"):
        return start
    try:
        spec = json.loads(start)
    except (TypeError, ValueError):
        raise ValueError(f"startingOffsets must be 'earliest', 'latest' or JSON, not {start!r}") from None
    if not isinstance(spec, dict):
        raise ValueError("startingOffsets JSON must be an object of topics")
    out = {}
    for topic, parts in spec.items():
        if not isinstance(parts, dict):
            raise ValueError(f"offsets of topic {topic!r} must be an object of partitions")
        out[topic] = {}
        for p, off in parts.items():
            if not isinstance(off, int) or isinstance(off, bool) or off < EARLIEST:
                raise ValueError(f"bad offset {off!r} for {topic}:{p}")
            out[topic][int(p)] = off
    return out


def kafka_options(brokers: str, topics: str, starting_offsets: str = "earliest",
                  security: str = "PLAINTEXT", min_partitions: int | None = None, **extra: str) -> dict[str, str]:
    """Options for ``readStream.format('kafka')``.

    Security settings pass through as ``kafka.*`` options (for SASL, the
    JAAS login, ``kafka.sasl.kerberos.service.name`` and so on), so every
    executor's consumer gets them.  No consumer group is set: progress lives
    in the query's checkpoint.  ``min_partitions`` lets Spark split large
    offset ranges of a few topic partitions over more tasks, so parsing is
    spread without a shuffle.  Further options keep their names, such as
    ``maxOffsetsPerTrigger``; those for the broker's clients begin with ``kafka.``.
    """
    if not brokers:
        raise ValueError("brokers must not be empty")
    parse_topics(topics)
    parse_starting_offsets(starting_offsets)
    if security not in SECURITY_PROTOCOLS:
        raise ValueError(f"security must be one of {SECURITY_PROTOCOLS}, not {security!r}")
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": topics,
            "startingOffsets": starting_offsets, "kafka.security.protocol": security}
    if min_partitions:
        opts["minPartitions"] = str(int(min_partitions))
    return opts | extra


def kafka_stream(spark: SparkSession, brokers: str, topics: str, starting_offsets: str = "earliest",
                 security: str = "PLAINTEXT", **extra: str) -> DataFrame:
    """Subscribe to topics on a broker (needs the Kafka connector on the classpath)."""
    opts = kafka_options(brokers, topics, starting_offsets, security, **extra)
    return spark.readStream.format("kafka").options(**opts).load()


def subscribe(records: DataFrame, topics: str) -> DataFrame:
    """Only the records of the named topics (exact names, order irrelevant)."""
    return records.filter(F.col("topic").isin(parse_topics(topics)))


def apply_starting_offsets(records: DataFrame, topics: str, start: str) -> DataFrame:
    """Where a new read of an archived log starts.

    The archive stands for the whole retained log read to its end, so
    'earliest' keeps every record of the topics and 'latest' none.  For a
    JSON start, each subscribed partition must be named; the read keeps the
    records at or above its offset.  The value is checked before any data
    is read (only the list of partitions is looked up).
    """
    parsed = parse_starting_offsets(start)
    chosen = subscribe(records, topics)
    if parsed == "earliest":
        return chosen
    if parsed == "latest":
        return chosen.filter(F.lit(False))
    names = parse_topics(topics)
    unknown = [t for t in parsed if t not in names]
    if unknown:
        raise ValueError(f"startingOffsets names topics that are not subscribed: {unknown}")
    # The partition list is bounded by the topics' partition count.
    present = chosen.select("topic", "partition").distinct().collect()
    missing = [(r["topic"], r["partition"]) for r in present
               if r["partition"] not in parsed.get(r["topic"], {})]
    if missing:
        raise ValueError(f"startingOffsets omits partitions {sorted(missing)}")
    cond = F.lit(False)
    for topic, parts in parsed.items():
        for p, off in parts.items():
            if off == LATEST:
                continue
            here = (F.col("topic") == topic) & (F.col("partition") == p)
            cond = cond | (here if off == EARLIEST else here & (F.col("offset") >= off))
    return chosen.filter(cond)
