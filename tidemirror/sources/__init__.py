"""Where change messages and mirror tables come from."""

from tidemirror.sources.records import (TRANSPORT_SCHEMA, read_records, stream_records, stream_table, kafka_options,
                                        kafka_stream, subscribe, parse_topics, parse_starting_offsets,
                                        apply_starting_offsets)
from tidemirror.sources.tables import read_table_specs, read_member_base, read_offset_commits, table_path

__all__ = ["TRANSPORT_SCHEMA", "read_records", "stream_records", "stream_table", "kafka_options", "kafka_stream",
           "subscribe", "parse_topics", "parse_starting_offsets", "apply_starting_offsets",
           
           "read_table_specs", "read_member_base", "read_offset_commits", "table_path"]
