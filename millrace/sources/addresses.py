"""Open a streaming source from an address such as ``folder:/logs`` or ``kafka:host:9092``."""

import pkgutil
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.sources import envelopes
from millrace.sources.custom import stream_custom_lines
from millrace.sources.tables import SCHEMAS, stream_stored_lines, stream_parquet
from millrace.sources.text import stream_socket_lines, stream_text_folder

ADDRESSES = {
    "socket:HOST:PORT": "text lines from a TCP server",
    "folder:PATH": "text files that land in a folder",
    "lines:PATH": "stored lines (Parquet)",
    "posts:PATH": "stored posts (Parquet)",
    "kafka:BROKERS": "live Kafka topics",
    "broker:PATH": "landed broker messages (Parquet)",
    "collector:PATH": "landed events of a log collector (Parquet)",
    "shards:PATH": "landed records of a sharded byte stream (Parquet)",
    "custom:MODULE.CLASS": "a Python data source",
}


@dataclass(frozen=True)
class Source:
    """A streaming DataFrame and, for at-least-once sources, its deduplication keys (``identity``)."""

    rows: DataFrame
    identity: Sequence[str] = ()


def open_source(
    spark: SparkSession,
    address: str,
    topics: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    files_per_batch: int | None = None,
) -> Source:
    """Open a source listed in ``ADDRESSES``. Brokers require ``topics``; ``options`` apply to Kafka and custom sources."""
    source_type, _, target = address.partition(":")
    if source_type in ("kafka", "broker") and not topics:
        raise ValueError(f"the source {address} needs topics")

    def stream_landed_table(table: str) -> DataFrame:
        return stream_parquet(spark, target, SCHEMAS[table], files_per_batch)

    match source_type:
        case "socket":
            host, _, port = target.rpartition(":")
            return Source(stream_socket_lines(spark, host, int(port)))
        case "folder":
            return Source(stream_text_folder(spark, target, files_per_batch))
        case "lines":
            return Source(stream_stored_lines(spark, target, files_per_batch))
        case "posts":
            return Source(stream_landed_table("posts"))
        case "kafka":
            return Source(
                envelopes.decode_broker_messages(
                    envelopes.stream_kafka_topics(
                        spark, target, topics, **(options or {})
                    ),
                    topics,
                )
            )
        case "broker":
            return Source(
                envelopes.decode_broker_messages(
                    stream_landed_table("broker_messages"), topics
                ),
                envelopes.MESSAGE_DEDUP_KEYS,
            )
        case "collector":
            return Source(
                envelopes.decode_collector_events(
                    stream_landed_table("collector_events")
                )
            )
        case "shards":
            return Source(
                envelopes.decode_shard_records(stream_landed_table("shard_records")),
                envelopes.RECORD_DEDUP_KEYS,
            )
        case "custom":
            return Source(
                stream_custom_lines(
                    spark, pkgutil.resolve_name(target), **(options or {})
                )
            )
    raise ValueError(
        f"unknown source {address!r}; expected one of {', '.join(ADDRESSES)}"
    )
