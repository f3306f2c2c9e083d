"""Decode text lines from broker messages, log collector events and sharded byte stream records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import has_invalid_utf8, decode_payload

# Deduplication keys: rows that match on these columns are duplicate deliveries.
MESSAGE_DEDUP_KEYS = ("topic", "partition_id", "msg_offset")
RECORD_DEDUP_KEYS = ("shard_id", "sequence_no")


def stream_kafka_topics(
    spark: SparkSession, brokers: str, topics: Sequence[str], **options: str
) -> DataFrame:
    """Stream Kafka topics, normalized to the ``broker_messages`` schema.

    Requires Spark's ``spark-sql-kafka-0-10`` connector; ``options`` are passed through to it.
    """
    kafka_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        **options,
    }
    return normalize_kafka_records(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the ``broker_messages`` schema."""
    return records.select(
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def decode_broker_messages(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Decode messages from the subscribed topics into ``(topic, partition_id, msg_offset, ts, line)``."""
    return messages.filter(F.col("topic").isin(*topics)).select(
        *MESSAGE_DEDUP_KEYS, "ts", _decode_payload_line()
    )


def decode_collector_events(events: DataFrame) -> DataFrame:
    """Decode push- or pull-based collector events into ``(seq, ts, host, event_id, line)``."""
    host, event_id = (
        F.try_element_at("headers", F.lit(header)) for header in ("host", "id")
    )
    return events.select(
        "seq",
        "ts",
        host.alias("host"),
        event_id.alias("event_id"),
        _decode_payload_line(),
    )


def decode_shard_records(records: DataFrame) -> DataFrame:
    """Decode records into ``(shard_id, sequence_no, ts, line, repaired)``; ``repaired`` flags invalid UTF-8 payloads."""
    return records.select(
        *RECORD_DEDUP_KEYS,
        "ts",
        _decode_payload_line(),
        has_invalid_utf8(F.col("payload")).alias("repaired")
    )


def _decode_payload_line() -> Column:
    return decode_payload(F.col("payload")).alias("line")
