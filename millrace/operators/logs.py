"""Parse raw access-log lines into typed columns.

Every function takes a batch or streaming DataFrame with a ``line`` column and passes its other columns through.
They differ in how they handle malformed lines, because each kind of report has different requirements.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import access_log
from millrace.functions.evaluation import evaluate_once


def with_fields(lines: DataFrame, *field_names: str) -> DataFrame:
    """Add ``valid``, ``status`` and the requested log fields. Fields are null for malformed lines."""
    field_names = tuple(dict.fromkeys(("status", *field_names)))
    raw_fields = F.col("_field_texts")
    is_valid = raw_fields[0] != ""
    fields = {
        name: F.when(is_valid, access_log.cast_field(name, raw_fields[i]))
        for i, name in enumerate(field_names)
    }
    return (
        lines.withColumn(
            "_field_texts",
            evaluate_once(access_log.extract_fields(F.col("line"), field_names)),
        )
        .withColumns({"valid": is_valid, **fields})
        .drop("_field_texts")
    )


def parse_valid_lines(lines: DataFrame, *field_names: str) -> DataFrame:
    """Parse ``status`` and the requested log fields, dropping malformed lines."""
    return with_fields(lines, *field_names).filter("valid").drop("valid")


def parse_access_logs(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``valid`` and the nine typed fields. No row is dropped."""
    passthrough_cols = [column for column in lines.columns if column != "line"]
    return (
        with_fields(lines, *access_log.FIELDS)
        .withColumn("time", access_log.logged_time(F.col("time")))
        .select(*passthrough_cols, "valid", *access_log.FIELDS)
        .withColumnRenamed("time", "logged_time")
    )


def with_event_time(logs: DataFrame, use_offset: bool = False) -> DataFrame:
    """Add ``event_time`` from the parsed ``time`` field, or null if it is not a valid timestamp.

    The logged local time is used as is, unless ``use_offset`` is set to apply its UTC offset.
    """
    parse_time = access_log.true_time if use_offset else access_log.logged_time
    return logs.withColumn("event_time", evaluate_once(parse_time(F.col("time"))))


def parse_timestamped_events(
    lines: DataFrame, *field_names: str, use_offset: bool = False
) -> DataFrame:
    """Return valid lines that have an ``event_time``, with ``status`` and the requested fields."""
    events = with_event_time(parse_valid_lines(lines, "time", *field_names), use_offset)
    return events.filter(F.col("event_time").isNotNull()).drop("time")


def arrival_delays(lines: DataFrame) -> DataFrame:
    """Return valid lines with ``true_time``, ``logged_time`` and ``delay_seconds``.

    Clock skew can make the delay negative.
    """
    return (
        with_event_time(parse_valid_lines(lines, "time"), use_offset=True)
        .withColumnRenamed("event_time", "true_time")
        .withColumn("logged_time", access_log.logged_time(F.col("time")))
        .withColumn("delay_seconds", F.unix_seconds("ts") - F.unix_seconds("true_time"))
    )


def request_urls(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``url``. Malformed lines and incomplete requests map to ``[error]``."""
    urls = with_fields(lines, "request").withColumn(
        "url", access_log.extract_url_strict(F.col("request"))
    )
    return urls.drop("line", "valid", "status", "request")


def request_records(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``ip``, ``url``, ``status`` and ``agent``.

    Malformed lines are kept as the placeholder record ``error, error, 0, error``.
    """
    fields = {
        "ip": F.col("ip"),
        "url": access_log.extract_url_lenient(F.col("request")),
        "agent": F.col("agent"),
    }
    string_cols = {
        name: F.when(F.col("valid"), value).otherwise(access_log.MALFORMED_KEY)
        for name, value in fields.items()
    }
    return (
        with_fields(lines, "ip", "request", "agent")
        .withColumns({**string_cols, "status": F.coalesce("status", F.lit(0))})
        .drop("line", "valid", "request")
    )


def keyed_requests(lines: DataFrame) -> DataFrame:
    """Return ``(ip, url, status, agent, ts, seq)`` for records with a non-null ``ip``.

    Malformed lines share the key ``error``.
    """
    return (
        request_records(lines)
        .filter(F.col("ip").isNotNull())
        .select("ip", "url", "status", "agent", "ts", "seq")
    )


def visitor_addresses(lines: DataFrame) -> DataFrame:
    """Return ``(ts, ip)`` for valid lines with a non-null ``ip``."""
    return with_fields(lines, "ip").filter(F.col("ip").isNotNull()).select("ts", "ip")


def status_counts(
    lines: DataFrame, window_seconds: int = 3600, use_offset: bool = False
) -> DataFrame:
    """Return ``(window_start, window_end, status, hits)`` over tumbling event-time windows."""
    events = parse_timestamped_events(lines, use_offset=use_offset)
    counts = events.groupBy(
        F.window("event_time", f"{window_seconds} seconds"), "status"
    ).agg(F.count("*").alias("hits"))
    start = F.col("window.start").alias("window_start")
    end = F.col("window.end").alias("window_end")
    return counts.select(start, end, "status", "hits")


def status_classes(lines: DataFrame) -> DataFrame:
    """Count ``hits`` per status and add its health class and outcome flags. Malformed lines get status 0."""
    counts = (
        with_fields(lines)
        .groupBy(F.coalesce("status", F.lit(0)).alias("status"))
        .agg(F.count("*").alias("hits"))
    )
    success, redirect, error = access_log.outcome_flags(F.col("status"))
    return counts.select(
        "status",
        access_log.classify_status(F.col("status")).alias("health"),
        success.alias("success"),
        redirect.alias("redirect"),
        error.alias("error"),
        "hits",
    )
