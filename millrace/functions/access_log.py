"""Column expressions for parsing web access logs and interpreting their fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.time import add_seconds

# Combined Log Format regex and the names of its nine capture groups, in order. The two atomic groups
# do not affect the result; they prevent catastrophic backtracking on maliciously crafted lines.
COMBINED_LOG = (
    r'(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) \[((?>.+?(?=\] ")))\] '
    r'"(.*?)" (\d{3}) (\S+) "((?>.*?(?=" ")))" "(.*)"'
)
FIELDS = (
    "ip",
    "client",
    "user_name",
    "time",
    "request",
    "status",
    "byte_count",
    "referer",
    "agent",
)

# Sentinel values for the URL of an invalid request and for the text fields of a malformed line.
INVALID_URL = "[error]"
MALFORMED_KEY = "error"

_LOCAL_TIMESTAMP_PATTERN = (
    r"\A(\d{1,2}/[A-Za-z]{3}/(?!0000)\d{4}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) ."
)
_ZONE_OFFSET_PATTERN = r"\A[^ ]++ ([+-](?:(?:0\d|1[0-7])[0-5]\d|1800))\z"


def extract_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Extract the given fields as an array of strings, all of which are empty if the line is malformed.

    The regex runs once regardless of how many fields are requested: the match is replaced with the
    requested capture groups, delimited by a newline, which cannot appear in any field.
    """
    replacement = "\n".join(f"${FIELDS.index(name) + 1}" for name in field_names)
    line_pattern = rf"\A(?:{COMBINED_LOG}\z|(?s:.*))"
    return F.split(
        F.regexp_replace(F.coalesce(line, F.lit("")), line_pattern, replacement), "\n"
    )


def cast_field(name: str, text: Column) -> Column:
    """Cast a field of a well-formed line to its data type. A missing IP or unparseable byte count becomes null."""
    if name == "ip":
        return F.when(text != "", text)
    if name == "status":
        return text.try_cast("int")
    if name == "byte_count":
        return F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("long"))
    return text


def extract_url_strict(request: Column) -> Column:
    """Return the URL of a complete ``method url protocol`` request, or ``INVALID_URL`` otherwise."""
    tokens = F.split(F.rtrim(request), " ")
    return F.when(F.size(tokens) == 3, F.get(tokens, 1)).otherwise(INVALID_URL)


def extract_url_lenient(request: Column) -> Column:
    """Return the second token of a request in any format, or ``INVALID_URL`` if there is none."""
    return F.coalesce(F.get(F.split(F.rtrim(request), " "), 1), F.lit(INVALID_URL))


def logged_time(time: Column) -> Column:
    """Parse a time field's local timestamp as UTC, ignoring its time zone offset.

    Returns null if the time zone is missing or the date is invalid; invalid dates never roll over.
    """
    local_time = F.regexp_extract(time, _LOCAL_TIMESTAMP_PATTERN, 1)
    return F.try_to_timestamp(
        F.concat(local_time, F.lit("Z")), F.lit("d/MMM/yyyy:HH:mm:ssX")
    )


def true_time(time: Column) -> Column:
    """Convert a time field to UTC. Returns null unless its time zone is an offset of at most 18 hours."""
    hhmm = F.regexp_extract(time, _ZONE_OFFSET_PATTERN, 1).try_cast("int")
    offset_seconds = (hhmm / 100).cast("int") * 3600 + hhmm % 100 * 60
    return add_seconds(logged_time(time), -offset_seconds)


def is_success(status: Column) -> Column:
    """Return whether the status indicates success (2xx)."""
    return status.between(200, 299)


def is_failure(status: Column) -> Column:
    """Return whether the status is a server error (5xx). Client errors do not reflect site health."""
    return status.between(500, 599)


def classify_status(status: Column) -> Column:
    """Classify a status for health monitoring as ``Success`` (2xx), ``Failure`` (5xx) or ``Other``."""
    return (
        F.when(is_success(status), "Success")
        .when(is_failure(status), "Failure")
        .otherwise("Other")
    )


def outcome_flags(status: Column) -> tuple[Column, Column, Column]:
    """Return 0/1 flags for the client-facing outcome: success (2xx), redirect (3xx) and error (4xx or 5xx)."""
    success = is_success(status)
    redirect = status.between(300, 399)
    error = status.between(400, 599)
    return success.cast("int"), redirect.cast("int"), error.cast("int")
