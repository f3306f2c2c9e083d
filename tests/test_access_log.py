"""Tests for access log parsing. The malformed lines are synthetic."""

import random
import re

from pyspark.sql import functions as F

from millrace.functions.access_log import FIELDS, extract_fields
from millrace.operators import logs
from tests.builders import at, make_lines_df, log_line
from tests.compare import to_tuples


def collect_results_by_case(df, cases, *columns):
    """Map each test case to a tuple of its row's values, or to a scalar if only one column is selected."""
    values_by_seq = {
        seq: row[0] if len(row) == 1 else tuple(row)
        for seq, *row in to_tuples(df.select("seq", *columns))
    }
    return {case: values_by_seq[seq] for seq, case in enumerate(cases)}


def test_parses_line_into_nine_typed_fields(spark):
    line = '1.2.3.4 id ann [01/Jan/2024:00:00:07 -0800] "GET /a?b=%20 HTTP/1.1" 200 0512 "https://x.example/" "ua 1"'
    assert to_tuples(
        logs.parse_access_logs(make_lines_df(spark, [line, "garbage"]))
    ) == [
        (
            0,
            True,
            "1.2.3.4",
            "id",
            "ann",
            at(7),
            "GET /a?b=%20 HTTP/1.1",
            200,
            512,
            "https://x.example/",
            "ua 1",
        ),
        (1, False, *[None] * 9),
    ]


def test_valid_line_requires_full_match(spark):
    cases = {
        log_line(ip=""): True,
        log_line(ip="999.0.0.1"): True,
        log_line(request=""): True,
        log_line(ip="host.example"): False,
        log_line(ip="::1"): False,
        log_line(ip="١.0.0.1"): False,
        log_line(status=2000): False,
        log_line(agent="a\u2028b"): False,
        log_line() + " ": False,
        log_line() + "\n": False,
        log_line() + "\n" + log_line(): False,
        "\ufeff" + log_line(): False,
        log_line().removesuffix(' "-" "ua"'): False,
        "200\n1.1.1.1": False,
        "": False,
        None: False,
    }
    assert (
        collect_results_by_case(
            logs.with_fields(make_lines_df(spark, cases), "ip"), cases, "valid"
        )
        == cases
    )


def test_parsing_embedded_delimiters_matches_reference_regex(spark):
    reference_regex = re.compile(
        r'(\d{1,3}(?:\.\d{1,3}){3})? (\S+) (\S+) \[(.+?)\] "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"'
    )
    rng = random.Random(9)
    fragments = ['] "', '" 200 5 "', '" "', '"', " ", "]", "x", " 404 "]
    lines = [
        "1.1.1.1 - - [" + "".join(rng.choices(fragments, k=rng.randrange(3, 14)))
        for _ in range(5000)
    ]
    expected = [
        (
            (
                list(match.groups())
                if (match := reference_regex.fullmatch(line))
                else [""] * 9
            ),
        )
        for line in lines
    ]
    assert sum(fields[0] != "" for (fields,) in expected) > 100
    assert (
        to_tuples(
            make_lines_df(spark, lines).select(extract_fields(F.col("line"), FIELDS))
        )
        == expected
    )


def test_adversarial_line_does_not_cause_catastrophic_backtracking(spark):
    adversarial_line = "1.1.1.1 - - [" + '] "" 200 5 "" "' * 1000 + "never closed"
    assert logs.parse_valid_lines(make_lines_df(spark, [adversarial_line])).isEmpty()


def test_edge_case_fields_are_preserved_or_parsed_as_null(spark):
    cases = {
        log_line(ip="", size="-"): (None, None, "ua"),
        log_line(size="9" * 18, agent='ua" "x'): ("10.0.0.1", 10**18 - 1, 'ua" "x'),
        log_line(size="1" * 19, agent=""): ("10.0.0.1", None, ""),
        log_line(size="+5", agent=r"$1 \n"): ("10.0.0.1", None, r"$1 \n"),
    }
    assert (
        collect_results_by_case(
            logs.parse_access_logs(make_lines_df(spark, cases)),
            cases,
            "ip",
            "byte_count",
            "agent",
        )
        == cases
    )


def test_request_urls_require_three_tokens_and_records_at_least_two(spark):
    cases = {
        "GET /a HTTP/1.1": ("/a", "/a"),
        "GET /a HTTP/1.1  ": ("/a", "/a"),
        "GET  HTTP/1.1": ("", ""),
        " GET /a": ("GET", "GET"),
        "GET /a": ("[error]", "/a"),
        "GET /a b HTTP/1.1": ("[error]", "/a"),
        "GET ": ("[error]", "[error]"),
        "-": ("[error]", "[error]"),
    }
    lines_df = make_lines_df(spark, [log_line(request=request) for request in cases])
    strict, lenient = (
        collect_results_by_case(view(lines_df), cases, "url")
        for view in (logs.request_urls, logs.request_records)
    )
    assert {request: (strict[request], lenient[request]) for request in cases} == cases


def test_malformed_line_handling_per_view(spark):
    lines_df = make_lines_df(spark, ["garbage"])
    assert to_tuples(logs.request_urls(lines_df)) == [(0, "[error]")]
    records_df = logs.request_records(lines_df)
    assert to_tuples(records_df.select("ip", "url", "status", "agent")) == [
        ("error", "error", 0, "error")
    ]
    assert to_tuples(logs.status_classes(lines_df)) == [(0, "Other", 0, 0, 0, 1)]
    assert logs.parse_valid_lines(lines_df).isEmpty()


def test_parses_event_time_with_and_without_utc_offset(spark):
    cases = {
        "01/Jan/2024:00:00:07 -0800": (at(7), at(8 * 3600 + 7)),
        "1/jAN/2024:05:45:00 +0545": (at(5.75 * 3600), at(0)),
        "01/Jan/2024:00:00:00 -0030": (at(0), at(1800)),
        "01/Jan/2024:18:00:00 +1800": (at(18 * 3600), at(0)),
        "01/Jan/2024:00:00:00 +1801": (at(0), None),
        "01/Jan/2024:00:00:00 +0060": (at(0), None),
        "01/Jan/2024:00:00:00 x +0100": (at(0), None),
        "01/Jan/2024:00:00:00": (None, None),
        "01/Jan/2024:00:00:00 ": (None, None),
        "32/Jan/2024:00:00:00 +0000": (None, None),
        "29/Feb/2023:00:00:00 +0000": (None, None),
        "01/Foo/2024:00:00:00 +0000": (None, None),
        "01/Jan/2024:24:00:00 +0000": (None, None),
        "01/Jan/2024:23:59:60 +0000": (None, None),
    }
    parsed_df = logs.with_fields(
        make_lines_df(spark, [log_line(time=time) for time in cases]), "time"
    )
    local_times, utc_times = (
        collect_results_by_case(
            logs.with_event_time(parsed_df, apply_offset), cases, "event_time"
        )
        for apply_offset in (False, True)
    )
    assert {time: (local_times[time], utc_times[time]) for time in cases} == cases


def test_alarms_and_sessions_classify_statuses_differently(spark):
    lines_df = make_lines_df(
        spark, [log_line(status=status) for status in (101, 299, 300, 404, 599, 600)]
    )
    assert sorted(to_tuples(logs.status_classes(lines_df).drop("hits"))) == [
        (101, "Other", 0, 0, 0),
        (299, "Success", 1, 0, 0),
        (300, "Other", 0, 1, 0),
        (404, "Other", 0, 0, 1),
        (599, "Failure", 0, 0, 1),
        (600, "Other", 0, 0, 0),
    ]
