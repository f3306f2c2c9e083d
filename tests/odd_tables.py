"""Small edge-case tables covering nulls, ties, duplicates, boundary values and a hot key.

All data is synthetic, including the corrupted text.
"""

import math
import random
from pathlib import Path

from pyspark.sql import SparkSession

from tests.builders import Inbox, at, log_line

EDGE_CASE_LINES = [
    None,
    "",
    "garbage",
    log_line() + "\n",
    log_line() + " ",
    log_line(ip=""),
    log_line(ip="999.0.0.01"),
    log_line(ip="host.example"),
    log_line(request="-"),
    log_line(request=""),
    log_line(request="GET /two"),
    log_line(request=" /lead HTTP/1.1 "),
    log_line(request="GET  HTTP/1.1"),
    log_line(request="GET /a b HTTP/1.1"),
    log_line(url="/\uffff"),
    log_line(url="/😀"),
    log_line(status=0, agent="error"),
    log_line(status=101, agent='ua" "x'),
    log_line(status=999, size="9" * 19, agent=""),
    log_line(time="1/jAN/2024:05:30:07 +0530"),
    log_line(time="31/Dec/2023:20:30:00 -0330"),
    log_line(time="30/Feb/2024:00:00:00 +0000"),
    log_line(time="01/Jan/2024:00:00:00"),
    log_line(time="01/Jan/2024:00:00:00 local"),
    log_line(time="01/Jan/2024:00:00:00 +1801"),
]
EDGE_CASE_PAYLOADS = [
    b"",
    b"\xef\xbb\xbf" + log_line().encode(),
    b"a\xffb\xed\xa0\x80\xf0\x9f",
    "\ufffd".encode(),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    " a  b  ",
    "#A #a, # x#y #a",
    "É😀\t#tab",
    "two\nlines #É",
    "\ufeffmark\r",
    "a\u00a0#b",
]
EDGE_CASE_JSON = [
    None,
    "",
    "[]",
    '{"delete": {"text": "no"}}',
    '{"text": null}',
    '{"text": 5}',
    '{"Text": "case"}',
    '{"text": "cut',
    '{"text": "a"} tail',
    '{"text": ""}',
    '{"text": "#X \\ud83d\\ude00 #x #y", "user": {"name": "\\u00c9"}}',
    '{"user": "nobody", "quoted": {"user": {"name": "q"}, "text": "#q"}, "text": " #y "}',
    '{"user": {"name": 7}, "text": "plain"}',
]
EDGE_CASE_VECTORS = [
    None,
    "",
    "[]",
    "[1]",
    "[1,2,3]",
    "[1e999,2]",
    "[NaN,2]",
    " [ 5e4 , 30 ] ",
    "(2,[1],[7])",
    "(2,[1,0],[1,2])",
]
EDGE_CASE_POINTS = [
    None,
    "1",
    "1,",
    ",1",
    "1,2 3",
    "1e999,1",
    " 2 , -1 ",
    "(0.5,[1])",
    "(1,(1,[],[]))",
    "(1,(1,[1],[2]))",
]


def build() -> dict[str, list[tuple]]:
    """Return each table's rows, in no particular order, keyed by table name."""
    rng = random.Random(7)

    def generate_log_line(second: float) -> str:
        ip = "10.9.9.9" if rng.random() < 0.35 else f"10.0.0.{rng.randrange(25)}"
        log_time = at(
            second - rng.choice([0, 0, 0, 60, 61, 2000, 5000, -4000])
        ).strftime("%d/%b/%Y:%H:%M:%S +0000")
        return log_line(
            ip,
            f"/{int(rng.paretovariate(0.6)) % 40}",
            rng.choice([200, 200, 204, 301, 404, 500]),
            log_time,
        )

    def with_seq_and_timestamp(rows: list[tuple]) -> list[tuple]:
        return [
            (seq, at(row[0]), *row[1:])
            for seq, row in zip(
                rng.sample(range(-99, 9999), len(rows)), rows, strict=True
            )
        ]

    def generate_payload(second: float) -> bytes:
        return (
            rng.choice(EDGE_CASE_PAYLOADS)
            if rng.random() < 0.2
            else generate_log_line(second).encode()
        )

    def sample_training_second() -> float:
        return rng.choice([1, 2, 4, 5]) + rng.choice([0, 0.5, 0.999])

    seconds = [rng.randrange(0, 9000, 10) + rng.choice([0, 0.25]) for _ in range(400)]
    log_rows = [
        (second, generate_log_line(second))
        for second in seconds
        if not 3000 <= second < 3700
    ]
    log_rows += [(rng.randrange(600), line) for line in EDGE_CASE_LINES * 2] + [
        (9000, "garbage")
    ]
    log_rows += [
        (second, log_line("10.1.1.1")) for second in (0, 1800, 3600.000001, 7200)
    ]
    for second, successes, failures in [
        (30, 0, 101),
        (33, 60, 60),
        (36, 100, 50),
        (1827, 0, 101),
        (1830, 0, 105),
    ]:
        log_rows += [
            (second + 1, log_line(f"10.2.0.{n % 3}", f"/{n % 14}", 200))
            for n in range(successes)
        ]
        log_rows += [
            (second + 1, log_line(f"10.2.0.{n % 4}", f"/{n % 13}", 503))
            for n in range(failures)
        ]

    offsets = [-1, 0, 1, 2, 62, 63, 64, 65, 127, 129, 191, 256, 2**40, *range(300, 440)]
    topic_partitions = [
        ("web.access", 0),
        ("web.access", 1),
        ("web.access.staging", 0),
        ("Web.Access", 0),
    ]
    messages = [
        (
            topic,
            partition,
            offset,
            at(rng.randrange(700)),
            None,
            generate_payload(0) if offset % 9 else None,
        )
        for topic, partition in topic_partitions
        for offset in (offsets if partition else offsets[:13])
    ]
    records = [
        (
            f"shard-{n % 2}",
            f"{'0' * (n % 3)}{n // 6}",
            at(n * 7.5),
            "web-1",
            generate_payload(n),
        )
        for n in range(90)
    ]
    headers = [
        None,
        {},
        {"ID": "x", "Host": "h"},
        {"id": None},
        *({"id": event_id, "host": "h"} for event_id in ("", "a", "A")),
    ]
    profiles = [
        (group, f"[{30_000 * (group + 1) + rng.randrange(9000)},{20 + 9 * group}]")
        for group in [0, 0, 1, 2, 4] * 12
    ]
    spend_lines = [
        f"{-x + rng.gauss(0, 0.2):.3f},{x:.3f}"
        for x in (rng.gauss(0, 1) for _ in range(60))
    ]
    visits = [
        (rng.gauss(80, 9), [rng.random(), 0.1, rng.randrange(9) * 1e5])
        for _ in range(50)
    ]
    visits += [
        (None, [1, 2, 3]),
        (math.nan, [1, 2, 3]),
        (1, None),
        (1, [1, 2]),
        (1, [1, None, 3]),
        (1, [1, math.inf, 3]),
    ]
    embeddings = [
        None,
        [1.0] * 63,
        [math.nan] * 64,
        *[[0.5] * 64] * 3,
        *([rng.random() for _ in range(64)] for _ in range(40)),
    ]
    return {
        "access_lines": with_seq_and_timestamp(
            [
                (second, rng.choice(["a", "a", "A", "", None]), line)
                for second, line in log_rows
            ]
        ),
        "broker_messages": messages + messages[::5] + messages[:1] * 40,
        "shard_records": records + records[::4],
        "collector_events": with_seq_and_timestamp(
            [
                (
                    n // 2 * 9,
                    rng.choice(headers),
                    generate_payload(n) if n % 9 else None,
                )
                for n in range(80)
            ]
        ),
        "stored_requests": [
            ("error", None, None, None, at(99_999)),
            ("10.1.1.1", "/tie", 200, "old", at(7200)),
            ("10.9.9.9", "/old", 200, "old", at(-5)),
            ("10.8.8.8", None, 404, "gone", at(-5)),
        ],
        "posts": with_seq_and_timestamp(
            [
                (
                    rng.choice([2, 2, 2.5, rng.randrange(800)]),
                    rng.choice([None, {"name": None}, {"name": "É"}]),
                    text,
                )
                for text in EDGE_CASE_TEXTS * 4
                + [
                    f"w{n % 17} #t{int(rng.paretovariate(0.5)) % 30}"
                    for n in range(1100)
                ]
            ]
        ),
        "post_feed": with_seq_and_timestamp(
            [(rng.randrange(120), line) for line in EDGE_CASE_JSON * 2]
            + [(400, "no post in this minute")]
        ),
        "profile_train_lines": with_seq_and_timestamp(
            [
                (sample_training_second(), line)
                for line in EDGE_CASE_VECTORS + [v for _, v in profiles]
            ]
        ),
        "profile_test_lines": with_seq_and_timestamp(
            [
                (rng.randrange(8), f"({label},{vector})")
                for label, vector in profiles
                + [(-1.9, "[47500,25]"), (1e30, "[0,0]")]
                + [(1, v) for v in EDGE_CASE_VECTORS]
            ]
        ),
        "spend_train_lines": with_seq_and_timestamp(
            [(-2, "1,0.1"), (-2, "1,0.1"), (-1, "1,0.3")]
            + [
                (sample_training_second(), line)
                for line in EDGE_CASE_POINTS + spend_lines
            ]
        ),
        "spend_test_lines": with_seq_and_timestamp(
            [(rng.randrange(-3, 8), line) for line in EDGE_CASE_POINTS + spend_lines]
        ),
        "visit_points": with_seq_and_timestamp(
            [(sample_training_second(), *visit) for visit in visits]
        ),
        "embeddings": list(enumerate(embeddings, -7)),
    }


def write(spark: SparkSession, data_dir: Path) -> None:
    """Write each table as two files that both span the table's full time range."""
    for table, rows in build().items():
        Inbox(spark, data_dir, table).deliver(rows[::2]).deliver(rows[1::2])
