"""Test tokenization, text length, payload decoding and JSON parsing. All posts and malformed inputs are synthetic."""

import json
import random

from pyspark.sql import functions as F

from millrace.functions import text
from millrace.operators import posts
from millrace.sources.tables import SCHEMAS
from tests.builders import at, frame, make_lines_df
from tests.compare import to_tuples


def apply_column_function(spark, column_fn, inputs):
    return dict(
        to_tuples(make_lines_df(spark, inputs).select("line", column_fn(F.col("line"))))
    )


def make_posts_df(spark, *texts, author=None):
    return frame(
        spark,
        [(seq, at(0), author, body) for seq, body in enumerate(texts)],
        SCHEMAS["posts"],
    )


def test_only_trailing_empty_tokens_are_dropped(spark):
    cases = {
        "a  b  ": ["a", "", "b"],
        " a": ["", "a"],
        "a\tb\u00a0c": ["a\tb\u00a0c"],
        "": [""],
        "  ": None,
        None: None,
    }
    assert apply_column_function(spark, text.tokens, cases) == cases


def test_tokens_are_classified_as_hashtags_or_words(spark):
    posts_df = make_posts_df(spark, "#A #a,  # x#y İ ΟΔΟΣ")
    assert [tag for _, tag in to_tuples(posts.explode_hashtags(posts_df))] == [
        "#a",
        "#a,",
        "#",
    ]
    assert to_tuples(posts_df.select(text.extract_hashtags(F.col("text")))) == [
        (["#a", "#a,", "#"],)
    ]
    assert [word for _, word in to_tuples(posts.explode_words(posts_df))] == [
        "",
        "x#y",
        "İ".lower(),
        "οδος",
    ]
    assert posts.explode_words(posts_df, keep_empty=False).count() == 3


def test_length_counts_utf16_code_units(spark):
    cases = {"a😀": 3, "e\u0301\n": 3, "": 0, "\ufeff": 1, None: None}
    assert apply_column_function(spark, text.utf16_length, cases) == cases


def test_missing_post_fields_are_formatted_as_null(spark):
    assert to_tuples(posts.format_posts(make_posts_df(spark, None)).select("line")) == [
        ("[null]: null",)
    ]
    assert to_tuples(
        posts.format_posts(make_posts_df(spark, " %s\n", author={"name": ""})).select(
            "line"
        )
    ) == [("[]:  %s\n",)]


def test_invalid_utf8_replacement_matches_python(spark):
    rng = random.Random(1)
    alphabet = (
        b"a\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
    )
    payloads = [
        bytes(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)
    ] + ["\ufffd".encode()]
    payload_col = F.col("payload")
    decoded_df = frame(spark, zip(payloads), "payload binary").select(
        text.decode_payload(payload_col), text.has_invalid_utf8(payload_col)
    )
    expected = [
        (raw.decode(errors="replace"), raw.decode(errors="replace").encode() != raw)
        for raw in payloads
    ]
    assert to_tuples(decoded_df) == expected


def test_post_must_be_single_json_object_with_string_text(spark):
    null_fields = (None, None)
    cases = {
        ' {"user": {"name": "\\u00c9"}, "text": " \\ud83d\\ude00\\n"}\n': (
            "É",
            " 😀\n",
        ),
        '{"text": "a", "text": "b", "user": {"name": "x", "name": "y"}}': ("y", "b"),
        '{"text": "", "quoted": {"user": {"name": "q"}, "text": "q"}}': (None, ""),
        '{"text": "a", "user": {"name": 5}}': (None, "a"),
        '{"text": "a", "user": [{"name": "x"}]}': (None, "a"),
        '{"text": "a", "user": "{\\"name\\": \\"x\\"}"}': (None, "a"),
        '{"text": "a", "user": {"name": "x"}, "user": 3}': (None, "a"),
        '{"text": "a", "_seal": "of another type"}': (None, "a"),
        '{"text":"x","user":{"name":"n","e":{"a":1,"a":2}}}': ("n", "x"),
        '{"user":{"name":"a"},"user":{"name":"b","name":"c"},"text":"x"}': ("c", "x"),
        '{"te\\u0078t": "a", "stext": 1, "ext": "b"}': (None, "a"),
        '{"text":"ok","text":{"a":1,"a":2}}': null_fields,
        '{"text": "a", "text": null}': null_fields,
        '{"text": 1}': null_fields,
        '{"text": {"text": "a"}}': null_fields,
        '{"Text": "a"}': null_fields,
        '[{"text": "a"}]': null_fields,
        '{"text": "a"} x': null_fields,
        '{"text": "a"}]': null_fields,
        '{"text": "a"},{"text": "b"}': null_fields,
        '{"text": "a",}': null_fields,
        '{"text": "a", "n": NaN}': null_fields,
        '{"text": "raw\ttab"}': null_fields,
        "{'text': 'a'}": null_fields,
        '{"text": "a"': null_fields,
        "": null_fields,
        None: null_fields,
    }
    parsed_df = posts.parse_feed(make_lines_df(spark, cases))
    assert {
        line: (name, body)
        for line, name, body in to_tuples(parsed_df.select("line", "user_name", "text"))
    } == cases


def test_duplicate_json_key_handling_matches_python_at_any_depth(spark):
    rng = random.Random(2)
    scalars = [
        '"s"',
        '""',
        '"{\\"name\\": \\"x\\"}"',
        '"\\\\"',
        '"é \\u00e9"',
        '"null"',
        "null",
        "true",
        "-1.5e3",
    ]

    def generate_value(depth):
        if depth == 0 or rng.random() < 0.5:
            return rng.choice(scalars)
        return (
            generate_object(depth - 1)
            if rng.random() < 0.85
            else f"[{generate_value(depth - 1)}, {generate_value(depth - 1)}]"
        )

    def generate_object(depth):
        keys = rng.choices(["text", "user", "name", "other"], k=rng.randrange(6))
        return (
            "{" + ",".join(f'"{key}" : {generate_value(depth)}' for key in keys) + "}"
        )

    def drop_random_char(line):
        index = rng.randrange(len(line))
        return line[:index] + line[index + 1 :]

    def parse_post(line):
        try:
            parsed = json.loads(line)
        except ValueError:
            return None
        name = (
            parsed["user"].get("name") if isinstance(parsed.get("user"), dict) else None
        )
        body = parsed.get("text")
        return (
            (name if isinstance(name, str) else None, body)
            if isinstance(body, str)
            else None
        )

    lines = [generate_object(3) for _ in range(2000)] + [
        drop_random_char(generate_object(2)) for _ in range(1000)
    ]
    result_df = posts.extract_feed_posts(make_lines_df(spark, lines)).select(
        "seq", "author.name", "text"
    )
    assert sorted(to_tuples(result_df)) == [
        (seq, *parse_post(line)) for seq, line in enumerate(lines) if parse_post(line)
    ]
