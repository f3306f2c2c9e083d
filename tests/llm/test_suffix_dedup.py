import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import plans
from millrace.llm.suffix_array import build_lcp_array, build_suffix_array
from millrace.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    assert_extra_columns_survive,
    to_multiset,
    frame,
    make_edge_case_documents,
    generate_text,
    stored,
)


def naive_suffix_dedup(docs, min_length):
    """Yield ``(doc_id, bytes, removed spans, kept segments)`` by counting every substring of ``min_length`` bytes."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(docs, texts, strict=True):
        mask = bytearray(b"." * len(text))
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                mask[start : start + min_length] = b"x" * min_length
        kept_segments = [
            text[slice(*match.span())] for match in re.finditer(rb"\.+", mask)
        ]
        yield doc_id, text, tuple(
            match.span() for match in re.finditer(b"x+", mask)
        ), kept_segments


def assert_matches_naive(spark, docs, min_length, **options):
    result_df = remove_repeated_bytes(frame(spark, docs), min_length, **options)
    actual = to_multiset(
        (
            row.doc_id,
            row.n_bytes,
            tuple(map(tuple, row.spans)),
            bytes(row.kept_bytes),
            row.text or "",
        )
        for row in result_df.collect()
    )
    assert actual == to_multiset(
        (
            doc_id,
            len(text),
            spans,
            b"".join(kept_segments),
            "".join(segment.decode(errors="ignore") for segment in kept_segments),
        )
        for doc_id, text, spans, kept_segments in naive_suffix_dedup(docs, min_length)
    )
    return result_df


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 255]), min_size=1, max_size=120).map(bytes),
    st.integers(1, 130),
)
def test_suffix_and_lcp_arrays_match_naive_sort(text, depth):
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(symbols, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(commonprefix(pair))
        for pair in zip([b"", *prefixes], prefixes, strict=False)
    ]
    assert build_lcp_array(symbols, suffix_array, depth).tolist() == expected_lcp


def test_report_matches_naive_suffix_dedup(spark, data_dir):
    expected = [
        (
            doc_id,
            len(text),
            len(text) - sum(map(len, kept_segments)),
            len(spans),
            hashlib.sha256(b"".join(kept_segments)).hexdigest(),
        )
        for doc_id, text, spans, kept_segments in naive_suffix_dedup(
            stored(data_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert to_multiset(plans.repeated_bytes(spark, data_dir)) == to_multiset(expected)


def test_edge_case_documents(spark):
    result_df = assert_matches_naive(spark, make_edge_case_documents(), 200)
    assert result_df.filter("doc_id = 0").first().text is None
    assert_extra_columns_survive(result_df)


def test_matches_require_min_length_and_do_not_cross_document_boundaries(spark):
    texts = [
        "abcde",
        "fghij",
        "abcdefghij",
        "0123456789é",
        "0123456789è",
        "KLMNOPQRS",
        "KLMNOPQRS",
        "z" * 10,
        "y" * 11,
    ]
    deduplicated = dict(
        assert_matches_naive(spark, list(enumerate(texts)), 10)
        .select("doc_id", "text")
        .collect()
    )
    assert [
        doc_id for doc_id, text in enumerate(texts) if deduplicated[doc_id] != text
    ] == [3, 4, 8]


def test_splitting_oversized_buckets_preserves_results(spark):
    phrase = generate_text(6, 0)
    docs = [
        (
            n,
            f"{generate_text(8, n % 150, 3)} {phrase} {generate_text(8, n % 170 + 999, 3)}",
        )
        for n in range(300)
    ]
    assert_matches_naive(spark, [*docs, *docs[:5]], 48, bucket_limit=4)


def test_removal_does_not_affect_other_text_with_same_doc_id(spark):
    # These two texts have the same 32-bit Murmur3 hash.
    duplicate_text, unique_text = (
        hashlib.sha256(seed).hexdigest() for seed in (b"18342", b"19605")
    )
    assert_matches_naive(
        spark, [(7, duplicate_text), (7, unique_text), (8, duplicate_text)], 48
    )


def test_empty_input(spark):
    assert remove_repeated_bytes(frame(spark, [])).collect() == []
