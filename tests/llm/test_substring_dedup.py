import hashlib
import re

from millrace.llm import plans
from millrace.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    assert_extra_columns_survive,
    to_multiset,
    frame,
    make_edge_case_documents,
    generate_text,
    stored,
)


def naive_substring_dedup(docs, min_length):
    """Yield ``(doc_id, n_words, n_removed, kept_words)`` after removing n-grams that occur under a lower ``doc_id``."""
    tokenized_docs = [
        (doc_id, tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text in docs
    ]
    min_id_by_ngram = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - min_length + 1):
            min_id_by_ngram.setdefault(words[start : start + min_length], doc_id)
    for doc_id, words in tokenized_docs:
        removed_indices = set()
        for start in range(len(words) - min_length + 1):
            if (
                doc_id is not None
                and min_id_by_ngram[words[start : start + min_length]] < doc_id
            ):
                removed_indices.update(range(start, start + min_length))
        yield doc_id, len(words), len(removed_indices), tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def assert_matches_naive(spark, docs, min_length, **options):
    result_df = remove_repeated_passages(frame(spark, docs), min_length, **options)
    rows = result_df.collect()
    assert to_multiset(
        (r.doc_id, r.n_words, r.n_removed, tuple(r.kept_words)) for r in rows
    ) == to_multiset(naive_substring_dedup(docs, min_length))
    assert all(
        r.text == " ".join(r.kept_words) if r.n_removed else (r.doc_id, r.text) in docs
        for r in rows
    )
    assert all(
        r.n_removed == sum(stop - start for start, stop in r.spans) for r in rows
    )
    return result_df


def test_report_matches_naive_substring_dedup(spark, data_dir):
    naive_rows = naive_substring_dedup(
        stored(data_dir, "documents", "doc_id", "text"), 50
    )
    expected = [
        (*fields, hashlib.sha256(" ".join(kept_words).encode()).hexdigest())
        for *fields, kept_words in naive_rows
    ]
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert to_multiset(plans.repeated_passages(spark, data_dir)) == to_multiset(
        expected
    )


def test_edge_case_documents(spark):
    assert_extra_columns_survive(
        assert_matches_naive(spark, make_edge_case_documents(), 50)
    )


def test_lowest_doc_id_keeps_all_occurrences_of_a_passage(spark):
    docs = [(3, "x a b c y"), (1, "a b c a b c"), (2, "a b"), (4, "A b c, ab c d")]
    deduplicated_df = assert_matches_naive(spark, docs, 3).select("doc_id", "text")
    assert dict(deduplicated_df.collect()) == {
        1: "a b c a b c",
        2: "a b",
        3: "x y",
        4: "A b c, ab c d",
    }


def test_splitting_oversized_buckets_preserves_results(spark):
    phrase = generate_text(9, 0)
    docs = [
        (
            n * 7919 % 1000,
            f"{generate_text(8, n % 150, 4)} {phrase} {generate_text(8, n % 50 + 999, 4)}",
        )
        for n in range(400)
    ]
    assert_matches_naive(spark, docs, 12, bucket_limit=4)


def test_empty_input(spark):
    assert remove_repeated_passages(frame(spark, [])).collect() == []
