import re
from collections import Counter

from pyspark.sql import functions as F

from millrace.llm import plans, quality
from millrace.llm.quality import Estimate, Rule
from tests.llm.corpus import (
    assert_extra_columns_survive,
    to_multiset,
    frame,
    make_edge_case_documents,
    generate_text,
    stored,
)

QUALITY_MEASURES = [
    quality.n_words,
    quality.word_chars,
    quality.n_symbols,
    quality.n_dup_lines,
    quality.n_repeat_words,
]
MEASURE_NAMES = [measure.__name__ for measure in QUALITY_MEASURES]
WORDS = generate_text(60, 0).lower().split()

# Synthetic low-quality texts: each fails only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:19]),
    "repeated_passages": " ".join(WORDS[:30] + WORDS[:12]),
    "symbols": " ".join(f"#{word}" for word in WORDS),
    "repeated_lines": " ".join(WORDS) + "\nread more" * 4,
    "long_words": " ".join(word * 9 for word in WORDS),
    "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "few_letters": " ".join(map(str, range(100, 150))),
    "shouting": " ".join(f"LOUDLY{word}" for word in WORDS),
    "stutter": " ".join(f"{word} {word}" for word in WORDS),
}


def naive_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_report_matches_naive_measures_and_agrees_with_labels(spark, data_dir):
    rows = plans.quality_verdicts(spark, data_dir).collect()
    docs = stored(data_dir, "documents", "doc_id", "text")
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        (doc_id, *naive_measures(text)) for doc_id, text in docs
    )
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in rows
    )
    assert not any(row.base_failed and row.kept for row in rows)
    labels = dict(stored(data_dir, "labels", "doc_id", "quality"))
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_edge_case_documents(spark):
    docs = [
        *make_edge_case_documents(),
        (30, "a\n\n \n \na\na\r\nb\na"),
        (31, "x " * 8),
        (32, "x " * 9),
        (33, "<b>$5 & 9%|#*"),
    ]
    result_df = quality.apply_quality_rules(frame(spark, docs), report=QUALITY_MEASURES)
    assert to_multiset(result_df, "doc_id", *MEASURE_NAMES) == to_multiset(
        (doc_id, *naive_measures(text)) for doc_id, text in docs
    )
    assert_extra_columns_survive(result_df)


def test_each_rule_rejects_its_target_text_regardless_of_rule_order(spark):
    cases = [
        *LOW_QUALITY_TEXTS.items(),
        (None, " ".join(WORDS)),
        (None, " ".join(WORDS[:20])),
    ]
    docs_df = frame(spark, cases, "expected string, text string")
    for rules in (quality.RULES, quality.RULES[::-1]):
        result_df = quality.apply_cascade(docs_df, rules)
        assert to_multiset(result_df, "expected", "rejected_by", "kept") == to_multiset(
            (name, name, not name) for name, _ in cases
        )


def test_cascade_short_circuits_after_rejection(spark):
    def per_word():
        return F.length("text") / F.size("words")

    division_rule = Rule(
        "divides_by_the_words", (per_word,), lambda length: length > 99
    )
    result_df = quality.apply_cascade(
        frame(spark, [(1, ""), (2, generate_text(30, 0))]),
        [quality.RULES[0], division_rule],
    )
    assert to_multiset(result_df, "doc_id", "kept") == to_multiset(
        [(1, False), (2, True)]
    )


def test_rules_are_ordered_by_rejections_per_second():
    rule_stats = {
        "idle_dear": (0, 5),
        "strict_dear": (0.9, 10),
        "idle_cheap": (0, 1),
        "mild_cheap": (0.2, 1),
    }
    estimates = [
        Estimate(Rule(name, (), bool), *stats) for name, stats in rule_stats.items()
    ]
    ordered = [rule.name for rule in quality.sort_by_rejections_per_cost(estimates)]
    assert ordered == ["mild_cheap", "strict_dear", "idle_cheap", "idle_dear"]


def test_estimates_rejection_rate_and_cost_per_rule(spark):
    docs_df = frame(
        spark,
        enumerate(
            [LOW_QUALITY_TEXTS["symbols"]] * 3 + [LOW_QUALITY_TEXTS["too_short"]]
        ),
    )
    estimates = quality.estimate_rules(docs_df, quality.RULES[:3])
    assert [estimate.rejected_share for estimate in estimates] == [0.25, 0, 0.75]
    assert all(estimate.seconds > 0 for estimate in estimates)


def test_empty_input(spark):
    assert quality.apply_quality_rules(frame(spark, [])).collect() == []
