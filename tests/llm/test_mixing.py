import math
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from millrace.llm import mixing, plans
from tests.llm.corpus import (
    assert_extra_columns_survive,
    to_multiset,
    frame,
    make_edge_case_documents,
    generate_text,
    stored,
)

SCHEMA = "doc_id long, text string, source string"


def size(text):
    return len((text or "").encode().split())


def naive_targets(docs):
    """Return per-source word counts and weighted targets, redistributing excess until no source exceeds its cap."""
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += size(text)
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, budget = {}, Fraction(3, 2) * sizes.total()
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return sizes, targets | allocations
        for source in sources_over_cap:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_meets_targets(rows, docs):
    sizes, targets = naive_targets(docs)
    assert to_multiset(
        (r.doc_id, r.source, r.size, r.source_size) for r in rows
    ) == to_multiset(
        (doc_id, source, size(text), sizes[source]) for doc_id, text, source in docs
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            math.isclose(row.target, target) and 0 <= row.taken <= 2 * row.size
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert sum(not num_epochs.is_integer() for num_epochs in epochs) <= 1
        assert not epochs or max(epochs) - min(epochs) <= 1


def test_source_mix_meets_word_count_targets(spark, data_dir):
    docs = stored(data_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(plans.source_mix(spark, data_dir).collect(), docs)


def test_mix_handles_edge_case_documents_and_skewed_source(spark):
    docs = [
        *(
            (*doc, source)
            for doc, source in zip(
                make_edge_case_documents(), cycle(["b", None, "", "😀", "\uffff"])
            )
        ),
        *(
            (100 + n, generate_text(200, n).replace(" ", " \n", 30), "B")
            for n in range(600)
        ),
        (99, None, "wordless"),
    ]
    mix = plans.plan_training_mix(frame(spark, docs, SCHEMA))
    rows = mix.allocation().collect()
    assert_meets_targets(rows, docs)
    assert to_multiset(rows) == to_multiset(
        plans.plan_training_mix(
            frame(spark, docs[::-1], SCHEMA).repartition(5)
        ).allocation()
    )

    allocated_words = Counter()
    output_words = Counter()
    for row in rows:
        allocated_words[row.doc_id, row.source] += row.taken
    for row in mix.documents().collect():
        output_words[row.doc_id, row.source] += size(row.text)
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in docs
        )
    assert output_words == allocated_words
    assert_extra_columns_survive(mix.documents())


@pytest.mark.parametrize(
    ("total", "expected"),
    [(0.2, {"web": 45, None: 15, "spam": 0}), (50, {"web": 250, None: 250, "spam": 0})],
)
def test_named_weights_with_budget_below_one_epoch_or_above_all_caps(
    spark, total, expected
):
    docs_df = frame(
        spark,
        [(n, generate_text(10, n), ["web", None, "spam"][n % 3]) for n in range(30)],
        SCHEMA,
    )
    mix = mixing.plan_mix(
        docs_df, mixing.named_weights({"web": 3, None: 1}), total, max_epochs=2.5
    )
    assert dict(mix.allocation().groupBy("source").sum("taken").collect()) == expected


def test_duplicate_rows_at_cutoff_are_truncated_equally(spark):
    mix = mixing.plan_mix(
        frame(spark, [(1, " a  b c d", "s")] * 3, SCHEMA),
        mixing.cyclic_weights([1]),
        total=0.6,
    )
    assert to_multiset(mix.documents(), "text", "epoch") == {(" a  b", 0): 3}


def test_empty_input_returns_no_rows(spark):
    mix = plans.plan_training_mix(frame(spark, [], SCHEMA))
    assert mix.allocation().collect() == mix.documents().collect() == []
