"""Heuristic quality rules, run as a short-circuit cascade.

A document is dropped by the first rule it fails, so later rules cost it nothing. Each rule is timed and its
rejections are counted on a sample, and the rules are then ordered by rejections per second, which minimises
the expected cost of independent rules. The order changes the cost, and never which documents are kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.evaluation import evaluate_once
from millrace.llm.documents import (
    has_word,
    let,
    stashed_column,
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
    split_words,
)
from millrace.llm.staging import materialize

REPEAT_WINDOW = 8

# A number computed from the columns ``text`` and ``words``. The function's name is the number's name.
Measure = Callable[[], Column]


def n_words() -> Column:
    """The words of the text."""
    return F.size("words")


def word_chars() -> Column:
    """The code points in words."""
    return F.length(F.concat_ws("", "words"))


def n_symbols() -> Column:
    """The characters that are typical of markup and spam."""
    return F.regexp_count("text", F.lit("[#*$%&|<>]"))


def n_capitals() -> Column:
    """The upper-case letters."""
    return F.regexp_count("text", F.lit(r"\p{Lu}"))


def n_letterless_words() -> Column:
    """The words without a letter."""
    return F.regexp_count(F.concat(F.lit(" "), "text"), F.lit(r"\s[^\s\p{L}]++(?!\S)"))


def n_stuttered_words() -> Column:
    """The words that equal the word before them."""
    return F.regexp_count("text", F.lit(r"(?<!\S)(\S++)(?=\s++\1(?!\S))"))


def n_lines() -> Column:
    """The lines that hold a word."""
    return F.size(_non_blank_lines())


def n_dup_lines() -> Column:
    """The lines that hold a word and equal an earlier line."""
    return let(
        _non_blank_lines(),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def n_repeat_words() -> Column:
    """The words under windows of ``REPEAT_WINDOW`` words that occur twice or more, first occurrences included.

    Hashes rule out most windows, and only the rest are compared word for word.
    """

    def confirmed(suspects: Column) -> Column:
        windows = F.transform(
            suspects,
            lambda start: F.concat_ws(" ", F.slice("words", start + 1, REPEAT_WINDOW)),
        )
        return let(
            F.transform(_duplicate_positions(windows), lambda place: suspects[place]),
            _words_under,
        )

    def covered(hashes: Column) -> Column:
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            let(_duplicate_positions(hashes), confirmed),
        )

    return F.coalesce(
        F.when(F.size("words") > REPEAT_WINDOW, let(_window_hashes(), covered)),
        F.lit(0),
    )


@dataclass(frozen=True)
class Rule:
    """Rejects the documents for which ``fails`` is true of the values of ``measures``."""

    name: str
    measures: Sequence[Measure]
    fails: Callable[..., Column]

    def failure(self, known: Sequence[Measure] = ()) -> Column:
        """Whether a row fails. The ``known`` measures are read from columns of their names, the others computed."""
        values = [
            F.col(measure.__name__) if measure in known else measure().cast("long")
            for measure in self.measures
        ]
        return self.fails(*values)


def max_percent_rule(name: str, percent: int, part: Measure, whole: Measure) -> Rule:
    """The rule that ``part`` must not exceed ``percent`` of ``whole``."""
    return Rule(name, (part, whole), lambda count, total: 100 * count > percent * total)


BASE_RULES = (
    Rule("too_short", (n_words,), lambda count: count < 20),
    max_percent_rule("repeated_passages", 30, n_repeat_words, n_words),
)
RULES = (
    *BASE_RULES,
    max_percent_rule("symbols", 10, n_symbols, n_words),
    max_percent_rule("repeated_lines", 40, n_dup_lines, n_lines),
    max_percent_rule("long_words", 1500, word_chars, n_words),
    max_percent_rule("short_words", 50, n_words, word_chars),
    max_percent_rule("few_letters", 30, n_letterless_words, n_words),
    max_percent_rule("shouting", 50, n_capitals, word_chars),
    max_percent_rule("stutter", 20, n_stuttered_words, n_words),
)


@dataclass(frozen=True)
class Estimate:
    """What a rule did on the sample."""

    rule: Rule
    rejected_share: float
    seconds: float


def sort_by_rejections_per_cost(estimates: Sequence[Estimate]) -> list[Rule]:
    """The order of the cascade. Rules that rejected nothing come last, the cheapest first."""
    ordered = sorted(
        estimates,
        key=lambda found: (-found.rejected_share / found.seconds, found.seconds),
    )
    return [found.rule for found in ordered]


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[Measure] = (),
    sample_rows: int = 2000,
) -> list[Estimate]:
    """Run each rule alone on about ``sample_rows`` documents drawn from the whole table.

    A rule's cost is its time beyond that of just reading its input. The measures in ``report`` are
    computed for every document anyway, and so cost a rule nothing.
    """
    drawn = docs.sample(min(sample_rows / max(docs.count(), 1), 1.0), seed=0)
    sample = materialize(
        _with_measures(drawn.select("text"), report).drop(stashed_column("text")),
        "rule-sample",
    )

    def timed(condition: Column) -> tuple[float, float]:
        # Every run reads both large columns, so that runs differ by their condition alone.
        reading = F.sum(F.octet_length("text") + F.size("words"))
        job = sample.agg(F.avg(condition.cast("int")), reading)
        started = time.perf_counter()
        ((share, _),) = job.collect()
        return share or 0.0, time.perf_counter() - started

    overhead = min(timed(F.lit(False))[1] for _ in range(2))
    runs = [(rule, *timed(rule.failure(report))) for rule in rules]
    return [
        Estimate(rule, share, max(seconds - overhead, overhead / 20))
        for rule, share, seconds in runs
    ]


def apply_cascade(
    docs: DataFrame, ordered: Sequence[Rule], report: Sequence[Measure] = ()
) -> DataFrame:
    """``judge`` with the rules in the given order."""
    failures = [F.when(rule.failure(report), rule.name) for rule in ordered]
    judged = _with_measures(docs, report).withColumn(
        "rejected_by", F.coalesce(*failures, F.lit(None).cast("string"))
    )
    reported = {measure.__name__: F.col(measure.__name__) for measure in report}
    return restore_input_columns(
        judged,
        {
            **reported,
            "rejected_by": F.col("rejected_by"),
            "kept": F.isnull("rejected_by"),
        },
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Every row with the measures in ``report``, the rule it was ``rejected_by`` and whether it is ``kept``.

    Rows are judged one by one and whole, without a shuffle, so repeated rows agree. Null text counts as empty.
    Where a text fails several rules, the one named depends on the measured order. Other columns are kept
    unless a result has their name, and no rows give no rows.
    """
    return apply_cascade(
        docs,
        sort_by_rejections_per_cost(estimate_rules(docs, rules, report, sample_rows)),
        report,
    )


def _with_measures(docs: DataFrame, report: Sequence[Measure]) -> DataFrame:
    # A plain column could be inlined into the measures, and then be computed again for every element of an array.
    split = stash_input_columns(
        docs,
        text_or_empty().alias("text"),
        evaluate_once(split_words(text_or_empty())).alias("words"),
    )
    return split.withColumns(
        {measure.__name__: measure().cast("long") for measure in report}
    )


def _non_blank_lines() -> Column:
    return F.filter(F.split("text", "\n"), has_word)


def _window_hashes() -> Column:
    """A hash for each window, from those of its two halves, and so on down to single words."""

    def extended(hashes: Column, by: int) -> Column:
        def paired(own: Column) -> Column:
            return F.zip_with(
                own,
                F.slice(own, by + 1, F.size(own)),
                lambda left, right: F.xxhash64(left, right),
            )

        return let(hashes, paired)

    hashes, width = F.transform("words", lambda word: F.xxhash64(word)), 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes, width = extended(hashes, step), width + step
    return F.slice(hashes, 1, F.size("words") - REPEAT_WINDOW + 1)


def _duplicate_positions(values: Column) -> Column:
    """The positions of the values that occur more than once, ascending."""

    def with_equal_neighbour(ordered: Column) -> Column:
        def repeats(entry: Column, nth: Column) -> Column:
            return entry["value"].isin(
                F.get(ordered, nth - 1)["value"], F.get(ordered, nth + 1)["value"]
            )

        return F.sort_array(F.filter(ordered, repeats)["place"])

    numbered = F.transform(
        values,
        lambda value, place: F.struct(value.alias("value"), place.alias("place")),
    )
    return let(F.sort_array(numbered), with_equal_neighbour)


def _words_under(starts: Column) -> Column:
    added = F.transform(
        starts,
        lambda start, nth: F.least(
            start - F.get(starts, nth - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(added, F.lit(0), lambda total, count: total + count)
