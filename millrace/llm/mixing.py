"""Mix sources according to target weights, with exact word counts.

Each source gets a word budget, which is filled with full epochs first. For the remainder, the source's
documents are ordered by a seeded hash and sampled until their cumulative size reaches the budget, truncating
the last document if necessary. The plan has one row per source, so applying it does not shuffle any text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.documents import (
    NON_SPACE,
    SPACE,
    has_word,
    stashed_column,
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
    split_words,
)
from millrace.llm.prefix_sums import with_prefix_sum
from millrace.llm.staging import materialize

# Maps the source column to a weight expression. Evaluated on a table with one row per source.
Weights = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    return lambda source: F.coalesce(
        *(
            F.when(source.eqNullSafe(F.lit(name)), float(weight))
            for name, weight in weights.items()
        ),
        F.lit(default),
    )


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.array(*(F.lit(float(weight)) for weight in weights))[
            source_index % len(weights)
        ]

    return get_weight


@dataclass(frozen=True)
class Mix:
    """A sampling plan for ``docs``; see ``plan_mix``."""

    docs: DataFrame
    seed: int
    sizes: DataFrame
    cuts: DataFrame

    def allocation(self) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, taken)`` per row; ``taken`` counts words over all epochs."""
        size = F.col("size")
        partial_epoch_words = (
            F.when(_is_before_cutoff(), size)
            .when(_is_at_cutoff(), F.least(size, "cut_words"))
            .otherwise(0)
        )
        sampled_words = F.col("epochs") * size + partial_epoch_words
        return self.sizes.join(self.cuts, "group").select(
            "doc_id",
            "group.source",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document and ``epoch``, truncating the text at each source's cutoff."""
        text = stashed_column("text")
        epoch = F.col("epoch")
        num_copies = F.col("epochs") + (_is_before_cutoff() | _is_at_cutoff()).cast(
            "long"
        )
        mixed_df = (
            stash_input_columns(
                self.docs.filter(has_word(F.col("text"))), *_sampling_keys(self.seed)
            )
            .join(self.cuts, "group")
            .withColumn(
                "epoch",
                F.explode(F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1))),
            )
        )
        truncated_text = F.when(
            _is_at_cutoff() & (epoch == F.col("epochs")),
            _first_words(text, F.col("cut_words").cast("int")),
        )
        return restore_input_columns(
            mixed_df, {"text": truncated_text.otherwise(text), "epoch": epoch}
        )


def plan_mix(
    docs_df: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> Mix:
    """Allocate ``total`` times the word count of ``docs_df`` across its ``source`` values by weight.

    Each source is capped at ``max_epochs`` times its word count. Any excess is redistributed by weight to
    sources still below their cap. Each source then contributes exactly its target, rounded to whole words.

    Null is treated as a separate source. Sources with a null or non-positive weight are never sampled, nor
    are null or blank texts. The sampling order depends only on seed, id and text, so it is deterministic.
    Duplicate rows share a position in that order; at the cutoff they contribute equal word counts, rounded
    down. Long texts are counted in full, columns other than id, text and source do not affect the plan,
    and empty input produces an empty mix.
    """
    if total < 0 or max_epochs < 0:
        raise ValueError("total and max_epochs must not be negative")
    word_count = F.size(split_words(text_or_empty())).cast("long")
    sizes_df = materialize(
        docs_df.select("doc_id", *_sampling_keys(seed), word_count.alias("size")),
        "sizes",
    )
    budgets_df = materialize(
        _compute_source_budgets(sizes_df, weights, total, max_epochs), "budgets"
    )

    agg_exprs = (F.sum("size").alias("size"), F.count("*").alias("copies"))
    positions_df = materialize(
        sizes_df.groupBy("group", "order").agg(*agg_exprs), "places"
    )
    remaining_words = F.col("remainder") - F.col("before")
    cutoffs_df = (
        with_prefix_sum(positions_df, "group", "order", F.col("size"))
        .join(budgets_df, "group")
        .filter((remaining_words >= 0) & (remaining_words < F.col("size")))
        .select(
            "group",
            F.col("order").alias("cut"),
            _integer_divide(remaining_words, F.col("copies")).alias("cut_words"),
        )
    )
    return Mix(
        docs_df,
        seed,
        sizes_df,
        materialize(budgets_df.join(cutoffs_df, "group", "left"), "cuts"),
    )


def _sampling_keys(seed: int) -> list[Column]:
    # Wrap the source in a struct to make the join key null-safe.
    return [
        F.struct("source").alias("group"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"),
    ]


def _compute_source_budgets(
    sizes_df: DataFrame, weights: Weights, total: float, max_epochs: float
) -> DataFrame:
    """Return ``(group, source_size, target, epochs, remainder)``. The unpartitioned windows only process one row per source."""
    size = F.col("source_size")
    weight = F.col("weight")
    global_window = Window.partitionBy()
    cap = F.when(weight > 0, size * float(max_epochs)).otherwise(0.0)
    # Water-filling: sources reach their caps in this order. For each, compute the level assuming that earlier sources
    # are capped and the rest share the remaining budget. Wrong assumptions underestimate the level, so take the maximum.
    saturation_window = Window.orderBy(F.try_divide(cap, weight), "group")
    capped_words = (
        F.sum(cap).over(
            saturation_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - cap
    )
    uncapped_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    budget = F.least(F.round("target"), F.floor(cap)).cast("long")
    epochs = F.when(size > 0, _integer_divide(budget, size)).otherwise(0)
    return (
        sizes_df.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "weight",
            F.greatest(weights(F.col("group.source")).cast("double"), F.lit(0.0)),
        )
        .withColumn(
            "level",
            F.try_divide(
                float(total) * F.sum(size).over(global_window) - capped_words,
                uncapped_weight,
            ),
        )
        .withColumn("target", F.least(cap, weight * F.max("level").over(global_window)))
        .select(
            "group",
            "source_size",
            "target",
            epochs.alias("epochs"),
            (budget - epochs * size).alias("remainder"),
        )
    )


def _is_before_cutoff() -> Column:
    return F.coalesce(F.col("order") < F.col("cut"), F.lit(False))


def _is_at_cutoff() -> Column:
    return F.col("order").eqNullSafe(F.col("cut")) & (F.col("cut_words") > 0)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _first_words(text: Column, num_words: Column) -> Column:
    words_with_spacing = F.split(text, f"(?<={NON_SPACE})(?={SPACE})", num_words + 1)
    return F.concat_ws("", F.slice(words_with_spacing, 1, num_words))
