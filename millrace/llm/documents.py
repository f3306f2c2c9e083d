"""Column expressions shared by the document operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace only, matching Python's ``bytes.split``.
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

DOCUMENT_KEY_COLUMNS = ["key", "variant"]

_INPUT_PREFIX = "input:"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, without normalizing them."""
    return F.regexp_extract_all(text, F.lit(f"{NON_SPACE}+"), 0)


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(NON_SPACE)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reads it for every array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def identity() -> list[Column]:
    """Build ``DOCUMENT_KEY_COLUMNS``, the join key that matches results to rows even with null or duplicate ids.

    Rows with the same id and text share a key. Different texts with the same id are distinguished by a 64-bit hash.
    """
    variant = F.xxhash64(F.isnull("doc_id"), "text")
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("key"),
        variant.alias("variant"),
    ]


def stash_input_columns(df: DataFrame, *working_columns: Column) -> DataFrame:
    """Append ``working_columns`` and prefix the input column names to avoid collisions."""
    combined = df.select("*", *working_columns)
    return combined.toDF(
        *(_INPUT_PREFIX + name for name in df.columns),
        *combined.columns[len(df.columns) :],
    )


def stashed_column(name: str) -> Column:
    """Look up a column stashed by ``stash_input_columns`` by its original name."""
    return F.col(f"`{_INPUT_PREFIX}{name.replace('`', '``')}`")


def restore_input_columns(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the stashed input columns and add ``results``, which replace input columns of the same name."""
    input_names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    new_columns = dict(results)
    columns = [
        *(new_columns.pop(name.lower(), stashed_column(name)) for name in input_names),
        *new_columns.values(),
    ]
    # Rename in a separate step, or Spark could confuse an input column with a working column of the same name.
    return df.select(*(column.alias(f"_{i}") for i, column in enumerate(columns))).toDF(
        *input_names, *new_columns
    )
