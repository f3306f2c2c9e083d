"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.tables import table_path

# Column names the operators use internally, plus two that require quoting.
CLASHING_NAMES = (
    "row key variant data node cover free words size order group before tally other.dot back`tick "
    "bucket clique scope tile slot host verdict"
).split()


def generate_text(num_words: int, seed: int, vocab_size: int = 3000) -> str:
    """Generate random words, some containing two-, three- or four-byte UTF-8 characters."""
    rng = random.Random(seed)
    prefixes = ["w", "w", "W", "é", "語", "😀"]
    return " ".join(
        f"{prefixes[n % len(prefixes)]}{n}"
        for n in rng.choices(range(vocab_size), k=num_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build documents with null, blank, very long and periodic text, shared passages, and duplicate texts/rows/IDs."""
    passage = generate_text(80, 1)
    article = generate_text(400, 2)
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c"),
        (3, "One"),
        (4, "two WORDS"),
        (5, "ÉCOLE\u00a0no-break\u2003space \x1c\x85 nul\x00byte"),
        (6, article),
        (7, article),
        (8, article.replace(" ", "\n\t", 150)),
        (9, article + " tail"),
        (10, f"{generate_text(30, 3)} {passage} {generate_text(30, 4)}"),
        (11, f"{passage} {generate_text(70, 5)} {passage}"),
        (12, "a" * 1000),
        (13, "ab " * 400),
        (14, "ab " * 60),
        (15, f"{generate_text(70_000, 6)} {passage} {generate_text(5_000, 7)}"),
        (16, generate_text(90, 8)),
        (16, generate_text(90, 8)),
        (17, generate_text(90, 9)),
        (17, f"{generate_text(5, 10)} {passage}"),
        (None, f"{passage} {generate_text(9, 11)}"),
        (None, None),
        (-(1 << 63), generate_text(60, 12)),
        ((1 << 63) - 1, generate_text(60, 12)),
    ]


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with up to three partitions and an extra column for each of the ``CLASHING_NAMES``."""
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_NAMES]
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .select("*", *extra_columns)
    )


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    values = (
        pq.read_table(table_path(data_dir, table), columns=list(columns))
        .to_pydict()
        .values()
    )
    return list(zip(*values, strict=True))


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(
        map(
            tuple,
            (
                rows.select(*columns or ["*"]).collect()
                if isinstance(rows, DataFrame)
                else rows
            ),
        )
    )


def assert_extra_columns_survive(result_df: DataFrame) -> None:
    row = result_df.first()
    assert [row[name] for name in CLASHING_NAMES] == ["extra"] * len(CLASHING_NAMES)


def find_component_min_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each node's connected component. Nodes are indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
