"""Console output for streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def print_rows(
    title: str,
    df: DataFrame,
    order_by: Sequence[Column | str] = (),
    limit: int | None = None,
) -> None:
    """Print a header and one line per row, up to ``limit``. Print nothing if ``df`` is empty.

    Without a limit, rows are fetched one partition at a time, so a report of any length can be printed.
    """
    string_cols = (
        F.coalesce(df[f"`{name}`"].cast("string"), F.lit("null")) for name in df.columns
    )
    lines_df = (df.orderBy(*order_by) if order_by else df).select(
        F.concat_ws(" | ", *string_cols)
    )
    rows = (
        lines_df.toLocalIterator(prefetchPartitions=True)
        if limit is None
        else lines_df.take(limit + 1)
    )
    for index, (line,) in enumerate(rows):
        if index == 0:
            print(f"== {title}: {' | '.join(df.columns)}")
        print("..." if index == limit else line)
