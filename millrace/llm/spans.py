"""Convert windows marked for removal into the removed and retained spans of each document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.documents import DOCUMENT_KEY_COLUMNS, let


def with_cover(docs: DataFrame, removable_spans: DataFrame) -> DataFrame:
    """Left join each document's ``cover`` from ``removable_spans``, defaulting to an empty array."""
    empty_cover = F.array().cast(removable_spans.schema["cover"].dataType)
    return docs.join(removable_spans, DOCUMENT_KEY_COLUMNS, "left").withColumn(
        "cover", F.coalesce("cover", empty_cover)
    )


def uncovered_spans(cover: Column, length: Column) -> Column:
    """Return the spans outside ``cover``, in order. The leading and trailing spans are included even if empty."""
    # With starts and stops sorted independently, there is a gap wherever a stop precedes the next start.
    gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(cover["stop"]))
    gap_stops = F.concat(F.sort_array(cover["start"]), F.array(length))
    candidates = F.zip_with(gap_starts, gap_stops, _make_span)
    return F.filter(
        candidates,
        lambda gap, i: (gap["start"] < gap["stop"]) | (i == 0) | (i == F.size(cover)),
    )


def removed_spans(uncovered: Column) -> Column:
    """Return the maximal covered spans, given the output of ``uncovered_spans``."""

    def invert_gaps(gaps: Column) -> Column:
        count = F.size(gaps) - 1
        return F.zip_with(
            F.slice(gaps["stop"], 1, count),
            F.slice(gaps["start"], 2, count),
            _make_span,
        )

    return let(uncovered, invert_gaps)


def total_length(spans: Column) -> Column:
    """Sum the lengths of ``spans``, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def _make_span(start: Column, stop: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"))
