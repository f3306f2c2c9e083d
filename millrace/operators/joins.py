"""Join strategy for lookup tables whose size is known in advance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 16 << 20


def broadcast_if_small(lookup: DataFrame, max_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if ``max_bytes``, an upper bound on its size, is within ``BROADCAST_BYTES``.

    Spark cannot estimate the size of an aggregate, so without the hint it shuffles the other side first.
    Larger lookups fall back to that shuffle, and adaptive query execution splits any skewed partitions.
    """
    return F.broadcast(lookup) if max_bytes <= BROADCAST_BYTES else lookup
