"""Idempotent Parquet tables for ``foreachBatch``, which Spark may call twice for the same micro-batch.

Each micro-batch is committed atomically to an immutable ``batch_id=N`` directory, so a replayed
batch is a no-op and a failed batch leaves the last committed state readable. Any Parquet reader
can query the directories. A table supports only one writer at a time.
"""

import bisect
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.files import Draft, Location

BATCH_ID = "batch_id"

# Retain superseded versions for this many batches so that in-flight queries can finish reading them.
VERSIONS_KEPT = 10

_METADATA_FILE = "_note.json"


class BatchTable:
    """An append-only table. Each batch can include JSON metadata (its ``note``), committed with its rows."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._format = file_format
        self._partition_by = partition_by
        self._root = Location(spark, root)
        self._batch_ids = self._root.numbered(f"{BATCH_ID}=")
        self._own_folders: dict[int, Draft] = {}
        self.note = lru_cache(maxsize=4096)(self._read_note)

    def __contains__(self, batch_id: int) -> bool:
        return self.latest(before=batch_id + 1) == batch_id

    def newest_first(self, before: int | None = None) -> Iterator[int]:
        """Iterate over committed batch IDs in descending order, optionally only those less than ``before``."""
        ids = self._batch_ids
        return (
            ids[i]
            for i in reversed(
                range(len(ids) if before is None else bisect.bisect_left(ids, before))
            )
        )

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest batch ID (less than ``before``, if given), or ``None`` if there is none."""
        return next(self.newest_first(before), None)

    def last_note(self, before: int | None = None) -> dict:
        """Return the metadata of the ``latest`` batch, or an empty dict if there is none."""
        return self.note(self.latest(before))

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        metadata_fn: Callable[[DataFrame], dict] | None = None,
    ) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows.

        ``metadata_fn`` receives the written rows and returns the metadata to store with them.
        """
        if self._batch_ids and batch_id < self._batch_ids[-1]:
            # Spark only replays the latest batch. Skipping an older batch ID would silently drop its rows.
            raise ValueError(
                f"{self._root.path} is already past batch {batch_id}; was its checkpoint lost?"
            )
        if batch_id not in self:
            staging = self._root.draft()
            rows.write.format(self._format).partitionBy(*self._partition_by).save(
                staging.location.path
            )
            metadata = (
                metadata_fn(self._load([staging.location], rows.schema))
                if metadata_fn
                else {}
            )
            (staging.location / _METADATA_FILE).write_text(
                json.dumps({**metadata, "schema": rows.schema.jsonValue()})
            )
            staging.publish(self._folder(batch_id))
            self._batch_ids.append(batch_id)
            self._own_folders[batch_id] = staging
        return self.read_batches([batch_id])

    def read(self) -> DataFrame:
        """Read all rows of the table."""
        return self.read_with_batch_id().drop(BATCH_ID)

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read all rows, or return an empty DataFrame with the schema of ``template_df`` if there are no batches."""
        return self.read() if self._batch_ids else self._load([], template_df.schema)

    def read_with_batch_id(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` partition column."""
        return self._load([self._root], self._schema())

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches without listing any other directory."""
        return self._load(map(self._folder, batch_ids), self._schema())

    def discard(self, batch_ids: Iterable[int]) -> None:
        """Delete the given batches if this instance wrote them. Batches from earlier runs are retained."""
        ids_to_delete = self._own_folders.keys() & set(batch_ids)
        self._batch_ids = [
            batch_id for batch_id in self._batch_ids if batch_id not in ids_to_delete
        ]
        for batch_id in ids_to_delete:
            self._own_folders.pop(batch_id).delete()

    def _load(self, locations: Iterable[Location], schema: StructType) -> DataFrame:
        return self._spark.read.load(
            [location.path for location in locations], self._format, schema
        )

    def _folder(self, batch_id: int) -> Location:
        return self._root / f"{BATCH_ID}={batch_id}"

    def _read_note(self, batch_id: int | None) -> dict:
        return (
            {}
            if batch_id is None
            else json.loads((self._folder(batch_id) / _METADATA_FILE).read_text())
        )

    def _schema(self) -> StructType:
        if not self._batch_ids:
            raise LookupError(f"nothing has been written to {self._root.path} yet")
        return StructType.fromJson(self.last_note()["schema"])


class TimeIndexedTable(BatchTable):
    """A table indexed on its ``second`` column, so a recent time range can be read without listing its history.

    Batch metadata holds the batch's min and max (``first``, ``last``) and the running ones (``earliest``, ``latest``).
    """

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        metadata_fn: Callable[[dict], dict] | None = None,
    ) -> DataFrame:
        """Write a batch idempotently. ``metadata_fn`` receives the four time bounds and returns extra metadata."""
        previous = self.last_note(before=batch_id)

        def build_metadata(written_df: DataFrame) -> dict:
            first, last = written_df.agg(F.min("second"), F.max("second")).collect()[0]
            earliest = aggregate_non_null(min, first, previous.get("earliest"))
            latest = aggregate_non_null(max, last, previous.get("latest"))
            bounds = {
                "first": first,
                "last": last,
                "earliest": earliest,
                "latest": latest,
            }
            return {**bounds, **(metadata_fn(bounds) if metadata_fn else {})}

        return super().append(rows, batch_id, build_metadata)

    def between(self, first: int, last: int, before: int | None = None) -> DataFrame:
        """Read the rows with ``second`` in ``[first, last]`` from batches with IDs less than ``before``."""
        return self.read_batches(self.holding(first, last, before)).filter(
            F.col("second").between(first, last)
        )

    def holding(self, first: int, last: int, before: int | None = None) -> list[int]:
        """Return the batch IDs less than ``before`` whose time range overlaps ``[first, last]``."""
        overlapping_ids = []
        for batch_id in self.newest_first(before):
            bounds = self.note(batch_id)
            if bounds["latest"] is None or bounds["latest"] < first:
                break
            if (
                bounds["first"] is not None
                and bounds["first"] <= last
                and bounds["last"] >= first
            ):
                overlapping_ids.append(batch_id)
        return overlapping_ids

    def own_batches_ending_before(self, second: int, before: int) -> list[int]:
        """Return this run's batch IDs less than ``before`` that have no rows at or after ``second``."""
        max_seconds = {
            batch_id: self.note(batch_id)["last"]
            for batch_id in self._own_folders
            if batch_id < before
        }
        return [
            batch_id
            for batch_id, max_second in max_seconds.items()
            if max_second is None or max_second < second
        ]


class SeriesTable(BatchTable):
    """A table whose batches are consecutive segments of a series ordered by the ``order`` column."""

    def __init__(self, spark: SparkSession, root: str, order: str):
        super().__init__(spark, root)
        self._order = order

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch idempotently and return its stored rows."""
        last_nonempty_id = self._holder(batch_id)
        return super().append(
            rows,
            batch_id,
            lambda df: {"ends_in": last_nonempty_id if df.isEmpty() else batch_id},
        )

    def last_row(self, before: int | None = None) -> DataFrame | None:
        """Return the last row of the series before the given batch, or ``None`` if the series was empty."""
        batch_id = self._holder(before)
        return (
            None
            if batch_id is None
            else self.read_batches([batch_id]).orderBy(F.desc(self._order)).limit(1)
        )

    def _holder(self, before: int | None) -> int | None:
        return self.last_note(before).get("ends_in")


class SnapshotTable(BatchTable):
    """A table in which each batch is a snapshot that supersedes the previous one."""

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        metadata_fn: Callable[[DataFrame], dict] | None = None,
    ) -> DataFrame:
        """Write a snapshot idempotently, delete this run's expired snapshots, and return the stored rows."""
        stored_df = super().append(rows, batch_id, metadata_fn)
        live_ids = {
            part
            for version in islice(self.newest_first(), VERSIONS_KEPT)
            for part in self._parts(version)
        }
        self.discard(self._own_folders.keys() - live_ids)
        return stored_df

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._version(self.latest())

    def previous(self, batch_id: int) -> DataFrame | None:
        """Read the snapshot preceding ``batch_id``, or return ``None`` if there is none."""
        version = self.latest(before=batch_id)
        return None if version is None else self._version(version)

    def _parts(self, version: int | None) -> Sequence[int]:
        return [version]

    def _version(self, version: int | None) -> DataFrame:
        return self.read_batches(self._parts(version))


class KeyedTable(SnapshotTable):
    """A table that merges batches by key without a full rewrite on every merge.

    ``reduce`` combines rows with the same key into one and must be order-independent. The table is
    stored as a few reduced parts, and a part is compacted into a new batch only once the newer parts total
    at least as many rows. A small batch therefore never rewrites a large table, there are O(log n) parts
    for n rows, and each row is rewritten O(log n) times.
    """

    def __init__(
        self, spark: SparkSession, root: str, reduce: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, root)
        self._reduce = reduce

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge a batch, skipping a replay of the latest one. Batch IDs must be increasing."""
        if batch_id == self.latest():
            return
        parts = self.last_note().get("parts", [])
        compactable = (
            i
            for i, part in enumerate(parts)
            if part["rows"] <= sum(p["rows"] for p in parts[i + 1 :])
        )
        retained_parts = parts[: next(compactable, len(parts))]
        ids_to_compact = [part["id"] for part in parts[len(retained_parts) :]]
        merged_df = self._reduce(
            updates_df.unionByName(self.read_batches(ids_to_compact))
            if ids_to_compact
            else updates_df
        )
        self.append(
            merged_df,
            batch_id,
            lambda df: {
                "parts": [*retained_parts, {"id": batch_id, "rows": df.count()}]
            },
        )

    def unreduced(self) -> DataFrame:
        """Read all current parts without merging them, so callers can filter by key before reducing."""
        return self.read_batches(self._parts(self.latest()))

    def _parts(self, version: int | None) -> Sequence[int]:
        return [part["id"] for part in self.note(version).get("parts", [])]

    def _version(self, version: int | None) -> DataFrame:
        df = super()._version(version)
        return self._reduce(df) if len(self._parts(version)) > 1 else df


def aggregate_non_null(agg_fn: Callable, *values: int | None) -> int | None:
    """Apply ``agg_fn`` (``min`` or ``max``) to the non-null values, or return ``None`` if there are none."""
    return agg_fn((value for value in values if value is not None), default=None)
