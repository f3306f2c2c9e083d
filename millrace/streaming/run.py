"""Run configuration and handles for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.files import Location
from millrace.operators.ranking import top_k
from millrace.streaming.console import print_rows

HEAD_ROWS = 10

_BATCHES_PER_CHECKPOINT = 10**10


@dataclass(frozen=True)
class Run:
    """A job's trigger settings and the location of its checkpoint, state and output.

    Restarting a job with the same ``root`` resumes it, in any of the three modes. ``catch_up`` and
    ``backfill`` read the backlog in batches as large as the source allows, and close nothing until it is
    fully consumed, so results do not depend on file order.

    Attributes:
        root: A directory dedicated to this job, on storage shared by all executors.
        interval: Trigger interval in seconds; ``None`` processes the available input and stops.
        final: Whether the input is complete, so that remaining open windows and sessions are closed too.
        lateness: Allowed lateness, in seconds, for which a window or session stays open for out-of-order rows.
        wall_clock: Whether processing time closes windows when no event does. Only for input timestamped
            on arrival, since replayed data would be years behind the wall clock.
        console_rows: Maximum report rows printed per micro-batch. Unlimited by default; 0 disables printing.
        generation: The sequence number of the current checkpoint; see ``on_new_checkpoint``.
    """

    root: str
    interval: float | None = None
    final: bool = False
    lateness: int = 0
    wall_clock: bool = False
    console_rows: int | None = None
    generation: int = 0

    def __post_init__(self) -> None:
        if self.final and self.interval is not None:
            raise ValueError("a final run stops by itself and takes no interval")
        if self.lateness < 0:
            raise ValueError(f"lateness must not be negative, got {self.lateness}")

    @classmethod
    def live(cls, root: str, interval: float = 1, **settings) -> "Run":
        """Create a run that processes real-time input indefinitely."""
        return cls(root, interval, **{"wall_clock": True, **settings})

    @classmethod
    def catch_up(cls, root: str, **settings) -> "Run":
        """Create a run that processes the available input and stops, leaving incomplete windows and sessions open."""
        return cls(root, **settings)

    @classmethod
    def backfill(cls, root: str, **settings) -> "Run":
        """Create a run that processes the rest of a bounded input, closes all windows and sessions, and stops."""
        return cls(root, final=True, **settings)

    def on_new_checkpoint(self, spark: SparkSession) -> "Run":
        """Return a copy with a new checkpoint and the same tables, for non-resumable sources such as sockets."""
        generations = Location(spark, self.root).numbered("checkpoint-")
        return replace(self, generation=max(generations, default=0) + 1)

    def batch_id(self, spark_batch_id: int) -> int:
        """Map Spark's micro-batch ID to the ID used in the job's tables, which increases across checkpoints."""
        return self.generation * _BATCHES_PER_CHECKPOINT + spark_batch_id

    @property
    def checkpoint(self) -> str:
        """The checkpoint location, where Spark records source offsets."""
        return self.path(
            f"checkpoint-{self.generation}" if self.generation else "checkpoint"
        )

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{str(self.root).rstrip('/')}/{name}"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this run's checkpoint and trigger."""
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.interval * 1000)} milliseconds"
            )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def show(
        self, title: str, report_df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> None:
        """Print a report."""
        if self.console_rows != 0:
            print_rows(title, report_df, order_by, self.console_rows)

    def show_heads(
        self,
        title: str,
        df: DataFrame,
        batch_col: str,
        order_by: Sequence[Column | str],
    ) -> None:
        """Print the first ten rows per ``batch_col`` value, to preview an output that is as large as the input."""
        self.show(
            title,
            top_k(df, batch_col, order_by, HEAD_ROWS).drop("rank"),
            [batch_col, *order_by],
        )


class Job:
    """A handle to a started streaming query and its output tables."""

    def __init__(
        self,
        query: StreamingQuery,
        result: Callable[[], DataFrame],
        **side_outputs: Callable[[], DataFrame],
    ):
        self.query = query
        self._outputs = {"result": result, **side_outputs}

    def read(self, output: str = "result") -> DataFrame:
        """Return the rows written so far to the main output or a named side output."""
        return self._outputs[output]()

    def finish(self, output: str = "result") -> DataFrame:
        """Wait for the query to terminate, raising its error if it fails, then read ``output``."""
        self.query.awaitTermination()
        return self.read(output)

    def stop(self) -> None:
        """Stop the query immediately. An interrupted micro-batch is retried on restart."""
        self.query.stop()
