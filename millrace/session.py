"""Spark session defaults and scratch storage shared by all executors."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millrace.files import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # An open window spans a few hundred small directories; listing them on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_DISTRIBUTION_LOCK = threading.Lock()


def build_session(
    app_name: str = "millrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings for queries started inside the block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python tasks can import it even where it is not installed."""
    archive_name = f"{__package__}.zip"
    with _DISTRIBUTION_LOCK:
        if not any(
            path.endswith(f"/{archive_name}") for path in spark.sparkContext.listFiles
        ):
            archive_location = (
                Location(spark, make_scratch_path(spark, "library")) / archive_name
            )
            archive_location.write_bytes(_zip_modules(Path(__file__).parent))
            spark.sparkContext.addPyFile(archive_location.uri)


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def staged(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back.

    Use for intermediate results that are read several times: they are computed once, the lineage
    is truncated, and the data survives executor loss.
    """
    return write_and_reload(df, make_scratch_path(df.sparkSession, prefix))


def write_and_reload(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _zip_modules(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="millrace-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
