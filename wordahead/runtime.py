"""Spark session utilities for shared scratch storage, parallelism and broadcasts."""

import io
import logging
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import Broadcast, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordahead.sources.exports import export_parquet
from wordahead.sources.filesystem import Location

BROADCAST_LIMIT_CONF_KEY = "spark.wordahead.broadcastLimitBytes"
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
DEFAULT_BROADCAST_LIMIT_BYTES = 256 << 20
MAX_CONCURRENT_JOBS = 8

logger = logging.getLogger(__name__)

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_setup_lock = threading.RLock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session that names no such folder falls back to a temporary one.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="wordahead-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory without creating it."""
    return str(Location(spark, get_shared_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Log and return ``output_dir``, defaulting to a new scratch path."""
    resolved_dir = output_dir or new_scratch_dir(spark, prefix)
    logger.info("saving to %s", resolved_dir)
    return resolved_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_scratch(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a new scratch directory as Parquet and read it back.

    Use this instead of ``checkpoint`` when Spark underestimates the size and might broadcast the
    data: a checkpoint inherits its plan's size estimate, while a Parquet scan uses file sizes.
    """
    return export_parquet(df, new_scratch_dir(df.sparkSession, prefix))


@contextmanager
def session_setting(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_local_df(spark, [], schema)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for compute-heavy stages: one per core, or more if configured.

    Adaptive query execution sizes partitions by bytes, which would leave most cores idle for
    rows that are small but expensive to process, such as training windows.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 1))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a vocabulary, matrix or model held by every task."""
    return int(
        spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT_BYTES))
    )


def require_broadcastable(
    spark: SparkSession, size_bytes: int, description: str
) -> None:
    """Raise ``ValueError`` if ``size_bytes`` exceeds the broadcast limit."""
    limit = get_broadcast_limit(spark)
    if size_bytes > limit:
        raise ValueError(
            f"{description} takes {size_bytes} bytes, but {BROADCAST_LIMIT_CONF_KEY} is {limit}"
        )


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Distribute this package and broadcast ``value``. The caller must check its size first."""
    distribute_package(spark)
    return spark.sparkContext.broadcast(value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and hint a broadcast join if it fits the limit, else a sort-merge join."""
    df = checkpoint(df)
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    return df.hint(
        "broadcast" if size_bytes <= get_broadcast_limit(df.sparkSession) else "merge"
    )


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers."""
    package_dir = Path(__file__).parent
    with _setup_lock:
        # If the package is not a directory, it was imported from an archive passed to spark-submit.
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = Location(spark, f"{new_scratch_dir(spark, package_dir.name)}.zip")
        if str(zip_path).startswith(
            "file:"
        ) and not spark.sparkContext.master.startswith("local"):
            logger.warning(
                "%s has to be mounted on every executor", get_shared_dir(spark)
            )
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(str(zip_path))
        _contexts_with_package.add(spark.sparkContext)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
