"""Utilities for Spark sessions, shared scratch space, checkpoints and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up this session's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Hyperparameter searches and cross-validation reuse the same few hundred query plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile methods above this size, which codegen would otherwise produce for very wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
MAX_CONCURRENT_JOBS = 8
# Fraction of storage memory that jobs may reserve. The rest is left for their shared input and for shuffles.
RESERVABLE_STORAGE_FRACTION = 0.7
_reservations: list[int] = []
_reservation_released = Condition()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's preferred settings. Every operator also works in any other session."""
    builder = SparkSession.builder.appName("evenkeel").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="evenkeel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, for a job with no explicit output location."""
    return f"{get_shared_dir(spark)}/evenkeel-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so later jobs can reuse it even if executors are lost."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in executor memory, spilling to disk, for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def computed_once(df: DataFrame) -> DataFrame:
    """Add a shuffle-free optimization barrier by passing each row through an ``explode`` generator.

    Spark otherwise re-evaluates an expensive expression in every downstream filter that references it, and
    collapses wide projections into one method that is too large for the JVM to compile.
    """
    return df.select(F.explode(F.array(F.struct("*"))).alias("finished")).select(
        "finished.*"
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect small model state to the driver. Raise ``ValueError`` rather than truncate above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more.")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and can read it without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Any]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Any]:
    """Run independent Spark actions on up to ``max_workers`` threads and return their results in input order."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def get_storage_memory_bytes(spark: SparkSession) -> int:
    """Return the total storage memory of the active executors, in bytes."""
    memory_status = spark.sparkContext._jsc.sc().getExecutorMemoryStatus()
    memory_by_address = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        memory_status
    )
    driver_address = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .hostPort()
    )
    # The driver is listed too, but it only caches data in local mode, where it is the sole entry.
    executor_addresses = [
        address for address in memory_by_address if address != driver_address
    ] or [driver_address]
    return sum(memory_by_address[address]._1() for address in executor_addresses)


@contextmanager
def reserved_storage(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Reserve ``n_bytes`` of storage memory for a ``with`` block, waiting until enough is unreserved.

    A request that exceeds the total budget runs exclusively. Reservations must not be nested.
    """
    budget_bytes = RESERVABLE_STORAGE_FRACTION * get_storage_memory_bytes(spark)
    with _reservation_released:
        _reservation_released.wait_for(
            lambda: not _reservations or sum(_reservations) + n_bytes <= budget_bytes
        )
        _reservations.append(n_bytes)
    try:
        yield
    finally:
        with _reservation_released:
            _reservations.remove(n_bytes)
            _reservation_released.notify_all()
