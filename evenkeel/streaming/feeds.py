"""Helpers for reading input streams with explicit schemas and starting streaming queries."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from evenkeel import census
from evenkeel.sources import files

ARRIVAL_SCHEMA = f"arrival_id bigint, record_id bigint, recorded_at timestamp_ntz, sent_at timestamp_ntz, {census.FEATURE_SCHEMA}"
SCORE_LOG_SCHEMA = (
    "score_id bigint, model_name string, record_id bigint, split string, label bigint, probability array<double>, "
    "scored_at timestamp_ntz"
)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Prevents jobs that start concurrently from restoring each other's state store provider setting.
_STATE_STORE_CONF_LOCK = Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``output_dir``.

    A micro-batch runs every ``trigger_interval``, e.g. '1 minute'. Without an interval, the query processes all
    available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_with_disk_state(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Like ``start``, but use the RocksDB state store to keep unbounded state off the executor heap."""
    with _STATE_STORE_CONF_LOCK:
        original_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY)
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return start(writer, output_dir, trigger_interval)
        finally:
            spark.conf.set(_STATE_STORE_PROVIDER_KEY, original_provider)
