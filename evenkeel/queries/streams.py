"""Queries that run a streaming job over all available input in a data directory and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.queries.clustering import start_prototypes
from evenkeel.runtime import new_scratch_path
from evenkeel.sources.deliveries import LINE_SCHEMA
from evenkeel.sources.tables import read_table, table_path
from evenkeel.streaming.feeds import (
    ARRIVAL_SCHEMA,
    SCORE_LOG_SCHEMA,
    read_parquet_stream,
)
from evenkeel.streaming.jobs import (
    CensusIngest,
    DailyMissingCounts,
    DailyModelMetrics,
    ImputedArrivals,
    ScoredArrivals,
)


def _read_arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "census_arrivals"), ARRIVAL_SCHEMA
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest delivered CSV lines into the labelled census table."""
    job = CensusIngest(new_scratch_path(spark, "stream-ingest"))
    job.start(
        read_parquet_stream(spark, table_path(data_dir, "census_lines"), LINE_SCHEMA)
    ).awaitTermination()
    return job.read(spark)


def stream_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in incoming records, per day and feature."""
    job = DailyMissingCounts(new_scratch_path(spark, "stream-missing"))
    job.start(_read_arrivals_stream(spark, data_dir)).awaitTermination()
    return job.read(spark)


def stream_impute_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each person's latest record with the census modes of its nearest predefined cluster prototype."""
    job = ImputedArrivals(new_scratch_path(spark, "stream-impute"))
    job.prepare(
        read_table(spark, data_dir, "census_records"), start_prototypes(spark, data_dir)
    )
    job.start(_read_arrivals_stream(spark, data_dir)).awaitTermination()
    return job.read(spark)


def stream_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each person's latest record with a saved logistic regression model."""
    job = ScoredArrivals(new_scratch_path(spark, "stream-score"))
    job.prepare(read_table(spark, data_dir, "prepared_train"), "record_id")
    job.start(_read_arrivals_stream(spark, data_dir)).awaitTermination()
    return job.read(spark)


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy and weighted F1 for each model in the score log."""
    job = DailyModelMetrics(new_scratch_path(spark, "stream-metrics"))
    job.start(
        read_parquet_stream(
            spark, table_path(data_dir, "model_scores"), SCORE_LOG_SCHEMA
        )
    ).awaitTermination()
    return job.read(spark)
