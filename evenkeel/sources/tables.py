"""Read named Parquet tables from a data directory and write job outputs as Parquet."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.vectors import dense_array, positive_probability
from evenkeel.operators.split import Splits
from evenkeel.runtime import run_concurrently
from evenkeel.sources import files

SMALL_BYTES_PER_CORE = 2 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it is too small to use all cores."""
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = files.is_smaller_than(
        spark, table_path(data_dir, name), n_cores * SMALL_BYTES_PER_CORE
    )
    return df.repartition(n_cores, df[0]) if is_small else df


def read_prepared(spark: SparkSession, data_dir: str) -> Splits:
    """Read the prepared census train and test tables."""
    return Splits(
        read_table(spark, data_dir, "prepared_train"),
        read_table(spark, data_dir, "prepared_test"),
    )


def read_examples(
    spark: SparkSession, data_dir: str, name: str = "train_vectors"
) -> DataFrame:
    """Read a sparse vector table as examples with ``example_id``, dense ``features`` and an integer ``label``."""
    return read_repartitioned(spark, data_dir, name).select(
        "example_id",
        dense_array(F.col("width"), F.col("slots"), F.col("vals")).alias("features"),
        F.col("income_index").cast("bigint").alias("label"),
    )


def read_example_splits(spark: SparkSession, data_dir: str) -> Splits:
    """Read the encoded train and test examples."""
    return Splits(
        read_examples(spark, data_dir, "train_vectors"),
        read_examples(spark, data_dir, "test_vectors"),
    )


def with_positive_class_score(scores_df: DataFrame) -> DataFrame:
    """Add a ``score`` column holding the probability of label 1, or null where scoring failed."""
    return scores_df.withColumn("score", positive_probability(F.col("probability")))


def filter_labelled_scores(scores_df: DataFrame) -> DataFrame:
    """Filter a batch or streaming score log to rows with both a ``score`` and a ground-truth label."""
    return with_positive_class_score(scores_df).filter(
        F.col("label").isin(0, 1) & F.col("score").isNotNull()
    )


def write_tables(output_dir: str, tables: Mapping[str, DataFrame]) -> None:
    """Write the named tables concurrently as Parquet under ``output_dir``. A rerun overwrites only these tables."""
    spark = next(iter(tables.values())).sparkSession
    for name in tables:
        files.claim_output_path(spark, f"{output_dir}/{name}")
    jobs = [
        partial(df.write.parquet, f"{output_dir}/{name}", mode="overwrite")
        for name, df in tables.items()
    ]
    run_concurrently(spark, jobs)
