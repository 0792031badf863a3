"""Train/test splits and cross-validation folds."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from evenkeel import census
from evenkeel.operators import split
from evenkeel.operators.profile import missing_counts
from evenkeel.runtime import create_small_df
from evenkeel.sources.tables import read_table


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to train or test in a deterministic 80/20 split."""
    records_df = read_table(spark, data_dir, "census_records").select(
        "record_id", census.TARGET
    )
    return split.random_split(records_df, "record_id")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the records in the two income classes 80/20, stratified by class."""
    records_df = read_table(spark, data_dir, "census_records")
    split_df = split.stratified_split(
        records_df, "record_id", census.TARGET, census.CLASSES
    )
    return split_df.select("record_id", "split", *census.COLUMNS)


def stratified_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to train or test in an exact 80/20 split, stratified by raw income value."""
    records_df = read_table(spark, data_dir, "census_records").select(
        "record_id", census.TARGET
    )
    return split.exact_stratified_split(records_df, "record_id", census.TARGET)


def split_missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and missing values per split, class and feature, with zeros for classes absent from a split."""
    counts_df = missing_counts(
        stratified_split(spark, data_dir), census.FEATURES, by=["split", census.TARGET]
    )
    key_combinations = product(split.SPLIT_NAMES, census.CLASSES, census.FEATURES)
    keys_df = create_small_df(
        spark,
        key_combinations,
        f"split string, {census.TARGET} string, column_name string",
    )
    return keys_df.join(counts_df.drop("n_null"), keys_df.columns, "left").fillna(0)


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training example to the fold used by all hyperparameter searches and out-of-fold fits."""
    labels_df = read_table(spark, data_dir, "train_vectors").selectExpr(
        "example_id", "bigint(income_index) AS label"
    )
    return split.with_folds(labels_df, "example_id")
