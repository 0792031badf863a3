"""Profiling queries for the census tables: missing values, data types and class balance."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel import census
from evenkeel.functions.missing import SENTINEL
from evenkeel.operators import profile
from evenkeel.operators.roles import feature_roles
from evenkeel.sources.tables import read_prepared, read_table


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census records with every '?' replaced by null."""
    return profile.nullify_missing(
        read_table(spark, data_dir, "census_records").select(
            "record_id", *census.COLUMNS
        )
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column before and after replacing '?', and flag the columns that need imputation."""
    return profile.missing_counts(
        read_table(spark, data_dir, "census_records"), census.COLUMNS
    ).selectExpr(
        "column_name",
        "n_null AS n_null_before",
        "n_missing - n_null AS n_sentinel",
        "n_missing AS n_null_after",
        f"n_missing > 0 AND column_name != '{census.TARGET}' AS needs_imputing",
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, modelling role and non-null count of each column in the raw and prepared tables."""

    def describe_table(table_name: str) -> DataFrame:
        profile_df = profile.describe_columns(
            read_table(spark, data_dir, table_name).select(*census.COLUMNS),
            census.TARGET,
        )
        return profile_df.select(F.lit(table_name).alias("table_name"), "*")

    return reduce(
        DataFrame.union,
        map(describe_table, ["census_records", "prepared_train", "prepared_test"]),
    )


def complete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clustering input from features with no missing values, as numeric and categorical arrays per record."""
    records_df = read_table(spark, data_dir, "census_records")
    incomplete_columns = profile.columns_with_nulls(
        profile.nullify_missing(records_df, census.CATEGORICAL_FEATURES),
        census.FEATURES,
    )
    roles = feature_roles(
        records_df, [name for name in census.FEATURES if name not in incomplete_columns]
    )
    return records_df.select(
        "record_id",
        F.lit(roles.numeric).cast("array<string>").alias("numeric_names"),
        F.array(*roles.numeric).cast("array<int>").alias("numbers"),
        F.lit(roles.categorical).cast("array<string>").alias("category_names"),
        F.array(*roles.categorical).cast("array<string>").alias("categories"),
    )


def incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with missing values, listing the affected columns for each."""
    incomplete_df = profile.incomplete_rows(
        read_table(spark, data_dir, "census_records"), census.COLUMNS
    )
    return incomplete_df.select(
        "record_id", "district_id", "missing_columns", "n_missing"
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw income value to show class imbalance and invalid labels. Null counts as '?'."""
    income_df = (
        read_table(spark, data_dir, "census_records")
        .select(census.TARGET)
        .fillna(SENTINEL)
    )
    distribution_df = profile.class_shares(income_df, census.TARGET)
    return distribution_df.withColumn(
        "is_class", F.col(census.TARGET).isin(*census.CLASSES)
    )


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class in the prepared train and test sets, to check that their class distributions match."""
    return profile.split_balance(
        read_prepared(spark, data_dir).together(), census.TARGET
    )


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 loaded records for manual inspection."""
    records_df = read_table(spark, data_dir, "census_records").select(
        "record_id", *census.COLUMNS
    )
    return profile.preview(records_df, "record_id")
