"""Queries that cluster census records and impute missing values by district or cluster."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel import census
from evenkeel.operators.encode import drop_null_rows
from evenkeel.operators.impute import ClusterImputer, ClusterImputerModel, learn_fills
from evenkeel.operators.kprototypes import (
    CLUSTERS,
    Clustering,
    approximate_clustering,
    fit_clusterings,
    refine_clustering,
)
from evenkeel.operators.modes import fill_from_group_modes, group_modes
from evenkeel.operators.profile import nullify_missing
from evenkeel.operators.prototypes import KPrototypesModel
from evenkeel.operators.seeding import density_seeds
from evenkeel.plans.scoring import deduplicate_arrivals
from evenkeel.runtime import new_scratch_path, create_small_df
from evenkeel.sources.tables import read_repartitioned, read_table, write_tables


def read_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the census records with missing feature values set to null. The income column is unchanged."""
    return nullify_missing(
        read_table(spark, data_dir, "census_records"), census.CATEGORICAL_FEATURES
    )


def start_prototypes(spark: SparkSession, data_dir: str) -> KPrototypesModel:
    """Read the manually specified initial cluster centres."""
    return KPrototypesModel.from_table(
        read_table(spark, data_dir, "start_prototypes"), "prototype_id"
    )


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each feature per district, ignoring missing values."""
    records = nullify_missing(
        read_repartitioned(spark, data_dir, "census_records"),
        census.CATEGORICAL_FEATURES,
    )
    return group_modes(
        records.filter(F.col("district_id").isNotNull()),
        ["district_id"],
        census.FEATURES,
    )


def group_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each record's missing values with its district's modes."""
    imputed = fill_from_group_modes(
        read_cleaned_records(spark, data_dir),
        "record_id",
        ["district_id"],
        census.FEATURES,
    )
    return imputed.select("record_id", "district_id", *census.COLUMNS)


def cao_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five high-density, mutually distant records as cluster seeds (Cao initialization)."""
    seeds = density_seeds(
        read_cleaned_records(spark, data_dir),
        census.CLUSTER_CATEGORICAL,
        CLUSTERS,
        key="record_id",
    )
    rows = [
        (seed_no, seed.key, seed.density, *seed.categories)
        for seed_no, seed in enumerate(seeds, 1)
    ]
    categorical_ddl = ", ".join(f"{name} string" for name in census.CLUSTER_CATEGORICAL)
    return create_small_df(
        spark, rows, f"seed_no int, record_id bigint, density double, {categorical_ddl}"
    )


def kprototypes_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's nearest initial prototype and the distance to it."""
    assignments = start_prototypes(spark, data_dir).transform(
        read_cleaned_records(spark, data_dir)
    )
    return assignments.selectExpr("record_id", "cluster_id AS prototype_id", "distance")


def kprototypes_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the initial prototypes over all records until convergence."""
    clustering = refine_clustering(
        read_cleaned_records(spark, data_dir), start_prototypes(spark, data_dir)
    )
    return (
        clustering.summary(spark)
        .withColumnRenamed("cluster_id", "prototype_id")
        .drop("gamma")
    )


def kprototypes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit prototypes of similar quality to ``kprototypes_refine`` in a few passes over the records."""
    clustering = approximate_clustering(
        read_cleaned_records(spark, data_dir), start_prototypes(spark, data_dir)
    )
    return (
        clustering.summary(spark)
        .withColumnRenamed("cluster_id", "prototype_id")
        .drop("gamma")
    )


def _fit_clusterings(
    spark: SparkSession, data_dir: str, cluster_counts: Sequence[int]
) -> list[Clustering]:
    records = drop_null_rows(
        read_cleaned_records(spark, data_dir), census.CLUSTER_FEATURES
    )
    return fit_clusterings(records, census.CLUSTER_FEATURES, cluster_counts)


def _summarize_clustering(spark: SparkSession, clustering: Clustering) -> DataFrame:
    return clustering.summary(spark).withColumn(
        "cluster_id", F.col("cluster_id").cast("int")
    )


def kprototypes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five prototypes from scratch on the records with no missing clustering features."""
    return _summarize_clustering(
        spark, _fit_clusterings(spark, data_dir, [CLUSTERS])[0]
    )


def cluster_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prototypes and costs for one to five clusters, to help choose the imputer's cluster count.

    Values of ``k`` above the number of distinct records are omitted.
    """
    summaries = [
        _summarize_clustering(spark, result)
        .select(F.lit(k).alias("k"), "*")
        .filter(F.lit(len(result.clusters) == k))
        for k, result in enumerate(
            _fit_clusterings(spark, data_dir, range(1, CLUSTERS + 1)), 1
        )
    ]
    return reduce(DataFrame.union, summaries)


def cluster_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records on their complete features and impute missing values from each record's cluster."""
    records = read_cleaned_records(spark, data_dir)
    imputer = ClusterImputer(featureCols=census.FEATURES).fit(records)
    write_tables(
        new_scratch_path(spark, "impute"), {"reports/imputation": imputer.report(spark)}
    )
    return imputer.transform(records).selectExpr(
        "record_id", "int(cluster_id) AS cluster_id", *census.COLUMNS
    )


def impute_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an imputer on the census records, save and reload it, then apply it to incoming records."""
    model_dir = new_scratch_path(spark, "imputer")
    learn_fills(
        read_cleaned_records(spark, data_dir),
        start_prototypes(spark, data_dir),
        census.FEATURES,
    ).save(model_dir)
    arrivals = nullify_missing(
        deduplicate_arrivals(read_table(spark, data_dir, "census_arrivals")),
        census.CATEGORICAL_FEATURES,
    )
    imputed = ClusterImputerModel.load(model_dir).transform(arrivals)
    return imputed.selectExpr(
        "arrival_id",
        "record_id",
        "cluster_id AS prototype_id",
        "n_filled",
        *census.FEATURES,
    )
