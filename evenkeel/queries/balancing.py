"""Class balancing queries: within-class nearest neighbours and SMOTE oversampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators.neighbors import (
    APPROXIMATE_RECALL,
    count_by_label,
    nearest_neighbors,
    neighbor_pairs,
)
from evenkeel.operators.smote import balance, balance_report, synthesize
from evenkeel.runtime import new_scratch_path
from evenkeel.sources.tables import read_examples, read_table, write_tables

EMBEDDING_WIDTH = 64


def _load_minority_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training examples of the minority class, using label 1 on a tie."""
    examples = read_examples(spark, data_dir)
    label_counts = count_by_label(examples)
    return examples.filter(
        F.col("label") == int(label_counts.get(1, 0) <= label_counts.get(0, 0))
    )


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minority example's five nearest neighbours within its class."""
    return neighbor_pairs(nearest_neighbors(_load_minority_examples(spark, data_dir)))


def minority_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate nearest neighbours for a minority class that is too large for exact search."""
    return neighbor_pairs(
        nearest_neighbors(
            _load_minority_examples(spark, data_dir), recall=APPROXIMATE_RECALL
        )
    )


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training examples plus the synthetic rows that balance their classes."""
    balanced = balance(read_examples(spark, data_dir))
    write_tables(
        new_scratch_path(spark, "smote"), {"reports/balance": balance_report(balanced)}
    )
    return balanced


def balanced_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label before and after balancing, using the balanced set to verify that class sizes match."""
    return balance_report(balance(read_examples(spark, data_dir)))


def smote_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the synthetic rows, using approximate neighbours to handle very large training sets."""
    return synthesize(read_examples(spark, data_dir), recall=APPROXIMATE_RECALL)


def smote_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return synthetic embeddings that oversample every class to the majority size. Invalid embeddings are skipped."""
    finite_values = F.filter("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (F.size("embedding") == EMBEDDING_WIDTH) & (
        F.size(finite_values) == EMBEDDING_WIDTH
    )
    embeddings = read_table(spark, data_dir, "embeddings").filter(is_valid)
    synthetic = synthesize(
        embeddings.selectExpr("vec_id AS example_id", "embedding AS features", "label")
    )
    return synthetic.selectExpr(
        "int(label) AS label", "row_no", "features", "parent_id", "neighbor_id", "gap"
    )
