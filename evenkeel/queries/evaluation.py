"""Evaluation metrics computed from the score log, per model and split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators import metrics
from evenkeel.operators.split import SPLIT_NAMES
from evenkeel.operators.tuning import GRIDS
from evenkeel.sources.tables import filter_labelled_scores, read_table

GROUP_COLUMNS = ["model_name", "split"]


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled_scores(read_table(spark, data_dir, "model_scores"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and accuracy."""
    return metrics.confusion_metrics(
        _read_labelled_scores(spark, data_dir), GROUP_COLUMNS
    ).select(*GROUP_COLUMNS, "n_rows", *metrics.OUTCOMES, "accuracy")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class F1 scores and their support-weighted mean."""
    return metrics.confusion_metrics(
        _read_labelled_scores(spark, data_dir), GROUP_COLUMNS
    ).select(*GROUP_COLUMNS, "f1_0", "f1_1", "weighted_f1")


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for both classes."""
    class_metrics_df = metrics.class_rates(
        metrics.confusion_metrics(_read_labelled_scores(spark, data_dir), GROUP_COLUMNS)
    )
    return class_metrics_df.select(
        *GROUP_COLUMNS,
        "label",
        "n_true",
        "n_predicted",
        "n_correct",
        "class_precision",
        "class_recall"
    )


def threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics across the decision thresholds in the tuning grid, since ROC AUC is threshold-independent."""
    confusion_df = metrics.confusion_by_threshold(
        _read_labelled_scores(spark, data_dir),
        GROUP_COLUMNS,
        GRIDS["logistic"]["threshold"],
    )
    return confusion_df.select(
        *GROUP_COLUMNS,
        "threshold",
        "n_rows",
        *metrics.OUTCOMES,
        "accuracy",
        "weighted_f1"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return metrics.roc_auc(_read_labelled_scores(spark, data_dir), GROUP_COLUMNS)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC to within 0.002, using a histogram of the scores instead of sorting them."""
    return metrics.roc_auc(
        _read_labelled_scores(spark, data_dir),
        GROUP_COLUMNS,
        max_error=metrics.BINNING_ERROR,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve, with one point per distinct score."""
    return metrics.roc_curve(_read_labelled_scores(spark, data_dir), GROUP_COLUMNS)


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the ROC curve at 1,001 evenly spaced false positive rates, for plotting."""
    return metrics.sampled_roc_curve(
        _read_labelled_scores(spark, data_dir), GROUP_COLUMNS
    )


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot train and test metrics into one row per model. A large ``auc_gap`` indicates overfitting."""
    metric_columns = {"accuracy": "accuracy", "f1": "weighted_f1", "auc": "auc"}
    return (
        metrics.evaluate(_read_labelled_scores(spark, data_dir), GROUP_COLUMNS)
        .groupBy("model_name")
        .pivot("split", list(SPLIT_NAMES))
        .agg(
            *[
                F.max(source_column).alias(name)
                for name, source_column in metric_columns.items()
            ]
        )
        .withColumn("auc_gap", F.col("train_auc") - F.col("test_auc"))
    )
