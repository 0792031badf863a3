"""Evaluation metrics for binary classifiers.

The input is a *scored* DataFrame with a ``label`` of 0 or 1 and a non-null ``score`` that increases with the
probability of label 1. Metrics are grouped by the ``by`` columns, so one job covers all models, splits and folds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.vectors import DEFAULT_THRESHOLD
from evenkeel.operators.ordering import BAND, running_totals, with_range_bands
from evenkeel.operators.skew import skew_aware_left_join
from evenkeel.runtime import materialize

OUTCOMES = ["tp", "fp", "fn", "tn"]
QUALITY_COLUMNS = ["n_rows", *OUTCOMES, "accuracy", "weighted_f1", "auc"]
SCORE_BINS = 10_000
BINNING_ERROR = 0.002
CURVE_STEPS = 1000

# The number of positive and negative examples that an aggregated row represents.
_COUNT_COLUMNS = ["positives", "negatives"]


def _with_label_counts(scored_df: DataFrame) -> DataFrame:
    label = F.col("label").cast("bigint")
    return scored_df.withColumns({"positives": label, "negatives": 1 - label})


def _sums(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _outcome_sums(threshold: Column | float) -> list[Column]:
    is_above = F.col("score") > threshold
    cases = [
        (is_above, "positives"),
        (is_above, "negatives"),
        (~is_above, "positives"),
        (~is_above, "negatives"),
    ]
    return [
        F.sum(F.when(condition, F.col(count_col)).otherwise(0)).alias(name)
        for name, (condition, count_col) in zip(OUTCOMES, cases)
    ]


def _safe_divide(numerator: str, denominator: str) -> Column:
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def _with_rates(confusion_df: DataFrame) -> DataFrame:
    per_class = {
        "f1_0": _safe_divide("2 * tn", "2 * tn + fp + fn"),
        "f1_1": _safe_divide("2 * tp", "2 * tp + fp + fn"),
    }
    overall = {
        "accuracy": _safe_divide("tp + tn", "n_rows"),
        "weighted_f1": _safe_divide("f1_0 * (tn + fp) + f1_1 * (tp + fn)", "n_rows"),
    }
    return confusion_df.withColumns(
        {"n_rows": F.expr("tp + fp + fn + tn"), **per_class}
    ).withColumns(overall)


def confusion_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    threshold: Column | float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute confusion matrix metrics, predicting 1 for scores strictly above ``threshold``. Supports streaming.

    Returns ``tp``, ``fp``, ``fn``, ``tn``, ``n_rows``, ``accuracy``, each class's F1 (``f1_0``, ``f1_1``), and
    ``weighted_f1``, their mean weighted by class size.
    """
    return _with_rates(
        _with_label_counts(scored_df).groupBy(*by).agg(*_outcome_sums(threshold))
    )


def confusion_by_threshold(
    scored_df: DataFrame, by: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute ``confusion_metrics`` for each ``threshold`` in a single pass, without exploding the input rows."""
    threshold_structs = [
        F.struct(F.lit(threshold).alias("threshold"), *_outcome_sums(threshold))
        for threshold in thresholds
    ]
    counts_df = (
        _with_label_counts(scored_df)
        .groupBy(*by)
        .agg(F.array(*threshold_structs).alias("_options"))
    )
    return _with_rates(counts_df.select(*by, F.inline("_options")))


def class_rates(confusion_df: DataFrame) -> DataFrame:
    """Unpivot confusion matrix counts to one row per ``label``, with its precision and recall (0 if undefined)."""
    label_0 = "0L, tn + fp, tn + fn, tn"
    label_1 = "1L, tp + fn, tp + fp, tp"
    per_label = (
        f"stack(2, {label_0}, {label_1}) AS (label, n_true, n_predicted, n_correct)"
    )
    return confusion_df.selectExpr("*", per_label).withColumns(
        {
            "class_precision": _safe_divide("n_correct", "n_predicted"),
            "class_recall": _safe_divide("n_correct", "n_true"),
        }
    )


def evaluate(
    scored_df: DataFrame,
    by: Sequence[str],
    threshold: Column | float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the combined output of ``confusion_metrics`` and ``roc_auc``, reading the scores once.

    A ``threshold`` that differs between groups must be one of the ``by`` columns.
    """
    return _with_rates(
        _aggregate_metrics(_counts_by_score(scored_df, by), by, threshold)
    )


def roc_auc(
    scored_df: DataFrame, by: Sequence[str], max_error: float = 0.0
) -> DataFrame:
    """Compute the area under the ROC curve. Returns ``n_positive``, ``n_negative`` and ``auc``.

    AUC is the probability that a positive scores higher than a negative, with ties counting half, and is null if a
    label is absent. It is exact unless ``max_error`` is nonzero, in which case a histogram replaces the full sort and
    the scores must lie in [0, 1].
    """
    counts_df = (
        _counts_by_score_bin(scored_df, by, max_error, area_only=True)
        if max_error
        else _counts_by_score(scored_df, by)
    )
    return _aggregate_metrics(counts_df, by, DEFAULT_THRESHOLD).select(
        *by, "n_positive", "n_negative", "auc"
    )


def roc_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC curve of each group that has both labels.

    Point 0 is the origin, followed by one ``point_no`` per distinct score in descending ``threshold`` order. ``fpr``
    and ``tpr`` are the fractions of negatives and positives that score at or above the threshold.
    """
    counts_df = materialize(_counts_by_score(scored_df, by)).withColumn(
        "points", F.lit(1)
    )
    point = F.struct(
        (F.col("points_before") + 1).alias("point_no"),
        F.col("score").alias("threshold"),
        F.expr("(negatives_before + negatives) / negatives_total AS fpr"),
        F.expr("(positives_before + positives) / positives_total AS tpr"),
    )
    origin = F.expr(
        "named_struct('point_no', 0L, 'threshold', double(NULL), 'fpr', 0D, 'tpr', 0D)"
    )
    points = F.when(F.col("points_before") == 0, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return _with_cumulative_counts(counts_df, by, [*_COUNT_COLUMNS, "points"]).select(
        *by, F.inline(points)
    )


def sampled_roc_curve(
    scored_df: DataFrame,
    by: Sequence[str],
    steps: int = CURVE_STEPS,
    max_error: float = BINNING_ERROR,
) -> DataFrame:
    """Sample the ROC curve at ``fpr`` = ``point_no`` / ``steps``, from (0, 0) to (1, 1), for scores in [0, 1].

    Every point lies within ``max_error`` of the exact curve in both coordinates.
    """
    # Each aggregated row emits the points on its own curve segment. Integer arithmetic prevents overlapping segments.
    first = f"IF(negatives_before = 0, 0, negatives_before * {steps} DIV negatives_total + 1)"
    last = f"(negatives_before + negatives) * {steps} DIV negatives_total"
    segment_fraction = f"(point_no * negatives_total - negatives_before * {steps}) / (negatives * {steps})"
    interpolated_tpr = (
        f"(positives_before + positives * ({segment_fraction})) / positives_total"
    )
    segment_points = f"IF(negatives > 0 AND {first} <= {last}, sequence(int({first}), int({last})), array())"
    return (
        _with_cumulative_counts(
            _counts_by_score_bin(scored_df, by, max_error), by, _COUNT_COLUMNS
        )
        .withColumn("point_no", F.explode(F.expr(segment_points)))
        .select(
            *by,
            "point_no",
            (F.col("point_no") / steps).alias("fpr"),
            F.expr(
                f"CASE point_no WHEN 0 THEN 0D WHEN {steps} THEN 1D ELSE {interpolated_tpr} END AS tpr"
            ),
        )
    )


def _with_cumulative_counts(
    counts_df: DataFrame, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    return running_totals(counts_df, by, [F.desc("score")], count_cols).filter(
        "positives_total > 0 AND negatives_total > 0"
    )


def _counts_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count labels per group and distinct score, range-partitioned by descending score. Ties become a single row."""
    return with_range_bands(
        _with_label_counts(scored_df).groupBy(*by, "score").agg(*_sums(_COUNT_COLUMNS)),
        by,
        [F.desc("score")],
    )


def _counts_by_score_bin(
    scored_df: DataFrame, by: Sequence[str], max_error: float, area_only: bool = False
) -> DataFrame:
    """Count labels per equal-width score bin, keeping the error in the ROC curve and its AUC within ``max_error``.

    A bin with multiple distinct scores approximates its curve segment with a straight line. The curve error is at most
    the smaller of the bin's fractions of all positives and of all negatives, and the AUC error is at most half their
    product. Bins that could exceed the tolerance are re-aggregated by exact score. With ``area_only``, only the AUC
    error is bounded.
    """
    # A score exactly on a bin boundary gets its own bin, because large ties tend to fall on round values such as 0.5.
    scaled = F.col("score") * SCORE_BINS
    binned_df = scored_df.withColumn("_bin", F.floor(scaled) + F.ceil(scaled))
    group_window = Window.partitionBy(*by)
    fractions = {
        f"_{name}_at_stake": F.when(
            F.col("_is_mixed"), F.try_divide(name, F.sum(name).over(group_window))
        )
        for name in _COUNT_COLUMNS
    }
    is_coarse = F.least(*fractions) > max_error
    if area_only:
        is_coarse &= (
            F.sum(F.expr(" * ".join(fractions)) / 2).over(group_window) > max_error
        )
    histogram_df = materialize(
        _with_label_counts(binned_df)
        .groupBy(*by, "_bin")
        .agg(
            *_sums(_COUNT_COLUMNS),
            (F.min("score") < F.max("score")).alias("_is_mixed"),
            F.min("score").alias("score"),
        )
        .withColumns(fractions)
        .fillna(0.0, list(fractions))
        .withColumn("_is_coarse", is_coarse)
    )
    counts_df = histogram_df.filter(~F.col("_is_coarse")).select(
        *by, "score", *_COUNT_COLUMNS
    )
    coarse_bins_df = histogram_df.filter("_is_coarse")
    if coarse_bins_df.isEmpty():
        return counts_df.withColumn(BAND, F.lit(0))

    join_key = F.struct(*by, "_bin").alias("_place")
    coarse_keys_df = coarse_bins_df.select(join_key, "_is_coarse")
    joined_df = skew_aware_left_join(
        binned_df.select("*", join_key),
        coarse_keys_df,
        ["_place"],
        row_key=F.struct(*scored_df.columns),
    )
    exact_counts_df = (
        _with_label_counts(joined_df.filter("_is_coarse"))
        .groupBy(*by, "score")
        .agg(*_sums(_COUNT_COLUMNS))
    )
    return materialize(
        with_range_bands(counts_df.unionByName(exact_counts_df), by, [F.desc("score")])
    )


def _aggregate_metrics(
    counts_df: DataFrame, by: Sequence[str], threshold: Column | float
) -> DataFrame:
    """Compute confusion matrix counts and AUC. Concordant pairs are counted within each band, then across bands."""

    def positives_above(partition_cols: Sequence[str], order_by: Column) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("positives").over(preceding_window), F.lit(0)).cast(
            "double"
        )

    band_totals_df = (
        counts_df.withColumn("_above", positives_above([*by, BAND], F.desc("score")))
        .groupBy(*by, BAND)
        .agg(
            F.expr("sum(negatives * (_above + positives / 2)) AS _wins"),
            *_sums(_COUNT_COLUMNS),
            *_outcome_sums(threshold),
        )
    )
    return (
        band_totals_df.withColumn("_above", positives_above(by, F.asc(BAND)))
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.expr(
                "try_divide(sum(_wins + negatives * _above), double(sum(positives)) * sum(negatives)) AS auc"
            ),
            *_sums(OUTCOMES),
        )
    )
