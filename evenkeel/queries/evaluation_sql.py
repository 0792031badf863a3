"""DuckDB SQL for the ``evaluation`` queries."""

from evenkeel.queries.common_sql import (
    LABELLED_SCORES,
    comma_join,
    confusion_metrics_sql,
    roc_auc_sql,
)

_GROUP_COLUMNS = "model_name, split"
_CONFUSION_METRICS = confusion_metrics_sql(LABELLED_SCORES, _GROUP_COLUMNS)

ACCURACIES = f"SELECT {_GROUP_COLUMNS}, n_rows, tp, fp, fn, tn, accuracy FROM ({_CONFUSION_METRICS})"

F1_SCORES = (
    f"SELECT {_GROUP_COLUMNS}, f1_0, f1_1, weighted_f1 FROM ({_CONFUSION_METRICS})"
)

CLASS_RATES = f"""
SELECT {_GROUP_COLUMNS}, own_label AS label,
       count(*) FILTER (true_label = own_label) AS n_true,
       count(*) FILTER (prediction = own_label) AS n_predicted,
       count(*) FILTER (true_label = own_label AND prediction = own_label) AS n_correct,
       if(n_predicted = 0, 0, n_correct / n_predicted) AS class_precision,
       if(n_true = 0, 0, n_correct / n_true) AS class_recall
FROM (
  SELECT {_GROUP_COLUMNS}, label AS true_label, (score > 0.5)::BIGINT AS prediction, unnest([0, 1])::BIGINT AS own_label
  FROM {LABELLED_SCORES})
GROUP BY {_GROUP_COLUMNS}, own_label"""

_SCORES_PER_THRESHOLD = (
    f"(SELECT *, unnest([0.2, 0.5, 0.6])::DOUBLE AS threshold FROM {LABELLED_SCORES})"
)
METRICS_PER_THRESHOLD = f"""
SELECT * EXCLUDE (f1_0, f1_1) FROM ({confusion_metrics_sql(_SCORES_PER_THRESHOLD, f"{_GROUP_COLUMNS}, threshold", "threshold")})"""

ROC_AUCS = roc_auc_sql(LABELLED_SCORES, _GROUP_COLUMNS)

ROC_POINTS = f"""
WITH sizes AS (FROM ({ROC_AUCS}) WHERE n_positive > 0 AND n_negative > 0)
SELECT DISTINCT {_GROUP_COLUMNS}, dense_rank() OVER falling AS point_no, score AS threshold,
       sum(1 - label) OVER falling / n_negative AS fpr, sum(label) OVER falling / n_positive AS tpr
FROM {LABELLED_SCORES} JOIN sizes USING ({_GROUP_COLUMNS})
WINDOW falling AS (PARTITION BY {_GROUP_COLUMNS} ORDER BY score DESC)
UNION ALL
SELECT {_GROUP_COLUMNS}, 0, NULL, 0, 0 FROM sizes"""

_PIVOTED_SPLIT_METRICS = comma_join(
    f"max({source_column}) FILTER (split = '{split}') AS {split}_{name}"
    for split in ("train", "test")
    for name, source_column in {
        "accuracy": "accuracy",
        "f1": "weighted_f1",
        "auc": "auc",
    }.items()
)
TRAIN_TEST_COMPARISON = f"""
SELECT model_name, {_PIVOTED_SPLIT_METRICS}, train_auc - test_auc AS auc_gap
FROM ({_CONFUSION_METRICS}) JOIN ({ROC_AUCS}) USING ({_GROUP_COLUMNS})
GROUP BY model_name"""
