"""DuckDB SQL fragments shared across query modules."""

from collections.abc import Iterable

from evenkeel import census


def comma_join(parts: Iterable[str]) -> str:
    """Join SQL fragments with commas."""
    return ", ".join(parts)


def union_all(selects: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(selects)


def sentinel_to_null_sql(column: str) -> str:
    """Build an expression that replaces '?' with null in a census column. Numeric columns are left unchanged."""
    return column if column in census.NUMERIC_FEATURES else f"nullif({column}, '?')"


def roc_auc_sql(scores_sql: str, group_by: str) -> str:
    """Build a query for label counts and ROC AUC per group, using the Mann-Whitney U with average ranks for ties."""
    return f"""
SELECT {group_by}, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mean_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
         / nullif(n_positive * n_negative, 0) AS auc
FROM (
  SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
              + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mean_rank
  FROM {scores_sql})
GROUP BY {group_by}"""


def confusion_metrics_sql(
    scores_sql: str, group_by: str, threshold: str = "0.5"
) -> str:
    """Build a query for confusion matrix counts, accuracy and F1 per group."""
    return f"""
SELECT *, (tp + tn) / n_rows AS accuracy,
       if(tn = 0, 0, 2 * tn / (2 * tn + fp + fn)) AS f1_0,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_1,
       (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / n_rows AS weighted_f1
FROM (
  SELECT {group_by}, count(*) AS n_rows,
         count(*) FILTER (score > {threshold} AND label = 1) AS tp,
         count(*) FILTER (score > {threshold} AND label = 0) AS fp,
         count(*) FILTER (score <= {threshold} AND label = 1) AS fn,
         count(*) FILTER (score <= {threshold} AND label = 0) AS tn
  FROM {scores_sql}
  GROUP BY {group_by})"""


CENSUS_COLUMNS = comma_join(census.COLUMNS)
CLEANED_FEATURES = comma_join(
    f"{sentinel_to_null_sql(name)} AS {name}" for name in census.FEATURES
)
DENSE_VECTOR = "list_transform(range(width), lambda slot: coalesce(vals[list_position(slots, slot)], 0))"
LABELLED_SCORES = """(
SELECT *, probability[2] AS score, scored_at::DATE AS score_day
FROM model_scores WHERE label IN (0, 1) AND probability[2] BETWEEN 0 AND 1)"""
