"""DuckDB SQL for the final results of the ``streams`` queries."""

from evenkeel import census
from evenkeel.queries.clustering_sql import IMPUTED_ARRIVALS_WITH_TIMESTAMP
from evenkeel.queries.common_sql import (
    CLEANED_FEATURES,
    LABELLED_SCORES,
    sentinel_to_null_sql,
    confusion_metrics_sql,
    union_all,
)
from evenkeel.queries.csv_files_sql import VALIDATED_LINES

LABELLED_LINES = f"""
SELECT line_id, received_at::DATE AS received_day, {CLEANED_FEATURES}, income
FROM {VALIDATED_LINES} WHERE line_no != 1 AND finding = 'usable'"""

DAILY_MISSING_COUNTS = "WITH forms AS MATERIALIZED (SELECT DISTINCT * FROM census_arrivals)" + union_all(
    f"""
SELECT coalesce(recorded_at, sent_at)::DATE AS record_day, '{name}' AS column_name, count(*) AS n_rows,
       count(*) - count({sentinel_to_null_sql(name)}) AS n_missing
FROM forms GROUP BY record_day""" for name in census.FEATURES
)

LATEST_IMPUTED_ARRIVALS = f"""
SELECT record_id, arrival_id, prototype_id, {", ".join(census.FEATURES)}
FROM ({IMPUTED_ARRIVALS_WITH_TIMESTAMP})
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY recorded_at DESC NULLS LAST, arrival_id DESC) = 1"""

DAILY_MODEL_METRICS = f"""
SELECT * EXCLUDE (f1_0, f1_1) FROM ({confusion_metrics_sql(LABELLED_SCORES, "score_day, model_name, split")})"""
