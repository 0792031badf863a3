"""DuckDB SQL for the ``selection`` queries."""

from evenkeel.queries.common_sql import roc_auc_sql

_FOLD_AUCS = roc_auc_sql(
    "(SELECT DISTINCT * FROM fold_scores WHERE score IS NOT NULL)", "candidate_id, fold"
)

CANDIDATE_AUCS = f"""
SELECT candidate_id, family, count(auc)::INT AS n_folds, avg(auc) AS mean_auc, min(auc) AS min_auc, max(auc) AS max_auc
FROM grid_candidates LEFT JOIN ({_FOLD_AUCS}) USING (candidate_id)
GROUP BY candidate_id, family"""

BEST_CANDIDATE_PER_FAMILY = f"""
SELECT family, candidate_id, mean_auc, grid_candidates.* EXCLUDE (candidate_id, family)
FROM ({CANDIDATE_AUCS}) JOIN grid_candidates USING (candidate_id, family)
WHERE n_folds > 0
QUALIFY row_number() OVER (PARTITION BY family ORDER BY round(mean_auc, 9) DESC, candidate_id) = 1"""
