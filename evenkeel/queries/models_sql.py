"""DuckDB SQL for the ``models`` queries."""

ALIGNED_PROBABILITIES = """
WITH latest AS (
  SELECT *, probability[2] AS score FROM model_scores WHERE probability[2] BETWEEN 0 AND 1
  QUALIFY row_number() OVER (PARTITION BY record_id, model_name ORDER BY score_id DESC) = 1)
SELECT record_id, logistic.split, logistic.label,
       logistic.score AS probs_0, tree.score AS probs_1, forest.score AS probs_2,
       [probs_0, probs_1, probs_2] AS features
FROM (FROM latest WHERE model_name = 'logistic') logistic
JOIN (FROM latest WHERE model_name = 'tree') tree USING (record_id)
JOIN (FROM latest WHERE model_name = 'forest') forest USING (record_id)"""
