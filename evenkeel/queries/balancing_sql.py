"""DuckDB SQL for the ``balancing`` queries."""

BALANCED_CLASS_COUNTS = """
SELECT income_index::BIGINT AS label, count(*) AS n_before, if(count(*) > 1, max(count(*)) OVER (), 1) AS n_after
FROM train_vectors
GROUP BY income_index"""
