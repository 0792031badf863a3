"""Operators that prepare text corpora for training language models.

They share these conventions:

- A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty. Rows with a null id
  cannot be identified in reports and are dropped. Rows that share an id are assumed to be duplicates.
- Each operator selects only the columns it needs, so extra input columns cannot cause name collisions.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns that executor's tasks.
"""
