"""Schema-independent operators: DataFrame functions, and ``pyspark.ml`` stages for operations that require fitting."""
