"""Shared helpers for corpus operators: reading documents, splitting words and materializing intermediate tables."""

import json
import os
from collections.abc import Callable, Iterable, Sequence
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from typing import Any

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from evenkeel.functions.quoting import column
from evenkeel.operators.skew import fits_broadcast
from evenkeel.runtime import new_scratch_path

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Paths of the intermediate tables written so far by the current ``tidy`` operator.
_TEMP_TABLES: ContextVar[list[str]] = ContextVar("own tables")


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(F.col("doc_id").isNotNull())


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids and treating null text as empty."""
    return drop_null_doc_ids(docs).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory and read it back.

    Unlike a checkpoint, the table is compressed, gives the planner size statistics and supports column pruning.
    The upstream shuffle files are no longer needed after the write, so Spark is told to clean them up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    _TEMP_TABLES.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result, then delete that call's much larger intermediate tables."""

    @wraps(operator)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        token = _TEMP_TABLES.set(temp_paths := [])
        try:
            result = operator(*args, **kwargs)
        finally:
            _TEMP_TABLES.reset(token)
        result, spark = materialize_to_parquet(result), result.sparkSession
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, temp_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        return result

    return wrapper


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if it is small enough, to avoid shuffling the wide rows joined to it."""
    return F.broadcast(df) if fits_broadcast(df) else df


def exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in ``excluded_docs``, preserving all columns of ``docs``."""
    remaining_docs = drop_null_doc_ids(docs).join(
        broadcast_if_small(materialize_to_parquet(excluded_docs.select("doc_id"))),
        "doc_id",
        "left_anti",
    )
    return remaining_docs.select(*map(column, docs.columns))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a bounded number of rows, embedded in the query plan as a single literal."""
    struct = StructType.fromDDL(schema)
    records = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(records), ArrayType(struct)))
    )


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON, as executors may not have access to ``path``. The vocabulary bounds its size."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )
