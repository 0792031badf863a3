"""Cleaning and profiling: where a table has gaps, and how its classes are balanced."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.missing import SENTINEL, is_missing, null_if_missing
from evenkeel.functions.quoting import column, quote_identifier
from evenkeel.operators.roles import role_of


def nullify_missing(
    frame: DataFrame, columns: Sequence[str] | None = None, sentinel: str = SENTINEL
) -> DataFrame:
    """Turn sentinels and non-finite numbers into null, in ``columns`` or else throughout the table."""
    schema = frame.schema
    names = schema.names if columns is None else columns
    return frame.withColumns(
        {name: null_if_missing(schema[name], sentinel) for name in names}
    )


def missing_counts(
    frame: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    sentinel: str = SENTINEL,
) -> DataFrame:
    """Count every column's gaps in one pass.

    Returns one row per group of ``by`` and ``column_name``, with ``n_rows``, ``n_null`` and ``n_missing``, which adds
    sentinels and non-finite numbers to the nulls.
    """
    schema = frame.schema
    group = [column(name) for name in by]
    nulls = ", ".join(f"count(*) - count({quote_identifier(name)})" for name in columns)
    counts = frame.groupBy(*group).agg(
        F.count("*").alias("n_rows"),
        F.lit(list(columns)).alias("column_name"),
        F.expr(f"array({nulls})").alias("n_null"),
        F.array(
            *[F.count_if(is_missing(schema[name], sentinel)) for name in columns]
        ).alias("n_missing"),
    )
    return counts.select(
        *group, "n_rows", F.inline(F.arrays_zip("column_name", "n_null", "n_missing"))
    )


def columns_with_nulls(frame: DataFrame, columns: Sequence[str]) -> list[str]:
    """Those of ``columns`` that hold at least one null, found in one pass."""
    has_nulls = frame.selectExpr(
        *[f"count({quote_identifier(name)}) < count(*)" for name in columns]
    ).first()
    return [name for name, flag in zip(columns, has_nulls) if flag]


def incomplete_rows(
    frame: DataFrame, columns: Sequence[str], sentinel: str = SENTINEL
) -> DataFrame:
    """Keep the rows with a gap in any of ``columns``, adding the ``missing_columns`` and their number ``n_missing``."""
    schema = frame.schema
    gaps = {name: is_missing(schema[name], sentinel) for name in columns}
    names = F.array_compact(F.array(*[F.when(gap, name) for name, gap in gaps.items()]))
    return (
        frame.filter(F.greatest(F.lit(False), *gaps.values()))
        .withColumn("missing_columns", names)
        .withColumn("n_missing", F.size("missing_columns"))
    )


def describe_columns(frame: DataFrame, target: str) -> DataFrame:
    """One row per column, with its place, stored type, modelling role and number of non-null cells."""
    fields = frame.schema.fields
    counts = ", ".join(f"count({quote_identifier(field.name)})" for field in fields)
    facts = {
        "column_name": F.lit([field.name for field in fields]),
        "column_no": F.sequence(F.lit(1), F.lit(len(fields))),
        "data_type": F.lit([field.dataType.simpleString() for field in fields]),
        "column_role": F.lit(
            ["target" if field.name == target else role_of(field) for field in fields]
        ),
        "n_rows": F.array_repeat(F.count("*"), len(fields)),
        "n_non_null": F.expr(f"array({counts})"),
    }
    return frame.agg(*[fact.alias(name) for name, fact in facts.items()]).select(
        F.inline(F.arrays_zip(*facts))
    )


def class_sizes(frame: DataFrame, target: str, by: Sequence[str] = ()) -> DataFrame:
    """The ``n_rows`` of each class, within each group of ``by``."""
    return frame.groupBy(*map(column, by), column(target)).agg(
        F.count("*").alias("n_rows")
    )


def class_shares(frame: DataFrame, target: str) -> DataFrame:
    """The ``n_rows`` of each class and its ``row_share`` of the table."""
    all_rows = frame.select(F.count("*")).scalar()
    return class_sizes(frame, target).withColumn(
        "row_share", F.col("n_rows") / all_rows
    )


def split_balance(frame: DataFrame, target: str) -> DataFrame:
    """The ``n_rows`` of each class in each ``split``, also as ``share_of_split`` and ``share_of_class``."""
    n_rows = F.col("n_rows")
    return class_sizes(frame, target, by=["split"]).withColumns(
        {
            "share_of_split": n_rows / F.sum(n_rows).over(Window.partitionBy("split")),
            "share_of_class": n_rows
            / F.sum(n_rows).over(Window.partitionBy(column(target))),
        }
    )


def preview(frame: DataFrame, key: str, n_rows: int = 20) -> DataFrame:
    """The rows with the lowest keys. Each task keeps only its own best, so the table is never sorted."""
    return frame.orderBy(column(key)).limit(n_rows)
