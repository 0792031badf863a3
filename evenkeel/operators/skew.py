"""Joins and row replication for skewed data, where a single key may account for a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.quoting import column
from evenkeel.runtime import materialize, get_shuffle_partitions

BROADCAST_BYTES = 32 * 2**20
# The target salt bucket size is 1 / MAX_SALT_BUCKETS of all rows, capped at the average shuffle partition size.
MAX_SALT_BUCKETS = 10_000
FEW_COPIES = 100


def skew_aware_left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], row_key: Column
) -> DataFrame:
    """Left-join ``rows`` to ``table``, which has one row per key, without sending a hot key to a single task.

    Measures ``table`` first, then broadcasts it if it is small enough and uses ``salted_join`` otherwise.
    """
    table = materialize(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), "left")
    return salted_join(rows, table, find_hot_keys(rows, keys), row_key)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's size, serialized as JSON, is at most ``BROADCAST_BYTES``."""
    return (
        table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one salt bucket, and the number of buckets each needs (``_lanes``)."""
    return hot_keys_from_counts(
        rows.groupBy(*map(column, keys)).agg(F.count("*").alias("_rows")), rows.count()
    )


def hot_keys_from_counts(counts: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Like ``find_hot_keys``, using precomputed row counts in the last column of ``counts`` that sum to ``n_rows``.

    The result always has fewer rows than the larger of ``MAX_SALT_BUCKETS`` and the shuffle partition count, so it
    can be broadcast.
    """
    *keys, count = map(column, counts.columns)
    if n_rows is None:
        n_rows = counts.agg(F.sum(count)).first()[0] or 0
    bucket_size = max(
        n_rows / max(MAX_SALT_BUCKETS, get_shuffle_partitions(counts.sparkSession)), 1.0
    )
    return materialize(
        counts.select(*keys, F.ceil(count / bucket_size).alias("_lanes")).filter(
            "_lanes > 1"
        )
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    frequent: DataFrame,
    row_key: Column,
    how: str = "left",
) -> DataFrame:
    """Run a salted ``left`` or ``inner`` join on the key columns of ``frequent``, the output of ``find_hot_keys``.

    For each hot key, ``table`` is replicated to every salt bucket and ``rows`` is salted by a hash of ``row_key``.
    """
    keys = frequent.columns[:-1]
    # Null join keys never match, but must be salted too or they would all be shuffled to one task.
    has_null_key = F.array_contains(
        F.array(*[column(key).isNull() for key in keys]), True
    )
    n_buckets = F.coalesce("_lanes", F.lit(1))
    row_salt = F.pmod(
        F.xxhash64(row_key), F.when(has_null_key, MAX_SALT_BUCKETS).otherwise(n_buckets)
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    salted, replicated = (
        side.join(F.broadcast(frequent), keys, "left")
        .withColumn("_lane", salt)
        .drop("_lanes")
        for side, salt in ((rows, row_salt), (table, all_salts))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_lane"], how).drop("_lane")


def repeat_rows(df: DataFrame, times: str, most: int) -> DataFrame:
    """Replicate each row by the count in its ``times`` column, numbering the copies from 0 in ``copy_no``.

    ``most`` is an upper bound on ``times``. If it is large, each row is first exploded into up to about
    ``sqrt(most)`` chunks, which are repartitioned across the cluster before being exploded into individual copies.
    """
    df = df.filter(F.col(times) > 0)
    last_copy_no = F.col(times) - 1
    if most <= FEW_COPIES:
        return df.withColumn("copy_no", F.explode(F.sequence(F.lit(0), last_copy_no)))

    chunk_size = math.isqrt(most)
    chunks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_copy_no, F.lit(chunk_size)))
    )
    copy_nos = F.explode(
        F.sequence("_first", F.least(last_copy_no, F.col("_first") + (chunk_size - 1)))
    )
    return (
        chunks.repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn("copy_no", copy_nos)
        .drop("_first")
    )
