"""Ranks and running totals over groups that are too large for one task.

A window partitioned by class or by model sorts the whole group in a single task. This module splits the sort order
into contiguous ranges called *bands*. Each band is sorted independently and offset by the preceding bands' totals.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.draws import uniform
from evenkeel.functions.quoting import column
from evenkeel.operators.skew import repeat_rows
from evenkeel.runtime import materialize

BAND = "_band"
# Sampling this many keys per band keeps band sizes within a few percent of each other.
SAMPLED_KEYS_PER_BAND = 1000


def uniform_band(random_value: Column, n_rows: int) -> Column:
    """Map a uniform value in [0, 1) to a band. The band count and rows per band are both about sqrt(``n_rows``)."""
    return (random_value * (math.isqrt(n_rows) + 1)).cast("int")


def with_range_bands(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Assign rows to bands by range partitioning, which works for any distribution.

    The range boundaries come from a sample, so a result that is read more than once must be materialized first.
    """
    return df.repartitionByRange(*map(column, keys), *order_by).withColumn(
        BAND, F.spark_partition_id()
    )


def with_repeatable_bands(
    df: DataFrame, key: Column, n_rows: int, n_bands: int
) -> DataFrame:
    """Split rows ordered by ``key`` into ``n_bands`` bands of about equal size, numbered from 0. Reads ``df`` twice.

    The boundaries come from a hash-based sample of the keys, so they do not depend on partitioning or row order.
    """
    keyed_df = df.withColumn("_key", key)
    is_sampled = uniform("band cuts", "_key") < SAMPLED_KEYS_PER_BAND * n_bands / n_rows
    sample_df = keyed_df.select("_key").filter(is_sampled).distinct()
    ntiles_df = sample_df.withColumn(
        BAND, F.ntile(n_bands).over(Window.orderBy("_key"))
    )
    lower_bounds = (
        ntiles_df.groupBy(BAND)
        .agg(F.min("_key").alias("_key"))
        .agg(F.sort_array(F.collect_list("_key")))
        .scalar()
    )
    banded_df = keyed_df.withColumn(BAND, F.lit(0))
    # Binary search for the last band that starts at or before the key.
    for power in reversed(range((n_bands - 1).bit_length())):
        candidate = F.col(BAND) + 2**power
        banded_df = banded_df.withColumn(
            BAND,
            F.when(
                F.get(lower_bounds, candidate) <= F.col("_key"), candidate
            ).otherwise(F.col(BAND)),
        )
    return banded_df.drop("_key")


def running_totals(
    banded_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add the exclusive running sum ``<name>_before`` and the group sum ``<name>_total`` for each of ``count_cols``.

    Rows are grouped by ``keys``. ``banded_df`` must have a ``BAND`` column that is non-decreasing along ``order_by``.
    It is read twice but shuffled once: each band gets an offset row holding the totals of the preceding bands, which
    seeds the band's own running sum.
    """
    group_cols = [column(key) for key in keys]
    band_window = Window.partitionBy(*group_cols).orderBy(BAND)
    preceding_window = band_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        banded_df.groupBy(*group_cols, BAND)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            *group_cols,
            BAND,
            F.lit(True).alias("_opening"),
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ],
            *[F.sum(name).over(preceding_window).alias(name) for name in count_cols],
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, BAND)
        .orderBy(F.desc("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        f"{name}_before": F.sum(name).over(running_window) - F.col(name)
        for name in count_cols
    }
    totals = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in count_cols
    }
    return (
        banded_df.withColumn("_opening", F.lit(False))
        .unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(prefix_sums | totals)
        .filter(~F.col("_opening"))
        .select(
            *[column(name) for name in banded_df.columns if name != BAND],
            *prefix_sums,
            *totals,
        )
    )


def with_rank(
    banded_df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's 0-based ``rank`` within its group, sorted by ``order_by``, and the ``group_size``."""
    totals_df = running_totals(
        banded_df.withColumn("_row", F.lit(1)), keys, order_by, ["_row"]
    )
    return totals_df.withColumnsRenamed(
        {"_row_before": "rank", "_row_total": "group_size"}
    ).drop("_row")


def number_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Add a surrogate key ``id_col`` with values 0 to n-1 to a table that has no key.

    The ids depend only on row contents, so the same rows get the same ids regardless of partitioning or row order.
    """
    columns = [column(name) for name in df.columns]
    distinct_df = materialize(df.groupBy(*columns).agg(F.count("*").alias("_copies")))
    stats = distinct_df.agg(
        F.count("*").alias("n_rows"), F.max("_copies").alias("most")
    ).first()
    banded_df = distinct_df.withColumn(
        BAND, uniform_band(uniform("row number", *columns), stats.n_rows)
    )
    expanded_df = repeat_rows(
        running_totals(banded_df, [], columns, ["_copies"]), "_copies", stats.most or 0
    )
    return expanded_df.select(
        (F.col("_copies_before") + F.col("copy_no")).alias(id_col), *columns
    )
