from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from evenkeel.operators import skew
from evenkeel.operators.ordering import (
    BAND,
    number_rows,
    running_totals,
    with_range_bands,
)
from evenkeel.runtime import materialize
from tests.helpers import assert_same_rows, get_physical_plan, session_settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (1/3 key 0, 1/6 null keys) and a lookup table missing some of the other keys."""
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 500 END AS key"
    )
    lookup_df = (
        df.filter("key < 400")
        .select("key")
        .distinct()
        .withColumn("payload", F.col("key") * 2)
    )
    return df, lookup_df


def test_left_join_broadcasts_small_lookup_table(skewed):
    df, lookup_df = skewed
    joined = skew.skew_aware_left_join(df, lookup_df, ["key"], row_key=F.col("id"))
    assert "BroadcastHashJoin" in get_physical_plan(
        joined
    ) and "SortMergeJoin" not in get_physical_plan(joined)
    assert_same_rows(joined.collect(), df.join(lookup_df, "key", "left").collect())


def test_left_join_salts_hot_and_null_keys_for_large_lookup_table(
    skewed, many_bands, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    df, lookup_df = skewed
    joined = skew.skew_aware_left_join(df, lookup_df, ["key"], row_key=F.col("id"))
    assert "SortMergeJoin" in get_physical_plan(joined)
    assert_same_rows(joined.collect(), df.join(lookup_df, "key", "left").collect())
    partition_counts = Counter(
        pid for pid, _ in joined.select(F.spark_partition_id(), "payload").collect()
    )
    assert max(partition_counts.values()) < 6000 / 8 * 1.3


def test_salted_inner_join_distributes_hot_keys_and_preserves_all_matches(
    skewed, many_bands
):
    df, lookup_df = skewed
    lookup_df = lookup_df.withColumn("match", F.explode(F.lit([1, 2])))
    joined = skew.salted_join(
        df,
        lookup_df,
        skew.hot_keys_from_counts(df.groupBy("key").count()),
        F.col("id"),
        "inner",
    )
    assert_same_rows(joined.collect(), df.join(lookup_df, "key").collect())
    partition_counts = Counter(
        pid
        for pid, key in joined.select(F.spark_partition_id(), "key").collect()
        if key == 0
    )
    assert max(partition_counts.values()) < partition_counts.total() / 8 * 1.3


def test_salt_bucket_count_scales_with_shuffle_partitions(spark):
    counts_df = spark.range(3).selectExpr("id AS key", "IF(id = 0, 999999998, 1) AS n")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200000"}):
        assert skew.hot_keys_from_counts(counts_df).collect() == [(0, 200_000)]
    assert skew.hot_keys_from_counts(counts_df).collect() == [
        (0, skew.MAX_SALT_BUCKETS)
    ]
    assert skew.hot_keys_from_counts(counts_df.limit(0)).isEmpty()


@pytest.mark.parametrize("few_copies", [7, 1000])
def test_repeat_rows_numbers_copies_consecutively(spark, monkeypatch, few_copies):
    monkeypatch.setattr(skew, "FEW_COPIES", few_copies)
    repeat_counts = [0, 1, 7, 8, 50]
    repeated = skew.repeat_rows(
        spark.createDataFrame([(n,) for n in repeat_counts], "n bigint"), "n", most=50
    )
    assert_same_rows(
        repeated.collect(),
        [(n, copy_no) for n in repeat_counts for copy_no in range(n)],
    )


def test_running_totals_match_window_function(spark, many_bands):
    df = spark.range(3000).selectExpr(
        "nullif(least(id % 10, 2), 1) AS key", "-id AS place", "id % 7 AS n"
    )
    banded = materialize(with_range_bands(df, ["key"], [F.col("place")]))
    assert banded.filter("key = 2").select(BAND).distinct().count() > 4
    window = Window.partitionBy("key")
    expected = df.select(
        "*",
        F.sum("n").over(window.orderBy("place")) - F.col("n"),
        F.sum("n").over(window),
    )
    assert_same_rows(
        running_totals(banded, ["key"], [F.col("place")], ["n"]).collect(),
        expected.collect(),
    )


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr(
        "IF(id % 3 = 0, NULL, id % 200) AS `a.b`", "string(id % 2) AS text"
    )
    numbered = sorted(number_rows(df, "row_id").collect())
    assert [row.row_id for row in numbered] == list(range(500))
    assert_same_rows([row[1:] for row in numbered], df.collect())
    assert sorted(number_rows(df.repartition(7), "row_id").collect()) == numbered
    assert number_rows(df.limit(0), "row_id").count() == 0
