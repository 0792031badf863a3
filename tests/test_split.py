import math

import numpy as np
import pytest

from evenkeel import census
from evenkeel.operators import skew, split
from evenkeel.queries import splitting
from tests.helpers import assert_same_rows, read_pandas


def assert_split_fraction(mask, share):
    assert abs(np.sum(mask) - share * len(mask)) <= 2 * math.sqrt(len(mask)) + 1


def assert_uniform_split_fraction(pdf, key, mask, share):
    """Assert that the fraction of rows selected by `mask` is close to `share`, overall and in each decile of `key`."""
    sorted_mask = mask[pdf.sort_values(key).index].to_numpy()
    for segment in [sorted_mask, *np.array_split(sorted_mask, 10)]:
        assert_split_fraction(segment, share)


def test_random_split_preserves_all_rows_and_is_uniform(spark, data_dir):
    pdf = splitting.random_split(spark, data_dir).toPandas()
    assert sorted(pdf.record_id) == sorted(
        read_pandas(data_dir, "census_records").record_id
    )
    assert set(pdf.split) == {"train", "test"}
    assert_uniform_split_fraction(pdf, "record_id", pdf.split == "train", 0.8)


def test_stratified_split_filters_to_known_classes_and_splits_each(spark, data_dir):
    pdf = splitting.stratified_split(spark, data_dir).toPandas()
    records = read_pandas(data_dir, "census_records")
    assert sorted(pdf.record_id) == sorted(
        records.record_id[records.income.isin(census.CLASSES)]
    )
    for _, stratum in pdf.groupby("income"):
        assert_uniform_split_fraction(
            stratum, "record_id", stratum.split == "train", 0.8
        )


def test_exact_split_matches_train_fraction_per_class(spark, data_dir):
    pdf = splitting.stratified_split_exact(spark, data_dir).toPandas()
    assert sorted(pdf.record_id) == sorted(
        read_pandas(data_dir, "census_records").record_id
    )
    assert pdf.income.isna().any()
    for _, stratum in pdf.groupby("income", dropna=False):
        assert (stratum.split == "train").sum() == round(0.8 * len(stratum))
        assert_uniform_split_fraction(
            stratum, "record_id", stratum.split == "train", 0.8
        )


@pytest.mark.parametrize(
    "share, broadcast_bytes", [(0.8, 0), (0.0, 2**20), (1.0, 2**20), (0.3, 2**20)]
)
def test_exact_split_handles_many_small_classes(
    spark, monkeypatch, share, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(900).selectExpr(
        "string(id) AS `the.key`", "IF(id < 600, int(sqrt(id * 2)), NULL) AS target"
    )
    pdf = split.exact_stratified_split(df, "the.key", "target", share).toPandas()
    assert len(pdf) == 900
    for _, stratum in pdf.groupby("target", dropna=False):
        assert (stratum.split == "train").sum() == math.floor(
            share * len(stratum) + 0.5
        )


def test_folds_are_balanced(spark, data_dir):
    pdf = splitting.fold_assignment(spark, data_dir).toPandas()
    for fold in range(5):
        assert_uniform_split_fraction(pdf, "example_id", pdf.fold == fold, 0.2)
        assert_split_fraction(pdf.fold[pdf.label == 1] == fold, 0.2)


def test_folds_are_independent_of_the_split(spark):
    pdf = (
        split.with_folds(split.random_split(spark.range(5000), "id"), "id")
        .where("split = 'test'")
        .toPandas()
    )
    for fold in range(5):
        assert_split_fraction(pdf.fold == fold, 0.2)


@pytest.mark.parametrize(
    "deal",
    [
        lambda df, seed: split.random_split(df, "id", seed=seed),
        lambda df, seed: split.exact_stratified_split(df, "id", "target", seed=seed),
        lambda df, seed: split.with_folds(df, "id", seed=seed),
    ],
    ids=["random", "exact", "folds"],
)
def test_assignment_depends_on_seed_not_partitioning(spark, deal):
    df = spark.range(500, numPartitions=1).selectExpr("id", "id % 3 AS target")
    rows = sorted(deal(df, 42).collect())
    assert sorted(deal(df.repartition(7), 42).collect()) == rows
    assert sorted(deal(df, 43).collect()) != rows


def test_missing_summary_matches_the_split(spark, damaged_dir, empty_dir):
    pdf = splitting.stratified_split(spark, damaged_dir).toPandas()
    expected = [
        (
            *group_key,
            feature,
            len(group),
            int((group[feature].isna() | (group[feature] == "?")).sum()),
        )
        for group_key, group in pdf.groupby(["split", "income"])
        for feature in census.FEATURES
    ]
    assert_same_rows(
        splitting.split_missing_summary(spark, damaged_dir).collect(), expected
    )
    assert [
        row[3:] for row in splitting.split_missing_summary(spark, empty_dir).collect()
    ] == [(0, 0)] * 56


def test_invalid_arguments_are_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split.random_split(spark.range(1), "id", 80)
    with pytest.raises(ValueError, match="two folds"):
        split.with_folds(spark.range(1), "id", 1)
