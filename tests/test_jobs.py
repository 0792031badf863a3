import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from evenkeel.operators.split import random_split
from evenkeel.plans.any_table import classify_table, train_on_tables
from evenkeel.sources.tables import read_table
from tests.helpers import (
    assert_consistent_metrics,
    reference_auc,
)


def assert_valid_model_report(report, model_col):
    """Assert that row counts match across models, the training set is balanced and AUCs meet minimum thresholds."""
    assert_consistent_metrics(report)
    train, test = (report[report.split == split] for split in ("train", "test"))
    assert (
        train.n_rows == 2 * (train.tp + train.fn)
    ).all() and train.n_rows.nunique() == test.n_rows.nunique() == 1
    assert train.auc.min() >= 0.8
    assert (
        test.auc >= np.where(test[model_col].isin(["logistic", "forest"]), 0.78, 0.6)
    ).all()


def stop(*args, **kwargs):
    raise KeyboardInterrupt


@pytest.fixture
def parcels(spark):
    """Return a synthetic table with a string key, edge-case column names, and null, NaN and sentinel values."""
    return spark.range(900).selectExpr(
        "concat('parcel-', id) AS `parcel.id`",
        "CASE id % 50 WHEN 0 THEN double('NaN') WHEN 1 THEN NULL ELSE id * 37 % 100 END AS `weight (kg)`",
        "CAST(id * 11 % 17 AS decimal(5, 1)) AS features",
        "id % 2 = 0 AS split",
        "CASE WHEN id % 18 = 0 THEN 'n/a' WHEN id % 40 = 3 THEN string(id) ELSE string(id % 3) END AS label",
        "CASE WHEN id = 5 THEN NULL WHEN id * 37 % 100 > 75 THEN 'late' ELSE 'on time' END AS outcome",
    )


def test_classify_table_supports_arbitrary_schema(parcels):
    scored_pdf = classify_table(
        parcels, "parcel.id", "outcome", sentinel="n/a"
    ).toPandas()
    assert list(scored_pdf.columns) == ["parcel.id", "outcome", "split", "score"]
    scored_pdf = scored_pdf.merge(
        parcels.toPandas()[["parcel.id", "label"]], validate="one_to_one"
    )
    known_categories = {"n/a", *scored_pdf.label[scored_pdf.split == "train"]}
    assert (
        len(scored_pdf) == 900
        and list(scored_pdf.score.notna())
        == list(scored_pdf.label.isin(known_categories))
        and scored_pdf.score.isna().any()
    )
    for _, split_pdf in scored_pdf.dropna().groupby("split"):
        assert reference_auc(split_pdf.outcome == "late", split_pdf.score) >= 0.95


def test_classify_table_rejects_unsupported_type_and_non_binary_target(parcels):
    with pytest.raises(TypeError, match="'sent' has type date"):
        classify_table(
            parcels.withColumn("sent", F.current_date()), "parcel.id", "outcome"
        )
    with pytest.raises(ValueError, match="'label' must have two classes"):
        classify_table(parcels, "parcel.id", "label")
