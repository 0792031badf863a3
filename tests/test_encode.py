import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array

from evenkeel import census
from evenkeel.operators import vocabulary
from evenkeel.operators.encode import TableEncoder
from evenkeel.operators.vocabulary import rank_categories
from evenkeel.queries import encoding
from evenkeel.sources.tables import read_table
from tests.helpers import assert_same_rows, read_pandas

SCHEMA = "x string, k int, v int, y string"


@pytest.fixture
def train(spark):
    rows = [
        ("b", 5, 1, "no"),
        ("a", 5, 2, "yes"),
        ("c", 5, 3, "yes"),
        ("c", 5, 5, "yes"),
        ("z", None, 99, "no"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def fit(train_df, **params):
    return TableEncoder(featureCols=["x", "k", "v"], targetCol="y", **params).fit(
        train_df
    )


def test_feature_vectors_match_hand_computed_values(spark, train):
    df = spark.createDataFrame(
        [("c", 7, 9, "yes"), ("a", 5, 1, "no"), ("b", 5, -1, "no")], SCHEMA
    )
    encoded = [
        (list(row.features), row.label) for row in fit(train).transform(df).collect()
    ]
    assert encoded == [([0.5, 2, 1, 0], 0), ([0.5, 0, 0, 1], 1), ([0.5, -0.5, 0, 0], 1)]


def test_positive_class_is_configurable(train):
    labels_df = train.select("y", fit(train, positive="yes").label()).distinct()
    assert sorted(labels_df.collect()) == [("no", 0), ("yes", 1)]
    with pytest.raises(ValueError, match="'maybe'"):
        fit(train, positive="maybe")


def test_rejected_rows_include_reason_and_column(spark, train):
    rows = [
        ("a", 1, 1, "no"),
        ("z", 2, 1, "no"),
        ("z", 3, None, "no"),
        (None, 4, 1, "no"),
        ("a", 5, 1, "maybe"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    encoder = fit(train)
    assert encoder.accepted(df).collect() == rows[:1]
    assert encoder.refused(df).select("k", "reason", "column_name").collect() == [
        (2, "unseen_category", "x"),
        (3, "null_value", "v"),
        (4, "null_value", "x"),
        (5, "unseen_category", "y"),
    ]
    assert encoder.accepted(df.drop("y")).count() == 2
    with pytest.raises(PySparkException, match="unseen_category"):
        encoder.transform(df.where("k = 2")).collect()


def test_keep_unknown_encodes_unseen_and_null_categories_as_zeros(spark, train):
    df = spark.createDataFrame(
        [("b", 5, 1), ("z", 5, 1), (None, 5, 1)], "x string, k int, v int"
    )
    one_hot_vectors = [
        list(row.features)[2:]
        for row in fit(train, keepUnknown=True).transform(df).collect()
    ]
    assert one_hot_vectors == [[0, 0, 1], [0, 0, 0], [0, 0, 0]]


def test_constant_categorical_column_produces_no_features(spark):
    df = spark.createDataFrame(
        [("same", "p"), ("same", "q")], "constant string, other string"
    )
    encoder = TableEncoder(featureCols=df.columns).fit(df)
    assert df.select(encoder.features(), encoder.hot_slots()).collect() == [
        ([1.0], [0]),
        ([0.0], []),
    ]


def test_fit_raises_when_max_categories_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 10 slots"):
        TableEncoder(featureCols=["id"], maxCategories=10).fit(
            spark.range(11).selectExpr("string(id) AS id")
        )


def test_large_vocabulary_is_ranked_across_range_partitions(spark, many_bands):
    df = spark.range(4000).selectExpr(
        "string(id * id % 1009) AS word", "string(id % 2) AS parity"
    )
    ranked_rows = (
        rank_categories(df, df.columns).where("column_name = 'word'").collect()
    )
    sorted_rows = sorted(ranked_rows, key=lambda row: (-row.n_rows, row.category))
    assert [row.category_index for row in sorted_rows] == list(range(505))


def test_feature_vectors_match_mllib_pipeline(spark, tiny_dir):
    df = read_table(spark, tiny_dir, "prepared_train").dropna()
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in census.CATEGORICAL_FEATURES]
        for suffix in ("index", "block")
    )
    stages = [
        VectorAssembler(inputCols=census.NUMERIC_FEATURES, outputCol="numbers"),
        MinMaxScaler(inputCol="numbers", outputCol="scaled"),
        StringIndexer(
            inputCols=[*census.CATEGORICAL_FEATURES, "income"],
            outputCols=[*index_cols, "label"],
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=["scaled", *one_hot_cols], outputCol="features"),
    ]
    results = []
    for estimator in (
        TableEncoder(featureCols=census.FEATURES, targetCol="income"),
        Pipeline(stages=stages),
    ):
        encoded_df = estimator.fit(df).transform(df)
        results.append(
            encoded_df.select(
                "record_id", vector_to_array("features"), encoded_df.label.cast("int")
            ).collect()
        )
    assert_same_rows(*results)


@pytest.mark.slow
def test_indexing_supports_high_cardinality_columns(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vocabulary, "BROADCAST_BYTES", 2**20)
    column_exprs = {name: "int(id % 50)" for name in census.NUMERIC_FEATURES} | {
        name: "string(id % 3)" for name in census.CATEGORICAL_FEATURES
    }
    column_exprs |= {
        "occupation": "IF(id % 3 = 0, 'common', string(id))",
        "income": "IF(id % 5 = 0, '>50K', '<=50K')",
    }
    for table_name, ids_df in {
        "prepared_train": spark.range(160_000),
        "prepared_test": spark.range(159_000, 161_000),
    }.items():
        df = ids_df.selectExpr(
            "id AS record_id",
            *[f"{column_exprs[name]} AS {name}" for name in census.COLUMNS],
        )
        df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    input_dir = str(tmp_path)
    train_pdf = read_pandas(tmp_path, "prepared_train")
    test_pdf = read_pandas(tmp_path, "prepared_test")
    category_counts = [
        train_pdf[name].value_counts().sort_index()
        for name in census.CATEGORICAL_FEATURES
    ]
    sorted_counts = [
        counts.sort_values(ascending=False, kind="stable") for counts in category_counts
    ]
    valid_pdf = pd.concat(
        [test_pdf[test_pdf.occupation.isin(train_pdf.occupation)], train_pdf]
    )
    expected_indexes = np.column_stack(
        [
            counts.index.get_indexer(valid_pdf[counts.index.name])
            for counts in sorted_counts
        ]
    )
    widths = np.array([len(counts) - 1 for counts in sorted_counts])
    assert widths.sum() > 100_000

    indexed_pdf = (
        encoding.string_index(spark, input_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["split", "record_id"])
    )
    assert np.array_equal(np.stack(indexed_pdf.category_indexes), expected_indexes)
    assert list(indexed_pdf.label) == list(valid_pdf.income == ">50K")
    one_hot_pdf = (
        encoding.one_hot(spark, input_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["split", "record_id"])
    )
    assert np.array_equal(
        np.concatenate(list(one_hot_pdf.hot_slots)),
        (expected_indexes + widths.cumsum() - widths)[expected_indexes < widths],
    )
    assert set(one_hot_pdf.width) == {widths.sum()}
    layout = (
        encoding.feature_layout(spark, input_dir).toArrow().sort_by("slot").to_pydict()
    )
    assert layout["slot"] == list(range(6 + widths.sum()))
    assert layout["category"][6:] == [
        category for counts in sorted_counts for category in counts.index[:-1]
    ]
    unseen_counts = (
        encoding.encoder_input_check(spark, input_dir)
        .where("n_novel_rows > 0")
        .collect()
    )
    assert unseen_counts == [
        ("occupation", 0, *[len(train_pdf) + len(test_pdf) - len(valid_pdf)] * 2)
    ]
