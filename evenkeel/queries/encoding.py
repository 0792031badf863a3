"""Feature encoding queries for prepared and incoming records, covering the full pipeline and its individual stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel import census
from evenkeel.operators.encode import TableEncoder, TableEncoderModel, drop_null_rows
from evenkeel.operators.vocabulary import (
    Vocabulary,
    novelty_report,
    rank_categories,
    describe_feature_slots,
)
from evenkeel.plans.features import REFUSED_ROWS
from evenkeel.plans.scoring import deduplicate_arrivals
from evenkeel.runtime import new_scratch_path
from evenkeel.sources.tables import (
    read_examples,
    read_prepared,
    read_table,
    write_tables,
)


def _read_complete_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_rows(
        read_table(spark, data_dir, "prepared_train"), census.FEATURES
    )


def _quarantine_invalid_rows(encoder: TableEncoderModel, df: DataFrame) -> DataFrame:
    """Quarantine the rows that the encoder rejects and return the valid rows."""
    write_tables(
        new_scratch_path(df.sparkSession, "encode"), {REFUSED_ROWS: encoder.refused(df)}
    )
    return encoder.accepted(df)


def _fit_vocabulary_and_index_rows(
    spark: SparkSession, data_dir: str
) -> tuple[Vocabulary, DataFrame]:
    """Return a vocabulary fitted on train and the valid indexed rows of both splits. Invalid rows are quarantined."""
    df = read_prepared(spark, data_dir).together()
    vocabulary = Vocabulary.fit(
        _read_complete_train(spark, data_dir),
        [*census.CATEGORICAL_FEATURES, census.TARGET],
    )
    rejection_reason = vocabulary.refusal([*census.NUMERIC_FEATURES, *vocabulary.sizes])
    validated_df = vocabulary.indexed(df, F.col("record_id")).withColumn(
        "refusal", rejection_reason
    )
    rejected_df = validated_df.filter("refusal IS NOT NULL").select(
        *df.columns, "refusal.*"
    )
    write_tables(new_scratch_path(spark, "index"), {REFUSED_ROWS: rejected_df})
    return vocabulary, validated_df.filter("refusal IS NULL")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary of each categorical feature and the target, indexed by descending frequency."""
    return rank_categories(
        _read_complete_train(spark, data_dir),
        [*census.CATEGORICAL_FEATURES, census.TARGET],
    )


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categorical features and target of both splits by their frequency rank in the training set."""
    vocabulary, indexed_df = _fit_vocabulary_and_index_rows(spark, data_dir)
    indexes = F.array(*map(vocabulary.index, census.CATEGORICAL_FEATURES)).alias(
        "category_indexes"
    )
    return indexed_df.select(
        "split",
        "record_id",
        indexes,
        vocabulary.index(census.TARGET).cast("bigint").alias("label"),
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each row's categories as a sparse vector, dropping each column's least frequent category."""
    vocabulary, indexed_df = _fit_vocabulary_and_index_rows(spark, data_dir)
    width = F.lit(vocabulary.first_slots(census.CATEGORICAL_FEATURES)[-1]).alias(
        "width"
    )
    return indexed_df.select(
        "split",
        "record_id",
        width,
        vocabulary.hot_slots(census.CATEGORICAL_FEATURES).alias("hot_slots"),
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the numeric features of both splits using the training ranges. Return no rows if train is empty."""
    splits = read_prepared(spark, data_dir)
    encoder = TableEncoder(featureCols=census.NUMERIC_FEATURES).fit(
        drop_null_rows(splits.train, census.FEATURES)
    )
    numeric_df = drop_null_rows(splits.together(), census.FEATURES).select(
        "split", "record_id", *census.NUMERIC_FEATURES
    )
    return drop_null_rows(
        numeric_df.withColumns(encoder.scaled()), census.NUMERIC_FEATURES
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both splits as labelled feature vectors, using an encoder fitted on the training set."""
    splits = read_prepared(spark, data_dir)
    encoder = TableEncoder(featureCols=census.FEATURES, targetCol=census.TARGET).fit(
        splits.train
    )
    valid_df = _quarantine_invalid_rows(encoder, splits.together())
    return valid_df.select(
        "split",
        "record_id",
        encoder.features().alias("features"),
        encoder.label().alias("label"),
    )


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feature vector slot to its source column and its category or scaling range."""
    layout_df = describe_feature_slots(
        _read_complete_train(spark, data_dir), census.FEATURES
    )
    return layout_df.withColumns(
        {bound: F.col(bound).cast("int") for bound in ("train_min", "train_max")}
    )


def encoder_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feature, the test values that an encoder fitted on train would reject or scale outside [0, 1]."""
    test_df = read_table(spark, data_dir, "prepared_test")
    return novelty_report(
        _read_complete_train(spark, data_dir), test_df, census.FEATURES
    )


def encode_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming records with a saved encoder that one-hot encodes unseen categories as all zeros."""
    model_path = new_scratch_path(spark, "encoder")
    train_df = read_table(spark, data_dir, "prepared_train")
    TableEncoder(featureCols=census.FEATURES, keepUnknown=True).fit(train_df).save(
        model_path
    )
    encoder = TableEncoderModel.load(model_path)
    valid_df = _quarantine_invalid_rows(
        encoder, deduplicate_arrivals(read_table(spark, data_dir, "census_arrivals"))
    )
    n_unknown = len(census.CATEGORICAL_FEATURES) - F.size(encoder.hot_slots())
    return valid_df.select(
        "arrival_id", encoder.features().alias("features"), n_unknown.alias("n_unknown")
    )


def densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the sparse training vectors to dense arrays with integer labels, for class balancing and export."""
    return read_examples(spark, data_dir)
