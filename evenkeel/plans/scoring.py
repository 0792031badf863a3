"""Deployment: fit and save the scoring pipeline, then score unlabelled records using only the saved models."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel import census
from evenkeel.functions.draws import DEFAULT_SEED
from evenkeel.functions.vectors import DEFAULT_THRESHOLD, with_feature_width
from evenkeel.operators.classifiers import (
    FINAL_SETTINGS,
    classifier,
    fit_one,
    build_scoring_pipeline,
    prepare_scoring_set,
)
from evenkeel.operators.encode import TableEncoder, TableEncoderModel, drop_null_rows
from evenkeel.operators.impute import ClusterImputer, ClusterImputerModel
from evenkeel.operators.profile import nullify_missing
from evenkeel.operators.smote import as_examples, balance
from evenkeel.plans.features import REFUSED_ROWS, encoded_examples
from evenkeel.plans.training import fit_final_stack
from evenkeel.runtime import computed_once, run_concurrently, materialize
from evenkeel.sources.models import load_stages, save_stages
from evenkeel.sources.tables import write_tables


class IncomeScorer(NamedTuple):
    """Fitted stages that predict the probability of a high income for a census record."""

    encoder: TableEncoderModel
    classifier: PipelineModel
    imputer: ClusterImputerModel | None = None

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save all stages as the current version in ``model_dir``."""
        imputers = [self.imputer] if self.imputer else []
        save_stages(
            spark, [*imputers, self.encoder, *self.classifier.stages], model_dir
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "IncomeScorer":
        """Load the current version from ``model_dir``."""
        stages = load_stages(spark, model_dir)
        imputer = stages.pop(0) if isinstance(stages[0], ClusterImputerModel) else None
        return cls(stages[0], PipelineModel(stages[1:]), imputer)

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted_income``, or the encoder's validation error in ``refusal`` for invalid rows.

        Supports streaming DataFrames. With an imputer, missing values are imputed first and counted in ``n_filled``.
        """
        df = nullify_missing(records, census.CATEGORICAL_FEATURES).withColumn(
            "n_filled", F.lit(0)
        )
        if self.imputer:
            df = computed_once(self.imputer.transform(df))
        # Pass rejected rows through the classifier with placeholder values to avoid a second branch in the query plan.
        encoded = (
            computed_once(df.withColumn("refusal", self.encoder.refusal(df)))
            .withColumn("_form", F.struct(*df.columns))
            .fillna(0, census.NUMERIC_FEATURES)
            .select("_form", "refusal", self.encoder.features().alias("features"))
            .transform(computed_once)
        )
        score = F.when(F.col("refusal").isNull(), F.col("score"))
        return self.classifier.transform(
            prepare_scoring_set(encoded, self.classifier.stages)
        ).select(
            "_form.*",
            "refusal",
            score.alias("score"),
            _predicted_income(score).alias("predicted_income"),
        )


def _predicted_income(score: Column) -> Column:
    return F.when(score > DEFAULT_THRESHOLD, census.HIGH_INCOME).when(
        score.isNotNull(), census.LOW_INCOME
    )


def _fit_encoder(train: DataFrame) -> TableEncoderModel:
    return TableEncoder(
        featureCols=census.FEATURES,
        targetCol=census.TARGET,
        positive=census.HIGH_INCOME,
    ).fit(train)


def fit_stacked_scorer(
    train: DataFrame, key: str, *, recall: float = 1.0, seed: int = DEFAULT_SEED
) -> IncomeScorer:
    """Fit the imputer, encoder and stacked ensemble on rows without nulls. The ensemble uses balanced examples."""

    def fit_models() -> tuple[TableEncoderModel, PipelineModel]:
        encoder = _fit_encoder(train)
        # The ensemble stores these rows as sparse vectors, so a materialized dense copy would be read only once.
        balanced = as_examples(
            balance(encoded_examples(encoder, train, key), seed=seed, recall=recall)
        )
        return (
            encoder,
            fit_final_stack(
                with_feature_width(balanced, encoder.width()), seed=seed
            ).model,
        )

    def fit_imputer() -> ClusterImputerModel:
        return ClusterImputer(featureCols=census.FEATURES, fillAll=True).fit(
            drop_null_rows(train, census.FEATURES)
        )

    models, imputer = run_concurrently(train.sparkSession, [fit_models, fit_imputer])
    return IncomeScorer(*models, imputer)


def fit_logistic_scorer(train: DataFrame, key: str) -> IncomeScorer:
    """Fit the encoder and a logistic model without balancing, so that scores are calibrated probabilities."""
    encoder = _fit_encoder(train)
    model = fit_one(
        classifier("logistic", FINAL_SETTINGS["logistic"]),
        encoded_examples(encoder, train, key),
    )
    return IncomeScorer(encoder, build_scoring_pipeline({"score": model}))


def deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the deduplicated ids and features of each arrival. Redelivered messages are exact duplicates."""
    return arrivals.select("arrival_id", "record_id", *census.FEATURES).distinct()


def score_arrivals(arrivals: DataFrame, model_dir: str, output: str) -> DataFrame:
    """Score each arrival with the scorer saved in ``model_dir``.

    Writes and returns ``predictions``, whose ``status`` is 'scored' or 'refused'. Rejected records are written to
    ``quarantine/rows`` with the reason and the column that failed validation.
    """
    spark = arrivals.sparkSession
    scored = materialize(
        IncomeScorer.load(spark, model_dir).score(deduplicate_arrivals(arrivals))
    )
    is_rejected = F.col("refusal").isNotNull()
    status = F.when(is_rejected, "refused").otherwise("scored").alias("status")
    predictions = scored.select(
        "arrival_id", "record_id", "n_filled", status, "score", "predicted_income"
    )
    rejected = scored.filter(is_rejected).select(
        "arrival_id", "record_id", *census.FEATURES, "refusal.*"
    )
    write_tables(output, {"predictions": predictions, REFUSED_ROWS: rejected})
    return spark.read.schema(predictions.schema).parquet(f"{output}/predictions")
