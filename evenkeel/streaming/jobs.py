"""Structured Streaming jobs. Each stores its checkpoint and results under one ``output`` directory.

``start`` takes a stream from ``feeds.read_parquet_stream`` and an optional trigger interval; ``read`` returns the
current results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenkeel import census
from evenkeel.functions.missing import is_missing
from evenkeel.operators.encode import NULL_VALUE, UNSEEN_CATEGORY
from evenkeel.operators.impute import learn_fills
from evenkeel.operators.metrics import confusion_metrics
from evenkeel.operators.profile import nullify_missing
from evenkeel.operators.prototypes import KPrototypesModel
from evenkeel.plans.preprocessing import check_census_lines
from evenkeel.plans.scoring import IncomeScorer, fit_logistic_scorer
from evenkeel.sources.deliveries import KEPT, QUARANTINED, bad_lines, by_outcome
from evenkeel.sources.models import has_stages, load_stages, save_stages
from evenkeel.sources.tables import filter_labelled_scores
from evenkeel.streaming import feeds
from evenkeel.streaming.upserts import UpsertTable


def _latest_arrivals_table(output_dir: str) -> UpsertTable:
    """Return an upsert table with the latest record per person.

    Records are ordered by event time, so a late or redelivered record never overwrites a newer one.
    """
    return UpsertTable(
        f"{output_dir}/table", ["record_id"], newest_by=["recorded_at", "arrival_id"]
    )


@dataclass(frozen=True)
class CensusIngest:
    """Parses, validates and cleans incoming lines.

    Valid and quarantined lines are written to two partitions of one file sink, so each line is parsed once and both
    outputs of a micro-batch are committed atomically.
    """

    output: str

    def start(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Append valid lines to the table and quarantine invalid ones with their raw text and rejection reason."""
        routed_df = by_outcome(
            check_census_lines(lines_df),
            [F.to_date("received_at").alias("received_day"), *census.COLUMNS],
        )
        writer = (
            routed_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", f"{self.output}/table")
        )
        return feeds.start(writer, self.output, trigger_interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the labelled census table: ``line_id``, ``received_day`` and the census columns."""
        return self._lines(spark, KEPT).select(
            "line_id", "received_day", *census.COLUMNS
        )

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        """Return the quarantined lines."""
        return bad_lines(self._lines(spark, QUARANTINED))

    def _lines(self, spark: SparkSession, outcome: str) -> DataFrame:
        lineage_schema = "line_id bigint, file_name string, line_no int, line_text string, received_day date"
        schema = f"{lineage_schema}, {census.SCHEMA}, reason string, outcome string"
        return (
            spark.read.schema(schema)
            .parquet(f"{self.output}/table")
            .filter(F.col("outcome") == outcome)
        )


@dataclass(frozen=True)
class DailyMissingCounts:
    """Counts missing values per feature and event date."""

    output: str

    def start(
        self, arrivals_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Deduplicate arrivals and add the new ones in each micro-batch to the daily counts.

        Duplicates can arrive arbitrarily late, so seen ids are retained indefinitely in on-disk state, without their
        full rows. Deduplication uses an aggregation because, unlike ``dropDuplicates``, it combines large numbers of
        duplicates map-side before the shuffle.
        """
        schema = arrivals_df.schema
        missing_bitmask = sum(
            is_missing(schema[name]).cast("int") * 2**i
            for i, name in enumerate(census.FEATURES)
        )
        record_day = F.to_date(F.coalesce("recorded_at", "sent_at")).alias("record_day")
        # current_timestamp() is constant within a micro-batch, and a replayed batch reuses its original timestamp.
        only_in_this_batch = F.min("batch_time") == F.max("batch_time")
        deduplicated_df = (
            arrivals_df.withColumn("batch_time", F.current_timestamp())
            .groupBy("arrival_id", record_day, missing_bitmask.alias("gap_bits"))
            .agg(only_in_this_batch.alias("is_new"))
        )
        writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(
            self._add
        )
        return feeds.start_with_disk_state(
            arrivals_df.sparkSession, writer, self.output, trigger_interval
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the counts, one row per day and feature."""
        return self._table().read(
            spark,
            "record_day date, column_name string, n_rows bigint, n_missing bigint",
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert updated totals for the days affected by this batch. The table skips already committed batches."""
        feature_exprs = [
            f"'{name}' AS column_name, count(*) AS n_rows, sum(bit_get(gap_bits, {i})) AS n_missing, true AS is_new"
            for i, name in enumerate(census.FEATURES)
        ]
        counts = F.array(
            *[F.expr(f"struct({fields})") for fields in feature_exprs]
        ).alias("counts")
        increments_df = (
            batch_df.filter("is_new")
            .groupBy("record_day")
            .agg(counts)
            .select("record_day", F.inline("counts"))
        )
        totals_df = (
            increments_df.unionByName(
                self.read(batch_df.sparkSession), allowMissingColumns=True
            )
            .groupBy(*self._table().keys)
            .agg(
                *[F.sum(name).alias(name) for name in ("n_rows", "n_missing")],
                F.bool_or("is_new").alias("changed"),
            )
        )
        self._table().upsert(totals_df.filter("changed").drop("changed"), batch_id)

    def _table(self) -> UpsertTable:
        return UpsertTable(f"{self.output}/table", ["record_day", "column_name"])


@dataclass(frozen=True)
class DailyModelMetrics:
    """Maintains each model's confusion matrix, accuracy and weighted F1 per day and split."""

    output: str

    def start(
        self, score_log_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Update metrics for the days affected by each batch. The state is four counts per day, model and split."""
        scores_df = filter_labelled_scores(score_log_df).withColumn(
            "score_day", F.to_date("scored_at")
        )
        metrics_df = confusion_metrics(scores_df, self._table().keys)
        writer = metrics_df.writeStream.outputMode("update").foreachBatch(
            self._table().upsert
        )
        return feeds.start(writer, self.output, trigger_interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the metrics, one row per day, model and split."""
        counts_schema = "n_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint"
        schema = f"score_day date, model_name string, split string, {counts_schema}, accuracy double, weighted_f1 double"
        return self._table().read(spark, schema)

    def _table(self) -> UpsertTable:
        return UpsertTable(f"{self.output}/table", ["score_day", "model_name", "split"])


@dataclass(frozen=True)
class ImputedArrivals:
    """Maintains each person's latest record, with missing values imputed from fixed cluster modes."""

    output: str

    def prepare(self, records_df: DataFrame, cluster_model: KPrototypesModel) -> None:
        """Fit and save the imputer unless one is already saved, so a restarted job imputes the same values."""
        if not has_stages(records_df.sparkSession, f"{self.output}/models"):
            imputer = learn_fills(
                nullify_missing(records_df, census.CATEGORICAL_FEATURES),
                cluster_model,
                census.FEATURES,
            )
            save_stages(records_df.sparkSession, [imputer], f"{self.output}/models")

    def start(
        self, arrivals_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Apply the saved imputer to incoming records and upsert them by ``record_id``."""
        [imputer] = load_stages(arrivals_df.sparkSession, f"{self.output}/models")
        imputed_df = imputer.transform(
            nullify_missing(arrivals_df, census.CATEGORICAL_FEATURES)
        )
        output_df = imputed_df.withColumnRenamed("cluster_id", "prototype_id")
        return feeds.start(
            output_df.writeStream.foreachBatch(
                _latest_arrivals_table(self.output).upsert
            ),
            self.output,
            trigger_interval,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest imputed record for each person."""
        schema = f"record_id bigint, arrival_id bigint, prototype_id bigint, {census.FEATURE_SCHEMA}"
        return _latest_arrivals_table(self.output).read(spark, schema)


@dataclass(frozen=True)
class ScoredArrivals:
    """Maintains the prediction for each person's latest record."""

    output: str

    def prepare(self, train_df: DataFrame, key: str) -> None:
        """Fit and save the encoder and model unless already saved, so a restarted job produces the same scores."""
        if not has_stages(train_df.sparkSession, f"{self.output}/models"):
            fit_logistic_scorer(train_df, key).save(
                train_df.sparkSession, f"{self.output}/models"
            )

    def start(
        self, arrivals_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Score incoming records and upsert them by ``record_id``. ``status`` is 'scored', 'incomplete' or 'unseen'."""
        status = F.expr(
            f"CASE refusal.reason WHEN '{NULL_VALUE}' THEN 'incomplete' WHEN '{UNSEEN_CATEGORY}' THEN 'unseen' "
            "ELSE 'scored' END AS status"
        )
        scored_df = IncomeScorer.load(
            arrivals_df.sparkSession, f"{self.output}/models"
        ).score(arrivals_df)
        output_df = scored_df.select(
            "record_id",
            "arrival_id",
            "recorded_at",
            status,
            "score",
            "predicted_income",
        )
        return feeds.start(
            output_df.writeStream.foreachBatch(
                _latest_arrivals_table(self.output).upsert
            ),
            self.output,
            trigger_interval,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the prediction for each person's latest record."""
        schema = "record_id bigint, arrival_id bigint, status string, score double, predicted_income string"
        return _latest_arrivals_table(self.output).read(spark, schema)
