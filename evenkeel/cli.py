"""Run a census job on Spark. Each job writes its results to fixed paths under its output directory."""

import argparse
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from evenkeel import census
from evenkeel.functions.draws import DEFAULT_SEED
from evenkeel.functions.missing import SENTINEL
from evenkeel.operators.kprototypes import CLUSTERS
from evenkeel.operators.prototypes import KPrototypesModel
from evenkeel.operators.split import FOLDS, TRAIN_SHARE, Splits
from evenkeel.operators.tuning import GRIDS, grid_table
from evenkeel.plans import (
    any_table,
    end_to_end,
    features,
    preprocessing,
    scoring,
    selection,
    training,
)
from evenkeel.runtime import build_session
from evenkeel.sources import deliveries
from evenkeel.sources.tables import write_tables
from evenkeel.streaming import feeds, jobs

Options = argparse.Namespace

OPTIONS = {
    "deliveries": {"help": "delivered CSV files: a file, folder or pattern"},
    "line-table": {
        "action": "store_true",
        "help": "the deliveries are a Parquet table with one row per line",
    },
    "prepared": {
        "required": True,
        "help": "folder with the prepared 'train' and 'test' CSV outputs",
    },
    "single-line": {
        "action": "store_true",
        "help": "no cell holds a line break, so many tasks can read one file",
    },
    "train": {"required": True, "help": "Parquet table of labelled rows to fit on"},
    "test": {
        "required": True,
        "help": "table of labelled rows to measure on, with the same columns",
    },
    "records": {
        "required": True,
        "help": "Parquet table of the census rows to learn fill values from",
    },
    "prototypes": {
        "required": True,
        "help": "Parquet table of cluster centres, with prototype_id and gamma",
    },
    "arrivals": {"required": True, "help": "Parquet table of unlabelled forms"},
    "feed": {"required": True, "help": "folder in which Parquet files arrive"},
    "table": {"required": True, "help": "Parquet table of any schema"},
    "csv": {
        "action": "store_true",
        "help": "the table is CSV with a header, whose types are to be inferred",
    },
    "multi-line": {
        "action": "store_true",
        "help": "quoted CSV cells may hold line breaks; one task reads each file",
    },
    "names": {"nargs": "+", "help": "new names for all CSV columns, by position"},
    "models": {"required": True, "help": "folder of the saved scorer"},
    "output": {"required": True, "help": "folder for the results"},
    "grid": {
        "help": "Parquet table of candidate settings; by default the built-in grids"
    },
    "key": {"default": "record_id", "help": "column of unique row ids"},
    "target": {"required": True, "help": "column with the two classes"},
    "positive": {"help": "class whose probability is wanted; by default the rarer one"},
    "sentinel": {"default": SENTINEL, "help": "text that stands for a missing value"},
    "stage": {
        "choices": ["preprocess", "train", "both"],
        "default": "both",
        "help": "which stages to run",
    },
    "fresh": {
        "action": "store_true",
        "help": "preprocess again even if files from the same input exist",
    },
    "keep-models": {
        "action": "store_true",
        "help": "also save the fitted encoder and stack",
    },
    "train-share": {
        "type": float,
        "default": TRAIN_SHARE,
        "help": "share of each class that goes to train",
    },
    "clusters": {
        "type": int,
        "default": CLUSTERS,
        "help": "number of clusters to impute from",
    },
    "impute-from-train": {
        "action": "store_true",
        "help": "fill test from train's clusters instead of its own",
    },
    "folds": {
        "type": int,
        "default": FOLDS,
        "help": "number of cross-validation folds",
    },
    "recall": {
        "type": float,
        "default": 1.0,
        "help": "below 1, oversample from approximate neighbours",
    },
    "seed": {"type": int, "default": DEFAULT_SEED, "help": "seed of all random draws"},
    "interval": {
        "help": "keep running, with a batch this often ('1 minute'); by default stop once caught up"
    },
    "files-per-batch": {"type": int, "help": "most input files in one batch"},
}


def _lines(spark: SparkSession, options: Options) -> DataFrame:
    if not options.deliveries:
        raise SystemExit("This job needs --deliveries.")
    if options.line_table:
        return spark.read.parquet(options.deliveries)
    return deliveries.read_delivery_files(spark, options.deliveries)


def _read_input_stream(spark: SparkSession, options: Options, schema: str) -> DataFrame:
    return feeds.read_parquet_stream(
        spark, options.feed, schema, options.files_per_batch
    )


def _read_input_table(spark: SparkSession, options: Options, path: str) -> DataFrame:
    if options.csv:
        return deliveries.read_csv(
            spark, path, options.names, multi_line=options.multi_line
        )
    return spark.read.parquet(path)


def _select_options(options: Options, *names: str) -> dict[str, Any]:
    return {name: getattr(options, name) for name in names}


def _show_report(report_df: DataFrame) -> None:
    report_df.orderBy(*report_df.columns[:3]).show()


def check(spark: SparkSession, options: Options) -> None:
    """Reconcile line counts and infer column types for each input file."""
    lines_df = _lines(spark, options)
    report_builders = {
        "reports/files": preprocessing.file_accounts,
        "reports/file_types": preprocessing.file_types,
    }
    write_tables(
        options.output,
        {
            name: build_report(lines_df)
            for name, build_report in report_builders.items()
        },
    )


def ingest(spark: SparkSession, options: Options) -> None:
    """Load raw input files into a single typed table and quarantine invalid lines."""
    preprocessing.ingest(_lines(spark, options), options.output)


def preprocess(spark: SparkSession, options: Options) -> None:
    """Preprocess raw input into imputed train and test files."""
    params = _select_options(
        options, "train_share", "clusters", "impute_from_train", "seed"
    )
    preprocessing.preprocess(_lines(spark, options), options.output, **params)


def export(spark: SparkSession, options: Options) -> None:
    """Encode the preprocessed splits, balance the training set and export both as model-ready CSV."""
    splits = training.load_prepared(
        spark, options.prepared, multi_line=not options.single_line
    )
    column_roles = training.ROW_ID, census.FEATURES, census.TARGET
    feature_set = features.build_features(
        splits, *column_roles, options.output, recall=options.recall, seed=options.seed
    )
    features.export_features(feature_set.examples(), options.output)


def train(spark: SparkSession, options: Options) -> None:
    """Train three classifiers and a stacking ensemble on preprocessed files, and report evaluation metrics."""
    params = _select_options(options, "keep_models", "recall", "seed")
    _show_report(
        training.train(
            spark,
            options.prepared,
            options.output,
            multi_line=not options.single_line,
            **params,
        )
    )


def train_table(spark: SparkSession, options: Options) -> None:
    """Train and evaluate the classifiers and stacking ensemble on train and test tables of any schema."""
    splits = Splits(
        *[
            _read_input_table(spark, options, path)
            for path in (options.train, options.test)
        ]
    )
    _show_report(
        any_table.train_on_tables(
            splits,
            options.target,
            options.output,
            **_select_options(options, "recall", "seed"),
        )
    )


def run(spark: SparkSession, options: Options) -> None:
    """Run preprocessing, training or both. An interrupted run resumes without repeating completed preprocessing."""
    params = _select_options(options, "keep_models", "recall", "seed")
    if options.stage == "preprocess":
        preprocessing.preprocess(
            _lines(spark, options), options.output, seed=options.seed
        )
    elif options.stage == "train":
        _show_report(
            training.train(
                spark,
                f"{options.output}/{preprocessing.PREPARED}",
                options.output,
                **params,
            )
        )
    else:
        _show_report(
            end_to_end.preprocess_and_train(
                _lines(spark, options), options.output, fresh=options.fresh, **params
            )
        )


def select(spark: SparkSession, options: Options) -> None:
    """Compare baseline, cross-validated and stacked classifiers, starting from raw input files."""
    grid_df = (
        spark.read.parquet(options.grid) if options.grid else grid_table(spark, GRIDS)
    )
    params = _select_options(options, "folds", "recall", "seed")
    _show_report(
        selection.compare_models(
            _lines(spark, options), grid_df, options.output, **params
        )
    )


def fit_scorer(spark: SparkSession, options: Options) -> None:
    """Fit and save the imputer, encoder and stacking ensemble used for scoring."""
    train_df = spark.read.parquet(options.train)
    scoring.fit_stacked_scorer(
        train_df, options.key, recall=options.recall, seed=options.seed
    ).save(spark, options.models)


def score(spark: SparkSession, options: Options) -> None:
    """Score unlabelled records with the saved models."""
    scoring.score_arrivals(
        spark.read.parquet(options.arrivals), options.models, options.output
    )


def classify(spark: SparkSession, options: Options) -> None:
    """Run the end-to-end classification pipeline on a table of any schema."""
    params = _select_options(
        options, "positive", "sentinel", "train_share", "recall", "seed"
    )
    input_df = _read_input_table(spark, options, options.table)
    predictions_df = any_table.classify_table(
        input_df, options.key, options.target, **params
    )
    write_tables(options.output, {"predictions": predictions_df})


def stream_ingest(spark: SparkSession, options: Options) -> None:
    """Validate and clean a stream of raw lines and load them into the labelled census table."""
    lines_df = _read_input_stream(spark, options, deliveries.LINE_SCHEMA)
    jobs.CensusIngest(options.output).start(
        lines_df, options.interval
    ).awaitTermination()


def stream_missing(spark: SparkSession, options: Options) -> None:
    """Maintain daily missing-value counts for incoming records."""
    records_df = _read_input_stream(spark, options, feeds.ARRIVAL_SCHEMA)
    jobs.DailyMissingCounts(options.output).start(
        records_df, options.interval
    ).awaitTermination()


def stream_impute(spark: SparkSession, options: Options) -> None:
    """Maintain the latest record for each person, with missing values imputed."""
    job = jobs.ImputedArrivals(options.output)
    cluster_model = KPrototypesModel.from_table(
        spark.read.parquet(options.prototypes), "prototype_id"
    )
    job.prepare(spark.read.parquet(options.records), cluster_model)
    job.start(
        _read_input_stream(spark, options, feeds.ARRIVAL_SCHEMA), options.interval
    ).awaitTermination()


def stream_score(spark: SparkSession, options: Options) -> None:
    """Maintain the prediction for each person's latest record."""
    job = jobs.ScoredArrivals(options.output)
    job.prepare(spark.read.parquet(options.train), options.key)
    job.start(
        _read_input_stream(spark, options, feeds.ARRIVAL_SCHEMA), options.interval
    ).awaitTermination()


def stream_metrics(spark: SparkSession, options: Options) -> None:
    """Maintain daily accuracy and F1 for each model from its score log."""
    score_log_df = _read_input_stream(spark, options, feeds.SCORE_LOG_SCHEMA)
    jobs.DailyModelMetrics(options.output).start(
        score_log_df, options.interval
    ).awaitTermination()


_LINE_INPUT_OPTIONS = ["deliveries", "line-table", "output"]
_INPUT_FORMAT_OPTIONS = ["csv", "multi-line", "names"]
_TRAINING_OPTIONS = ["recall", "seed"]
_STREAMING_OPTIONS = ["feed", "output", "interval", "files-per-batch"]
COMMANDS: dict[Callable[[SparkSession, Options], None], list[str]] = {
    check: _LINE_INPUT_OPTIONS,
    ingest: _LINE_INPUT_OPTIONS,
    preprocess: [
        *_LINE_INPUT_OPTIONS,
        "train-share",
        "clusters",
        "impute-from-train",
        "seed",
    ],
    export: ["prepared", "single-line", "output", *_TRAINING_OPTIONS],
    train: ["prepared", "single-line", "output", "keep-models", *_TRAINING_OPTIONS],
    train_table: [
        "train",
        "test",
        *_INPUT_FORMAT_OPTIONS,
        "target",
        "output",
        *_TRAINING_OPTIONS,
    ],
    run: [*_LINE_INPUT_OPTIONS, "stage", "fresh", "keep-models", *_TRAINING_OPTIONS],
    select: [*_LINE_INPUT_OPTIONS, "grid", "folds", *_TRAINING_OPTIONS],
    fit_scorer: ["train", "key", "models", *_TRAINING_OPTIONS],
    score: ["arrivals", "models", "output"],
    classify: [
        "table",
        *_INPUT_FORMAT_OPTIONS,
        "key",
        "target",
        "output",
        "positive",
        "sentinel",
        "train-share",
        *_TRAINING_OPTIONS,
    ],
    stream_ingest: _STREAMING_OPTIONS,
    stream_missing: _STREAMING_OPTIONS,
    stream_impute: [*_STREAMING_OPTIONS, "records", "prototypes"],
    stream_score: [*_STREAMING_OPTIONS, "train", "key"],
    stream_metrics: _STREAMING_OPTIONS,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job function's name and docstring."""
    parser = argparse.ArgumentParser(prog="evenkeel", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="job")
    for job, option_names in COMMANDS.items():
        subcommand = subcommands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subcommand.set_defaults(job=job)
        for name in option_names:
            subcommand.add_argument(f"--{name}", **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("evenkeel").setLevel(logging.INFO)
    options.job(SparkSession.getActiveSession() or build_session(), options)
