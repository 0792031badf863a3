"""Compare queries that have exact results against DuckDB on the provided tables, a corrupted copy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from evenkeel.queries import (
    balancing,
    balancing_sql,
    clustering,
    clustering_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_table, run_sql

QUERIES = {
    profiling.sentinel_to_null: profiling_sql.RECORDS_WITHOUT_SENTINELS,
    profiling.null_counts: profiling_sql.NULLS_PER_COLUMN,
    profiling.table_profile: profiling_sql.COLUMN_PROFILES,
    profiling.complete_columns: profiling_sql.COMPLETE_FEATURE_VALUES,
    profiling.incomplete_records: profiling_sql.RECORDS_WITH_MISSING_VALUES,
    profiling.class_counts: profiling_sql.ROWS_PER_INCOME,
    profiling.split_class_counts: profiling_sql.ROWS_PER_SPLIT_AND_INCOME,
    profiling.preview_records: profiling_sql.FIRST_RECORDS,
    clustering.group_mode: clustering_sql.DISTRICT_MODES,
    clustering.group_mode_fill: clustering_sql.RECORDS_IMPUTED_BY_DISTRICT,
    clustering.cao_seeds: clustering_sql.DENSITY_SEEDS,
    clustering.kprototypes_assign: clustering_sql.NEAREST_PROTOTYPES,
    clustering.impute_new_records: clustering_sql.IMPUTED_ARRIVALS,
    encoding.category_index: encoding_sql.CATEGORY_RANKS,
    encoding.string_index: encoding_sql.INDEXED_ROWS,
    encoding.one_hot: encoding_sql.ONE_HOT_ROWS,
    encoding.minmax_scale: encoding_sql.SCALED_ROWS,
    encoding.encode_features: encoding_sql.ENCODED_ROWS,
    encoding.feature_layout: encoding_sql.SLOT_METADATA,
    encoding.encoder_input_check: encoding_sql.UNSEEN_TEST_VALUES,
    encoding.encode_new_records: encoding_sql.ENCODED_ARRIVALS,
    encoding.densify: encoding_sql.DENSE_EXAMPLES,
    balancing.balanced_class_counts: balancing_sql.BALANCED_CLASS_COUNTS,
    evaluation.accuracy: evaluation_sql.ACCURACIES,
    evaluation.weighted_f1: evaluation_sql.F1_SCORES,
    evaluation.precision_recall: evaluation_sql.CLASS_RATES,
    evaluation.threshold_comparison: evaluation_sql.METRICS_PER_THRESHOLD,
    evaluation.roc_auc: evaluation_sql.ROC_AUCS,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.model_report: evaluation_sql.TRAIN_TEST_COMPARISON,
    streams.stream_csv_ingest: streams_sql.LABELLED_LINES,
    streams.stream_missing_counts: streams_sql.DAILY_MISSING_COUNTS,
    streams.stream_impute_records: streams_sql.LATEST_IMPUTED_ARRIVALS,
    streams.stream_model_metrics: streams_sql.DAILY_MODEL_METRICS,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for all selected cases, run concurrently because a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query, folder):
        return query(spark, folder).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for case in cases:
        folder = request.getfixturevalue(case["folder"])
        futures[case["query"], folder] = pool.submit(run_query, case["query"], folder)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("folder", ["data_dir", "damaged_dir", "empty_dir"])
def test_query_matches_reference_sql(results, request, folder, query):
    folder = request.getfixturevalue(folder)
    assert_same_table(results[query, folder].result(), run_sql(QUERIES[query], folder))
