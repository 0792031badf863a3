from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from evenkeel import census
from evenkeel.operators import skew
from evenkeel.queries import clustering, streams, streams_sql
from evenkeel.runtime import create_small_df
from evenkeel.sources import files
from evenkeel.sources.tables import read_table
from evenkeel.streaming import feeds, jobs
from evenkeel.streaming.feeds import (
    ARRIVAL_SCHEMA,
    SCORE_LOG_SCHEMA,
    read_parquet_stream,
)
from evenkeel.streaming.upserts import UpsertTable
from tests.helpers import (
    assert_same_table,
    reference_logistic_weights,
    read_pandas,
    run_sql,
)


def run_batches_with_restart(spark, job, data_dir, table_name, schema):
    """Stream a shuffled table as four single-file micro-batches. Halfway, delete the last commit to force a replay."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    batch_indices = np.array_split(np.random.default_rng(1).permutation(len(table)), 4)
    source_dir = Path(job.output) / "feed"
    source_dir.mkdir(parents=True)
    for start_batch in (0, 2):
        for i in (start_batch, start_batch + 1):
            pq.write_table(
                table.take(batch_indices[i]), source_dir / f"piece-{i}.parquet"
            )
        job.start(
            read_parquet_stream(spark, str(source_dir), schema, files_per_batch=1)
        ).awaitTermination()
        if start_batch == 0:
            for name in ("1", ".1.crc"):
                (Path(job.output) / "checkpoint/commits" / name).unlink()
    return job.read(spark).toArrow()


def test_missing_counts_recover_after_restart(spark, damaged_dir, tmp_path):
    job = jobs.DailyMissingCounts(str(tmp_path))
    counts = run_batches_with_restart(
        spark, job, damaged_dir, "census_arrivals", ARRIVAL_SCHEMA
    )
    assert_same_table(counts, run_sql(streams_sql.DAILY_MISSING_COUNTS, damaged_dir))
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_model_metrics_recover_after_restart(spark, damaged_dir, tmp_path):
    metrics = run_batches_with_restart(
        spark,
        jobs.DailyModelMetrics(str(tmp_path)),
        damaged_dir,
        "model_scores",
        SCORE_LOG_SCHEMA,
    )
    assert_same_table(metrics, run_sql(streams_sql.DAILY_MODEL_METRICS, damaged_dir))


def test_imputation_recovers_after_restart_with_original_fill_values(
    spark, tiny_dir, damaged_dir, tmp_path
):
    job = jobs.ImputedArrivals(str(tmp_path))
    for path in (damaged_dir, tiny_dir):
        job.prepare(
            read_table(spark, path, "census_records"),
            clustering.start_prototypes(spark, path),
        )
    imputed = run_batches_with_restart(
        spark, job, damaged_dir, "census_arrivals", ARRIVAL_SCHEMA
    )
    assert_same_table(
        imputed, run_sql(streams_sql.LATEST_IMPUTED_ARRIVALS, damaged_dir)
    )


def test_scoring_recovers_after_restart_with_original_model(
    spark, tiny_dir, damaged_dir, tmp_path
):
    job = jobs.ScoredArrivals(str(tmp_path))
    for path in (damaged_dir, tiny_dir):
        job.prepare(read_table(spark, path, "prepared_train"), "record_id")
    scored = run_batches_with_restart(
        spark, job, damaged_dir, "census_arrivals", ARRIVAL_SCHEMA
    )
    assert_same_table(
        scored, streams.stream_score_records(spark, damaged_dir).toArrow()
    )

    actual = scored.to_pandas().sort_values("record_id")
    records = read_pandas(damaged_dir, "census_arrivals").sort_values(
        ["recorded_at", "arrival_id"], na_position="first"
    )
    records = (
        records.drop_duplicates("record_id", keep="last")
        .sort_values("record_id")
        .replace("?", np.nan)
    )
    train = read_pandas(damaged_dir, "prepared_train").dropna()
    is_known = pd.concat(
        [records[name].isin(train[name]) for name in census.CATEGORICAL_FEATURES],
        axis=1,
    ).all(axis=1)
    status = np.select(
        [records[census.FEATURES].isna().any(axis=1), ~is_known],
        ["incomplete", "unseen"],
        "scored",
    )
    assert list(actual.arrival_id) == list(records.arrival_id)
    assert list(actual.status) == list(status) and len(set(status)) == 3
    assert (
        list(actual.score.notna())
        == list(actual.predicted_income.notna())
        == list(status == "scored")
    )
    assert list(actual.predicted_income == ">50K") == list(actual.score > 0.5)


def test_streaming_scores_match_converged_reference_model(spark, data_dir):
    train = read_pandas(data_dir, "prepared_train").dropna()
    records = read_pandas(data_dir, "census_arrivals")
    scored = (
        streams.stream_score_records(spark, data_dir)
        .toPandas()
        .dropna()
        .merge(records.drop_duplicates())
    )
    design_matrix = pd.get_dummies(
        pd.concat([train[census.FEATURES], scored[census.FEATURES]])
    ).to_numpy(float)
    design_matrix /= design_matrix.max(axis=0)
    *weights, intercept = reference_logistic_weights(
        design_matrix[: len(train)], (train.income == ">50K").to_numpy()
    )
    expected_scores = 1 / (
        1 + np.exp(-design_matrix[len(train) :] @ weights - intercept)
    )
    assert len(scored) > 1000 and np.abs(scored.score - expected_scores).mean() <= 0.01


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_upsert_handles_compaction_replays_and_partial_writes(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    schema = "key int, version int, value string"
    table = UpsertTable(str(tmp_path), ["key"], newest_by=["version"], min_merge=3)
    assert table.read(spark, schema).collect() == []
    batches = [
        [(None, 5, "a"), (None, 4, "b")],
        [(2, None, "c")],
        [(None, 3, "d"), (2, 1, "e")],
    ]
    batches += [[(3, 1, "f"), (None, 1, "x")], [(3, 1, "g")], []]
    expected = ["a", "ac", "ae", "aef", "aeg", "aeg"]
    for batch_id, (rows, expected_values) in enumerate(zip(batches, expected)):
        for _ in range(2):
            table.upsert(create_small_df(spark, rows, schema), batch_id)
        assert (
            "".join(sorted(row.value for row in table.read(spark, schema).collect()))
            == expected_values
        )

    for name in ("0-6", "6-6"):
        (tmp_path / "runs" / name).mkdir()
        (tmp_path / "runs" / name / "part-0.parquet").write_text("cut off")
    snapshot_df = table.read(spark, schema)
    assert {Path(path).parent.name for path in snapshot_df.inputFiles()} == {
        "0-4",
        "5-5",
    } and snapshot_df.count() == 3
    assert [Path(path).name for path in table.superseded(spark)] == [
        "0-0",
        "0-2",
        "1-1",
        "2-2",
        "3-3",
        "4-4",
    ]
    table.upsert(create_small_df(spark, [(4, 1, "h")], schema), 6)
    assert table.read(spark, schema).count() == 4


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path):
    table = UpsertTable(str(tmp_path), ["id"])
    table.upsert(spark.range(200_000).selectExpr("id", "md5(string(id)) AS value"), 0)
    for batch_id in range(1, 22):
        table.upsert(
            spark.range(5 * batch_id, 5 * batch_id + 10).selectExpr(
                "id", "'new' AS value"
            ),
            batch_id,
        )
    snapshot_df = table.read(spark, "id bigint, value string")
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("runs/*/*.parquet")
        )
        < 200_000 + 500
    )
    assert (
        len({Path(path).parent for path in snapshot_df.inputFiles()})
        <= 1 + table.min_merge
    )
    assert snapshot_df.selectExpr("count(*)", "count_if(value = 'new')").first() == (
        200_000,
        110,
    )


def test_upsert_rejects_stream_with_different_checkpoint(spark, tiny_dir, tmp_path):
    scores_df = read_parquet_stream(
        spark, f"{tiny_dir}/model_scores.parquet", SCORE_LOG_SCHEMA
    )
    writer = scores_df.writeStream.foreachBatch(
        UpsertTable(str(tmp_path / "table"), ["record_id"]).upsert
    )
    feeds.start(writer, str(tmp_path / "first"), None).awaitTermination()
    with pytest.raises(StreamingQueryException, match="belongs to another stream"):
        feeds.start(writer, str(tmp_path / "second"), None).awaitTermination()
