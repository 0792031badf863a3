"""A merge-on-read Parquet table with one row per key, maintained by streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.operators.skew import fits_broadcast
from evenkeel.runtime import create_small_df
from evenkeel.sources import files

_BATCH_ID_COLUMN = "_batch_id"
_QUERY_ID_KEY = "sql.streaming.queryId"


class _Run(NamedTuple):
    """A directory holding the latest row per key for batch ids ``first`` through ``last``."""

    first: int
    last: int
    path: str

    def includes(self, other: "_Run") -> bool:
        """Return whether ``other`` has been compacted into this run."""
        return other != self and self.first <= other.first and other.last <= self.last


@dataclass(frozen=True)
class UpsertTable:
    """Stores the latest row per key, ordered by ``newest_by`` and then batch id (descending, nulls last).

    Each batch writes only its own rows, as an LSM-style *run* at ``runs/<first batch>-<last batch>``. A run is
    compacted with all later runs only when their combined size reaches its own and at least ``min_merge`` runs are
    involved. Write cost therefore scales with the changes rather than the table size, and the number of live runs
    grows logarithmically with the table size.

    A run becomes visible only once committed. Upserts are idempotent: replays of committed batches are skipped.
    """

    folder: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    min_merge: int = 8

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table. Pass this to ``foreachBatch``."""
        spark = batch_df.sparkSession
        self._bind_to_stream(spark)
        runs = self._live_runs(spark)
        if runs and runs[-1].last >= batch_id:
            # Stateful operators upstream commit their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        runs.append(
            self._write(
                batch_df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint")),
                batch_id,
                batch_id,
            )
        )
        sizes = [files.size_in_bytes(spark, run.path) for run in runs]
        runs_to_compact = next(
            (runs[i:] for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            [],
        )
        if len(runs_to_compact) >= self.min_merge:
            self._write(
                _read_runs(spark, runs_to_compact), runs_to_compact[0].first, batch_id
            )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return the current snapshot with the columns in ``schema``. It is empty until a batch has been committed.

        If the changed keys are small enough to broadcast, unchanged rows in the oldest run are not shuffled.
        """
        empty_df = create_small_df(spark, [], schema)
        runs = self._live_runs(spark)
        if len(runs) < 2:
            return (
                _read_runs(spark, runs).select(*empty_df.columns) if runs else empty_df
            )
        base_df = _read_runs(spark, runs[:1])
        updates_df = _read_runs(spark, runs[1:])
        join_key = F.struct(*self.keys)
        changed_keys_df = updates_df.select(join_key.alias("_key"))
        if not fits_broadcast(changed_keys_df):
            return self._newest(base_df.union(updates_df)).select(*empty_df.columns)
        matched_df, unchanged_df = (
            base_df.join(F.broadcast(changed_keys_df), join_key == F.col("_key"), how)
            for how in ("semi", "anti")
        )
        return unchanged_df.union(self._newest(matched_df.union(updates_df))).select(
            *empty_df.columns
        )

    def superseded(self, spark: SparkSession) -> list[str]:
        """Return the run directories replaced by compaction. They can be deleted once no reader is using them."""
        live_runs = self._live_runs(spark)
        return sorted(
            run.path
            for run in self._runs(spark)
            if any(live_run.includes(run) for live_run in live_runs)
        )

    def _bind_to_stream(self, spark: SparkSession) -> None:
        """Register the current streaming query as the table's owner, or raise if another query owns it.

        Batch ids restart with a new checkpoint, so another query's batches would be mistaken for replays.
        """
        files.claim_output_path(spark, self.folder)
        query_id = spark.sparkContext.getLocalProperty(_QUERY_ID_KEY) or ""
        marker_path = f"{self.folder}/_STREAM"
        owner_query_id = files.read_text(spark, marker_path)
        if owner_query_id is None:
            files.write_text_atomic(spark, marker_path, query_id)
        elif owner_query_id != query_id:
            raise RuntimeError(
                f"{self.folder} belongs to another stream. Restore its checkpoint or use a new folder."
            )

    def _write(self, df: DataFrame, first_batch_id: int, last_batch_id: int) -> _Run:
        run = _Run(
            first_batch_id,
            last_batch_id,
            f"{self.folder}/runs/{first_batch_id}-{last_batch_id}",
        )
        self._newest(df).write.parquet(run.path, mode="overwrite")
        return run

    def _newest(self, df: DataFrame) -> DataFrame:
        # Spark keeps only each task's top row per key before the shuffle, so a hot key does not cause skew.
        window = Window.partitionBy(*self.keys).orderBy(
            *[F.desc_nulls_last(name) for name in (*self.newest_by, _BATCH_ID_COLUMN)]
        )
        return (
            df.withColumn("_place", F.row_number().over(window))
            .filter("_place = 1")
            .drop("_place")
        )

    def _runs(self, spark: SparkSession) -> list[_Run]:
        runs_dir = f"{self.folder}/runs"
        return [
            _Run(*map(int, name.split("-")), f"{runs_dir}/{name}")
            for name in files.list_dir(spark, runs_dir)
        ]

    def _live_runs(self, spark: SparkSession) -> list[_Run]:
        """Return the committed runs not superseded by another committed run, oldest first."""
        live_runs: list[_Run] = []
        for run in sorted(self._runs(spark), key=lambda run: (run.first, -run.last)):
            if (not live_runs or run.first > live_runs[-1].last) and files.is_committed(
                spark, run.path
            ):
                live_runs.append(run)
        return live_runs


def _read_runs(spark: SparkSession, runs: Sequence[_Run]) -> DataFrame:
    return spark.read.parquet(*[run.path for run in runs])
