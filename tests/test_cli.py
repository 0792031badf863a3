import pandas as pd
import pytest

from evenkeel import cli
from evenkeel.queries import csv_files_sql, streams_sql
from evenkeel.streaming.jobs import DailyModelMetrics
from tests.helpers import assert_same_table, read_pandas, run_sql


@pytest.fixture
def deliveries(tiny_dir, tmp_path):
    """Reconstruct the CSV files from the census_lines table and return their directory."""
    csv_dir = tmp_path / "deliveries"
    csv_dir.mkdir()
    for file_name, lines in (
        read_pandas(tiny_dir, "census_lines")
        .sort_values("line_no")
        .groupby("file_name")
    ):
        (csv_dir / file_name).write_text(
            "".join(f"{line}\n" for line in lines.line_text), encoding="utf-8"
        )
    return str(csv_dir)


def test_check_command_on_csv_files_matches_reference_sql(
    spark, tiny_dir, deliveries, tmp_path
):
    cli.main(["check", "--deliveries", deliveries, "--output", str(tmp_path)])
    for name, sql in {
        "files": csv_files_sql.LINES_PER_FILE,
        "file_types": csv_files_sql.FILE_COLUMN_TYPES,
    }.items():
        assert_same_table(
            spark.read.parquet(f"{tmp_path}/reports/{name}").toArrow(),
            run_sql(sql, tiny_dir),
        )


def test_stream_metrics_command_processes_all_available_data(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "stream-metrics",
            "--feed",
            f"{tiny_dir}/model_scores.parquet",
            "--output",
            str(tmp_path),
        ]
    )
    metrics = DailyModelMetrics(str(tmp_path)).read(spark).toArrow()
    assert_same_table(metrics, run_sql(streams_sql.DAILY_MODEL_METRICS, tiny_dir))


@pytest.mark.parametrize("job", cli.COMMANDS, ids=lambda job: job.__name__)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out
