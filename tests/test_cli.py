"""Test the query and streaming CLI commands. Cleaning commands are tested with the cleaning job."""

import shutil

import pytest

from aquatally.cli import STREAMING_JOBS, main
from aquatally.plans import history_sql, streams_sql
from aquatally.plans.catalog import QUERIES
from aquatally.sources.tables import table_path
from tests.compare import assert_matches_sql


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and all(descriptions.values())


def test_query_writes_result_and_tables(spark, odd_dir, tmp_path):
    main(["query", "registry_history", odd_dir, "--output", str(tmp_path)])
    for name in ("registry_history", "registry_history.parquet"):
        output_df = spark.read.parquet(str(tmp_path / name))
        assert_matches_sql(output_df, odd_dir, history_sql.REGISTRY_HISTORY_SQL)


def test_follow_deduplicates_readings_across_runs(spark, odd_dir, tmp_path):
    landing_dir = tmp_path / "landing" / "readings"
    landing_dir.mkdir(parents=True)
    for name in ("first.parquet", "resent.parquet"):
        shutil.copy(table_path(odd_dir, "readings"), landing_dir / name)
        main(["follow", "distinct", str(landing_dir.parent), str(tmp_path / "tables")])
    output_df = spark.read.parquet(str(tmp_path / "tables" / "distinct" / "readings"))
    assert_matches_sql(output_df, odd_dir, streams_sql.STREAM_DISTINCT_READINGS_SQL)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_streaming_job_starts_with_empty_landing_directories(
    spark, odd_dir, tmp_path, job
):
    for name in ("readings", "survey_answers", "lab_files"):
        (tmp_path / name).mkdir()
    main(
        ["follow", job, str(tmp_path), str(tmp_path / "tables"), "--data-dir", odd_dir]
    )
    assert (tmp_path / "tables" / job / "checkpoints").exists()


def test_job_using_static_tables_requires_data_dir(spark, tmp_path):
    with pytest.raises(SystemExit, match="needs --data-dir"):
        main(["follow", "alerts", str(tmp_path), str(tmp_path)])
