"""Tests for running a corpus job by name from the command line."""

from __future__ import annotations

from starloom.llm.__main__ import main
from starloom.llm.jobs import personal_data
from tests.support import collect_multiset, get_sample_dir


def test_cli_runs_named_job_and_writes_output(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    output_dir = str(tmp_path / "result")
    main(["personal_data", data_dir, output_dir])
    assert collect_multiset(spark.read.parquet(output_dir)) == collect_multiset(
        personal_data(spark, data_dir)
    )
