"""The command line runs a job and writes or prints its result."""

from __future__ import annotations

import os
import tempfile

import pytest

from civicpulse import jobs
from civicpulse.__main__ import job_names, main
from tests.conftest import assert_same_rows, rows_of, tables_dir


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "refresh_reports" in names and "top_ssa_lookup" in names and "stream_refresh_reports" in names
    assert not any(n.startswith("_") for n in names)


def test_cli_writes_a_job_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "types")
    folder = tables_dir("odd")
    assert main(["types_on_day", folder, "--arg", "day=2018-11-02", "--output", out]) == 0
    assert_same_rows(rows_of(spark.read.parquet(out)), rows_of(jobs.types_on_day(spark, folder, day="2018-11-02")))


def test_cli_rejects_a_store_for_jobs_without_one():
    with pytest.raises(SystemExit):
        main(["approx_distinct_plates", tables_dir("odd"), "--store", "/nowhere"])


def test_argument_values():
    from civicpulse.__main__ import _value

    assert _value("33", "int | None") == 33 and _value("none", "int | None") is None
    assert _value("false", "bool") is False and _value("True", "bool") is True
    assert _value("2018-11-01", "str | None") == "2018-11-01"
    # Plates are texts, whatever they look like.
    assert _value("007", "str") == "007" and _value("NONE", "str | None") == "NONE"
