"""The command-line entry runs a job and stores or prints its result."""

from __future__ import annotations

import os
import tempfile

import pytest

from caskmart import jobs
from caskmart.__main__ import main, registry
from caskmart.sources import tables
from tests.conftest import assert_same_rows, data_root, spark_rows


def test_every_job_is_reachable():
    names = set(registry())
    assert {"build_mart", "kpi_overview", "streaming_health", "store_segments"} <= names


def test_stores_a_result(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="caskmart-cli-"), "kpi")
    main(["kpi_overview", os.path.join(data_root(), "sf0.001"), "--out", out])
    assert "1 rows stored" in capsys.readouterr().out
    assert tables.read_table(spark, out).count() == 1


def test_mart_at_a_named_place(spark, capsys):
    data, mart = os.path.join(data_root(), "sf0.001"), os.path.join(tempfile.mkdtemp(prefix="caskmart-cli-"), "mart")
    main(["build_mart", data, "--mart", mart])
    first = tables.latest_commit(spark, f"{mart}/sales_wide").version
    main(["build_mart", data, "--mart", mart])
    assert tables.latest_commit(spark, f"{mart}/sales_wide").version > first
    assert tables.commit_log(spark, f"{mart}/sales_wide").count() == 2
    for job in (jobs.kpi_overview, jobs.sales_trend, jobs.profit_breakdown, jobs.store_tier_summary):
        assert_same_rows(spark_rows(job(spark, data, mart)), spark_rows(job(spark, data)))
    with pytest.raises(SystemExit):
        main(["source_profile", data, "--mart", mart])


def test_prints_a_result(spark, capsys):
    main(["bottle_size_mix", os.path.join(data_root(), "sf0.001"), "--show", "3"])
    assert "liter_share" in capsys.readouterr().out
