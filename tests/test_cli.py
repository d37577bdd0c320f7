"""The job catalogue and the command line."""

from __future__ import annotations

import inspect

from pacekeeper.jobs import catalog


def test_catalogue_jobs_take_spark_and_tables():
    for name, job in catalog().items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "tables_dir"], name
