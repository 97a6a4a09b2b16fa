"""Every job with a SQL statement beside it returns the statement's rows on the test tables."""

from __future__ import annotations

import importlib
import inspect
import tempfile

import pytest

from tests.conftest import assert_matches_sql

MODULES = [
    "gridlens.plans.dashboard",
    "gridlens.plans.daily",
    "gridlens.plans.listings",
    "gridlens.plans.alerting",
    "gridlens.plans.archive",
    "gridlens.plans.cleaning",
    "gridlens.plans.ingest",
    "gridlens.plans.quality",
    "gridlens.plans.forecasting",
    "gridlens.plans.health",
    "gridlens.plans.consumption",
    "gridlens.plans.snapshot",
    "gridlens.streaming.ingest",
    "gridlens.streaming.alerts",
    "gridlens.streaming.state_tables",
]


def _pairs():
    out = []
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and hasattr(module, attr[:-4].lower()):
                out.append(pytest.param(name, attr[:-4].lower(), attr, id=f"{name.rsplit('.', 1)[1]}.{attr[:-4].lower()}"))
    return out


@pytest.mark.parametrize("module_name,job,sql_name", _pairs())
def test_job_matches_sql(spark, tables_dir, duck, module_name, job, sql_name):
    module = importlib.import_module(module_name)
    fn = getattr(module, job)
    options = {}
    if "state_root" in inspect.signature(fn).parameters:
        # Streams start from empty state, so the result is this run's own.
        options["state_root"] = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = fn(spark, tables_dir, **options)
    assert_matches_sql(df, duck, getattr(module, sql_name))
