"""Every job that states its result in SQL returns the same rows as that SQL run by DuckDB.

Jobs and their SQL live side by side in ``planledger.jobs``: a constant
``NAME_SQL`` states what the job ``name`` returns.  Both run over the sf0.01
tables and over the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import planledger.jobs
from compare import assert_same_rows


def _pairs():
    found = []
    for mod in pkgutil.iter_modules(planledger.jobs.__path__):
        module = importlib.import_module(f"planledger.jobs.{mod.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[:-4].lower(), None)
                if callable(job):
                    found.append(pytest.param(job, getattr(module, attr), id=attr[:-4].lower()))
    return found


PAIRS = _pairs()


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql_mid_scale(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql_odd_rows(spark, job, sql):
    from conftest import data_root
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(job(spark, odd), sql, odd)
