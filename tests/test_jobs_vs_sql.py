"""Every ready-to-run job that has a SQL statement of its result is checked against DuckDB
running that statement over the same sample tables: sf0.01, and the small sample with nulls,
repeated rows and repeated keys ("odd")."""

from __future__ import annotations

import os

import pytest

from tests.support import duck_views, matches_sql
from tillscope.jobs import cleaning, fraud, insights, ranking, reviews, sales, stores

MODULES = (cleaning, fraud, insights, ranking, reviews, sales, stores)

CASES = [
    pytest.param(module, name[len("run_"):], id=name[len("run_"):])
    for module in MODULES
    for name in sorted(dir(module))
    if name.startswith("run_") and hasattr(module, name[len("run_"):].upper() + "_SQL")
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} sample")
    return folder


@pytest.fixture(scope="module")
def duck(sample):
    return duck_views(sample)


def test_every_sql_has_a_job():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                assert hasattr(module, "run_" + name[: -len("_SQL")].lower()), name


@pytest.mark.parametrize("module,name", CASES)
def test_job_matches_sql(spark, sample, duck, module, name):
    df = getattr(module, "run_" + name)(spark, sample)
    ok, detail = matches_sql(df, duck, getattr(module, name.upper() + "_SQL"))
    assert ok, detail
