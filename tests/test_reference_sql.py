"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from starmart.jobs import analysis_jobs, delivery_jobs, keyed_jobs, quality_jobs, warehouse_jobs

from .conftest import duck
from .frames import assert_same_rows

MODULES = (warehouse_jobs, quality_jobs, analysis_jobs, delivery_jobs, keyed_jobs)


def _cases():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and isinstance(getattr(module, name), str):
                job = name[: -len("_SQL")].lower()
                if hasattr(module, job):
                    yield pytest.param(module, job, getattr(module, name), id=job)


@pytest.mark.parametrize("module, job, sql", list(_cases()))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, module, job, sql, folder_name):
    import os

    from .conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    actual = getattr(module, job)(spark, folder).toPandas()
    expected = duck(folder).sql(sql).df()
    assert_same_rows(actual, expected, rel=1e-7)
