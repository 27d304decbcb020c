"""The job catalogue behind `python -m starmart`: every job is listed and described."""

from __future__ import annotations

import inspect

from starmart.jobs import catalog


def test_every_job_takes_a_session_and_a_folder_and_is_described():
    assert len(catalog.JOBS) >= 60
    for name, job in catalog.JOBS.items():
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "folder"], name
        assert catalog.describe(name), name


def test_core_jobs_are_listed():
    for name in ("build_warehouse", "country_dietary_fact", "macronutrient_supply", "diet_latest_snapshot"):
        assert name in catalog.JOBS
