"""All jobs of the library by name, each a function of (session, landing folder)."""

from __future__ import annotations

from starmart.jobs import analysis_jobs, delivery_jobs, keyed_jobs, quality_jobs, refresh_jobs, stream_jobs, vector_jobs, warehouse_jobs

_MODULES = (warehouse_jobs, quality_jobs, refresh_jobs, stream_jobs, analysis_jobs, delivery_jobs, keyed_jobs, vector_jobs)

JOBS = {
    name: getattr(module, name)
    for module in _MODULES
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", None) == module.__name__
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "folder")
}


def describe(name: str) -> str:
    doc = (JOBS[name].__doc__ or "").strip().splitlines()
    return doc[0] if doc else ""
