"""Look up a job function by its query name in the library's job modules."""

from __future__ import annotations

from lakeloom.plans import current_jobs, dimension, facts, history_jobs, lake, maintenance, misc_jobs, partial, quality, reports, stream_jobs

MODULES = (history_jobs, current_jobs, reports, quality, dimension, lake, misc_jobs, stream_jobs, facts, maintenance, partial)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
