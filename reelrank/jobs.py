"""The table of named jobs, for the command line and for scheduling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans import (audit_jobs, catalog_jobs, feature_jobs, feed_jobs, model_jobs,
                            profiling_jobs, rating_jobs, serving_jobs)

_MODULES = (audit_jobs, catalog_jobs, feature_jobs, feed_jobs, model_jobs, profiling_jobs,
            rating_jobs, serving_jobs)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the plan modules that takes (spark, tables_dir)."""
    jobs = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (not name.startswith("_") and callable(fn)
                    and getattr(fn, "__module__", "") == module.__name__
                    and code is not None
                    and code.co_varnames[:2] == ("spark", "tables_dir")):
                jobs[name] = fn
    return dict(sorted(jobs.items()))
