"""The catalogue of jobs by name: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskfold.plans import (
    dashboard, decisions, history, monitoring, pipelines, populations, quality, reports, scorecards, scoring, segments,
    selections, statistics, streams, timelines, training, trials,
)

_MODULES = (quality, reports, selections, statistics, scoring, monitoring, decisions, scorecards, segments, populations,
            timelines, history, training, trials, dashboard, pipelines, streams)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, folder)`` job in :mod:`riskfold.plans`, by function name."""
    jobs = {}
    for module in _MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if not inspect.isfunction(fn) or name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "folder"] and signature.return_annotation == "DataFrame":
                jobs[name] = fn
    return jobs
