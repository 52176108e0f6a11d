"""Registry of jobs that run on a directory of input tables."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("tallyrail.plans", "tallyrail.streaming", "tallyrail.models")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function that takes a SparkSession and a table directory as a CLI job.

    Jobs that write data accept an ``output`` directory, which defaults to a new one under
    ``spark.checkpoint.dir``. The underlying functions take DataFrames, for use in a deployment.
    """
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import the job modules and return all registered jobs, sorted by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_jobs.items()))
