"""Registry of the jobs that require only a SparkSession and a raw data folder, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallystar.plans.access import queries as access
from tallystar.plans.credit import queries as credit
from tallystar.plans.exports import queries as exports
from tallystar.plans.indicators import queries as indicators
from tallystar.plans.recruits import queries as recruits
from tallystar.plans.salary import queries as salary
from tallystar.plans.warehouse import queries as warehouse


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(warehouse, credit, salary, access, recruits, indicators, exports)
