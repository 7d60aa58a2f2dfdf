"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from marketmill.plans.accounting import jobs as accounting
from marketmill.plans.cleaning import jobs as cleaning
from marketmill.plans.customers import jobs as customers
from marketmill.plans.deliveries import jobs as deliveries
from marketmill.plans.exploration import jobs as exploration
from marketmill.plans.locations import jobs as locations
from marketmill.plans.predictions import jobs as predictions
from marketmill.plans.quality import jobs as quality
from marketmill.plans.sales import jobs as sales
from marketmill.plans.structure import jobs as structure
from marketmill.plans.warehouse import jobs as warehouse
from marketmill.streaming import jobs as streaming

SUBJECTS = (
    warehouse,
    quality,
    exploration,
    structure,
    cleaning,
    locations,
    accounting,
    sales,
    customers,
    predictions,
    deliveries,
    streaming,
)


def _is_job(name: str, member: object) -> bool:
    is_public_function = inspect.isfunction(member) and not name.startswith("_")
    return is_public_function and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "source",
    ]


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules, keyed by name and excluding imported functions."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(name, member) and member.__module__ == module.__name__
    }


JOBS = discover_jobs(*SUBJECTS)
