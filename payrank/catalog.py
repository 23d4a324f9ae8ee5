"""Registry of built-in queries and jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from payrank.plans import (
    billing,
    discounts,
    exports,
    jobs,
    offer_jobs,
    persons,
    scores,
    segments,
    tiers,
    validation,
)
from payrank.streaming import bills as bill_streams
from payrank.streaming import offers as offer_streams
from payrank.streaming import persons as person_streams

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Collect public functions defined in `modules` that take `spark` and `data_dir` first."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = _discover_jobs(
    jobs,
    offer_jobs,
    persons,
    billing,
    scores,
    tiers,
    discounts,
    segments,
    validation,
    exports,
    bill_streams,
    offer_streams,
    person_streams,
)
