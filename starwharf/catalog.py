"""Registry of the jobs that run against a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starwharf.plans.analysis import queries as analysis
from starwharf.plans.bronze import queries as bronze
from starwharf.plans.gold import queries as gold
from starwharf.plans.incremental import queries as incremental
from starwharf.plans.models import queries as models
from starwharf.plans.profiling import queries as profiling
from starwharf.plans.refresh import queries as refresh
from starwharf.plans.reporting import queries as reporting
from starwharf.plans.silver import queries as silver
from starwharf.streaming import queries as streaming

# A job takes a session and a data directory. Jobs that write tables also take an ``output`` path.
Job = Callable[..., DataFrame]

_JOB_MODULES = (
    refresh,
    bronze,
    profiling,
    silver,
    gold,
    analysis,
    reporting,
    incremental,
    streaming,
    models,
)

JOBS: dict[str, Job] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
