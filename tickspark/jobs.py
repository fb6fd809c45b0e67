"""Job registry, built from the job modules' public functions whose first parameters are `spark` and `data_dir`."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tickspark.plans import (
    analytics,
    history,
    ingest,
    lake,
    monitoring,
    quality,
    replay,
    reports,
    scheduled,
    store,
)
from tickspark.streaming import consumer, end_to_end, live_tables, producer

Job = Callable[..., DataFrame | None]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    **discover_jobs(
        scheduled,
        ingest,
        quality,
        store,
        lake,
        history,
        replay,
        reports,
        monitoring,
        analytics,
    ),
    **discover_jobs(producer, consumer, end_to_end, live_tables),
}
