"""Job discovery. A job is a public function of ``(spark, data_dir)`` that returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickforge import plans, streaming

Job = Callable[..., DataFrame]


def _is_job_function(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not name.startswith(("_", "read_"))
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs.update(member for member in functions if _is_job_function(*member))
    return jobs


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
