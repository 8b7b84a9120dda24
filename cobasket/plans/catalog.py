"""Discovery of predefined jobs by function signature, which avoids a manual registry."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from cobasket import plans


def batch_jobs() -> dict[str, Callable]:
    """Return the jobs that read a directory of tables and produce a DataFrame, keyed by name."""
    return _find_jobs_by_parameter("spark", "data_dir")


def streaming_jobs() -> dict[str, Callable]:
    """Return the jobs that stream files from an input directory, keyed by name."""
    return _find_jobs_by_parameter("spark", "inbox", "folder")


def get_job_description(job: Callable) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _find_jobs_by_parameter(*param_names: str) -> dict[str, Callable]:
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_public = inspect.isfunction(member) and not name.startswith("_")
            if is_public and member.__module__ == module_info.name:
                if (
                    tuple(inspect.signature(member).parameters)[: len(param_names)]
                    == param_names
                ):
                    jobs[name] = member
    return jobs
