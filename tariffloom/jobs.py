"""Registry of all jobs, keyed by name.

A job is a public function in ``plans`` or ``streaming`` whose positional parameters are ``spark``
and ``data_dir``. Jobs are discovered automatically and exposed as CLI subcommands.
"""

import inspect
from collections.abc import Callable, Iterator
from importlib import import_module
from pkgutil import walk_packages
from types import ModuleType

from pyspark.sql import DataFrame

from tariffloom import plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs(package: ModuleType) -> Iterator[Job]:
    for module_info in walk_packages(package.__path__, f"{package.__name__}."):
        for name, func in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            is_local_public = (
                func.__module__ == module_info.name and not name.startswith("_")
            )
            if is_local_public and inspect.getfullargspec(func).args == [
                "spark",
                "data_dir",
            ]:
                yield func


JOBS: dict[str, Job] = {
    job.__name__: job
    for package in (plans, streaming)
    for job in _discover_jobs(package)
}
