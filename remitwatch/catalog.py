"""Registry of the jobs that run on a data directory, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from remitwatch import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _discover_jobs() -> Iterator[tuple[str, Job]]:
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name.endswith("_sql"):
                continue
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    func.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_job(func)
                ):
                    yield name, func


JOBS: dict[str, Job] = dict(_discover_jobs())
