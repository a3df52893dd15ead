"""Registry of plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from salestrata.plans import (
    audits,
    cleaning,
    files,
    history,
    landing,
    learning,
    refresh,
    reporting,
    star,
    streams,
)

Plan = Callable[..., DataFrame]

_PLAN_MODULES = (
    refresh,
    landing,
    cleaning,
    history,
    star,
    files,
    audits,
    reporting,
    learning,
    streams,
)


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
